"""CSV exports of tables that keep every value, and a reader that finds fields it cannot read.

Spark's own typed CSV reader turns a field it cannot parse into NULL, and empty
text too. Here fields are read as text first, so that a missing value, empty
text and an unreadable field stay apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType, StructField, StructType, TimestampNTZType

FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Holds the text of a record whose number of fields is wrong; NULL for others.
RECORD = "_record"
UNREADABLE = "_unreadable"
#: Rows of one written file. Values may hold line breaks, so a file is read by one task.
FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table to the new folder ``path``: NULL as nothing, empty text as ``""``, times in full, at most ``FILE_ROWS`` a file."""
    df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns)).write.mode("errorifexists").options(**FORMAT, maxRecordsPerFile=str(FILE_ROWS)).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` as text, and ``RECORD``. Another header than the schema's names is an error.

    Values may hold line breaks, so one file is read by one task; large exports
    should come in several files.
    """
    empty = uuid.uuid4().hex
    fields = StructType([StructField(name, StringType()) for name in [*schema.names, RECORD]])
    options = {"multiLine": "true", "enforceSchema": "false", "emptyValue": empty, "columnNameOfCorruptRecord": RECORD}
    rows = spark.read.options(**FORMAT, **options).schema(fields).csv(path)
    return rows.select(*(F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) for c in schema.names), RECORD)


def _pattern(kind: DataType) -> str:
    date = r"[+-]?\d{4,}-\d\d-\d\d"
    if isinstance(kind, IntegralType):
        return r"[+-]?\d+"
    if isinstance(kind, DecimalType):
        return rf"[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?"
    if isinstance(kind, DateType):
        return date
    if isinstance(kind, TimestampNTZType):
        return date + r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
    raise TypeError(f"no text form is defined for {kind.simpleString()}")


def value_of(text: Column, kind: DataType) -> Column:
    """The value that ``text`` writes out in full, else NULL: ``1.5`` is no whole number and ``2025`` no date."""
    if isinstance(kind, StringType):
        return text
    return F.when(text.rlike(rf"\A{_pattern(kind)}\z"), text.try_cast(kind))


def mark_unreadable(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add ``UNREADABLE``, the names of the columns whose text is no value of their type."""
    failed = [F.when(F.col(f.name).isNotNull() & value_of(F.col(f.name), f.dataType).isNull(), F.lit(f.name)) for f in schema]
    return rows.withColumn(UNREADABLE, F.array_compact(F.array(*failed)))


def readable_rows(marked: DataFrame, schema: StructType) -> DataFrame:
    """Rows without any fault, with the types of ``schema``."""
    sound = marked.where(F.col(RECORD).isNull() & (F.size(UNREADABLE) == 0))
    return sound.select(*(value_of(F.col(f.name), f.dataType).alias(f.name) for f in schema))


def quarantined_rows(marked: DataFrame) -> DataFrame:
    """The other rows as they were written, with the ``unreadable`` columns and a ``reason``."""
    broken = F.col(RECORD).isNotNull()
    return marked.where(broken | (F.size(UNREADABLE) > 0)).select(
        *(c for c in marked.columns if c not in (RECORD, UNREADABLE)),
        F.col(RECORD).alias("record"),
        F.when(broken, F.array().cast("array<string>")).otherwise(F.col(UNREADABLE)).alias("unreadable"),
        F.when(broken, "wrong number of fields").otherwise(F.concat(F.lit("unreadable: "), F.array_join(UNREADABLE, ", "))).alias("reason"),
    )
