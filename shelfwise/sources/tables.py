"""Reading the raw retail tables.

A location holds one table per name, as ``<location>/<name>.parquet`` (a
file or a folder of part files), or names a database of the catalogue as
``catalog:<database>``. Reads of files always use the declared schema,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schema import RETAIL_SCHEMAS


#: Starts a location that is a database of the session's catalogue.
CATALOG = "catalog:"


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet", null_text: str = ""
) -> DataFrame:
    """One raw table with its declared schema.

    CSV tables have a header row; ``null_text`` is the text that stands for
    NULL (empty by default).
    """
    schema = RETAIL_SCHEMAS[name]
    if location.startswith(CATALOG):
        table = spark.table(f"{location.removeprefix(CATALOG)}.{name}")
        return table.select(*(table[f.name].cast(f.dataType) for f in schema))
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(location, name, fmt))
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", null_text).csv(
            table_path(location, name, fmt)
        )
    return reader.format(fmt).load(table_path(location, name, fmt))


def load_tables(
    spark: SparkSession,
    location: str,
    names: Iterable[str] | None = None,
    fmt: str = "parquet",
    null_text: str = "",
) -> dict[str, DataFrame]:
    """Lazily read several tables; nothing is scanned until an action."""
    return {n: read_table(spark, location, n, fmt, null_text) for n in (names or RETAIL_SCHEMAS)}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Publish tables as temporary views under their names, for SQL users of the session."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
