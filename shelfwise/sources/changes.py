"""Keyed tables that are kept as changes.

A job that keeps a table current batch by batch adds only the rows a batch
changed, in a form that merges in any order (sums, minima, maxima). Readers
merge them per key. When a change is complete it is entered in the table's
manifest, so half-written ones are never read, and no data file is opened to
find the current ones. A batch that is repeated after a stop takes the place
of its first attempt. Now and then all changes are folded into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.runs import RUN, manifest_path, new_run_id, run_folder

#: Changes that readers merge before ``compact`` folds them into one.
UNFOLDED = 16


def _add(rows: DataFrame, table: str, version: int, whole: bool) -> str:
    run = new_run_id()
    rows.write.mode("errorifexists").parquet(run_folder(table, run))
    entry = rows.sparkSession.range(1).select(
        F.lit(version).cast("bigint").alias("version"), F.lit(whole).alias("whole"), F.lit(run).alias(RUN)
    )
    entry.coalesce(1).write.mode("append").parquet(manifest_path(table))
    return run_folder(table, run)


def _current(spark: SparkSession, table: str, before: int | None = None) -> list[Row]:
    """Manifest entries that make up the table: the newest whole state and one attempt of every later version.

    With ``before``, the table as it was ahead of that version.
    """
    try:
        entries = spark.read.schema(f"version bigint, whole boolean, {RUN} string").parquet(manifest_path(table)).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    entries = [e for e in entries if before is None or e.version < before]
    whole = max((e for e in entries if e.whole), default=None)
    later = {e.version: e for e in sorted(entries) if not e.whole and (whole is None or e.version > whole.version)}
    return [*([whole] if whole else []), *later.values()]


def add_change(rows: DataFrame, table: str, version: int) -> str:
    """Add the rows of batch ``version`` and return their folder; versions grow from batch to batch, and a repeated one replaces the first."""
    return _add(rows, table, version, whole=False)


def read_changes(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All current rows, or those of the versions ``before`` one, still to be merged per key; none if nothing was written yet."""
    folders = [run_folder(table, e[RUN]) for e in _current(spark, table, before)]
    # the limit tells the optimiser that there are no rows, so joins with them are dropped
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema).limit(0)


def compact(spark: SparkSession, table: str, schema: str, merge: Callable[[DataFrame], DataFrame], before: int | None = None) -> None:
    """Fold all changes, or those ``before`` a version, into one once there are more than ``UNFOLDED``. None of them may be under way."""
    current = _current(spark, table, before)
    if len(current) > UNFOLDED:
        _add(merge(read_changes(spark, table, schema, before)), table, current[-1].version, whole=True)
