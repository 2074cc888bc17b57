"""Run folders: outputs are never overwritten in place.

Every job run writes into a new folder ``<target>/run=<id>``, where ids
sort in time order and are never reused, so no job ever deletes what is
already at a target. When its data is complete, the run is entered in the
target's manifest, with its columns. Readers choose runs from the manifest
alone: a run that stopped half-way is never read, and one that wrote no rows
replaces the result before it like any other.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RUN = "run"


def new_run_id() -> str:
    """A unique id that sorts after every earlier id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(target: str, run_id: str | None = None) -> str:
    return f"{target.rstrip('/')}/{RUN}={run_id or new_run_id()}"


def manifest_path(target: str) -> str:
    return f"{target.rstrip('/')}/_manifest"


def write_run(df: DataFrame, target: str, run_id: str | None = None, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a complete run under ``target`` and return the run's folder."""
    run_id = run_id or new_run_id()
    folder = run_folder(target, run_id)
    df.write.format(fmt).options(**options).mode("errorifexists").save(folder)
    entry = df.sparkSession.range(1).select(F.lit(run_id).alias(RUN), F.lit(df.schema.json()).alias("columns"))
    entry.coalesce(1).write.mode("append").parquet(manifest_path(target))
    return folder


def newest_run(spark: SparkSession, target: str) -> tuple[str, StructType]:
    """Folder and columns of the newest complete run under ``target``."""
    runs = spark.read.schema(f"{RUN} string, columns string").parquet(manifest_path(target))
    newest = runs.orderBy(F.desc(RUN)).first()
    return run_folder(target, newest[RUN]), StructType.fromJson(json.loads(newest["columns"]))


def latest_run(spark: SparkSession, target: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The newest complete run under ``target``, which may have no rows. CSV columns are read as text."""
    folder, schema = newest_run(spark, target)
    if fmt == "csv":
        schema = StructType([StructField(f.name, StringType()) for f in schema])
    return spark.read.format(fmt).options(**options).schema(schema).load(folder)
