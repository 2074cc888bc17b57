"""Session settings and shared folders.

Jobs that cut lineage or write outputs use the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
``local_session`` is for tests and single-machine runs: it sets a
checkpoint folder only when none is configured.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.shelfwise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    A reliable checkpoint, unlike a local one, survives the loss of the
    executor that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession) -> str:
    """Where jobs write tables and reports when no path is passed.

    ``spark.shelfwise.output.dir`` when set, else a folder beside the
    checkpoints, which the cluster already shares.
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shelfwise-output"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set a scratch checkpoint folder when a local session has none (tests, laptops).

    On a cluster a folder on the driver's disk would be another one on every
    executor, so there the missing setting stays an error.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-ckpt-"))
        return checkpoint_dir(spark)


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are designed for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed join partitions.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shelfwise")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
