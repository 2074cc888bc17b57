"""Runnable streaming jobs over the tables of a location.

Each job processes everything available (``availableNow``) and returns the
result table. Its checkpoint and table live under the session's output
folder, in a sub-folder named after the job and the source location, so a
rerun resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import output_dir
from shelfwise.sources.tables import table_path
from shelfwise.streaming import clickstream as st
from shelfwise.streaming import store_revenue


def _root(spark: SparkSession, location: str, name: str) -> str:
    digest = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/streams/{name}/{digest}"


def _paths(spark: SparkSession, location: str, name: str, output: str | None) -> tuple[str, str, str]:
    root = output or _root(spark, location, name)
    return stream_source(location, "web_events"), f"{root}/table", f"{root}/checkpoint"


def stream_source(location: str, name: str) -> str:
    """A glob naming one table, for the file stream source.

    The stream source lists a folder or a glob, not a single file; the
    one-character class turns ``<name>.parquet`` into a glob that matches
    the table whether it is one file or a folder of part files.
    """
    path = table_path(location, name)
    return path[:-1] + "[" + path[-1] + "]"


def web_events_stream_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    source, table, ckpt = _paths(spark, location, "web_events_stream_ingest", output)
    st.web_events_stream_ingest(spark, source, table, ckpt)
    return spark.read.parquet(table)


def streaming_campaign_funnel(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    source, table, ckpt = _paths(spark, location, "streaming_campaign_funnel", output)
    st.streaming_campaign_funnel(spark, source, table, ckpt)
    return st.read_campaign_funnel(spark, table)


def streaming_hourly_event_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    source, table, ckpt = _paths(spark, location, "streaming_hourly_event_counts", output)
    st.streaming_hourly_event_counts(spark, source, table, ckpt)
    return st.read_hourly_event_counts(spark, table)


def streaming_customer_last_seen(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    source, table, ckpt = _paths(spark, location, "streaming_customer_last_seen", output)
    st.streaming_customer_last_seen(spark, source, table, ckpt)
    return st.read_customer_last_seen(spark, table)


def streaming_store_revenue(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    root = output or _root(spark, location, "streaming_store_revenue")
    sources = {name: stream_source(location, name) for name in store_revenue.TABLES}
    store_revenue.streaming_store_revenue(spark, sources, f"{root}/table", f"{root}/checkpoint")
    return store_revenue.read_store_revenue(spark, f"{root}/table")
