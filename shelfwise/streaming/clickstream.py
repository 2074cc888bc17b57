"""Structured Streaming jobs over the clickstream.

The clickstream is read as a stream of Parquet files with the declared
schema. Repeated deliveries share a ``web_event_id`` and are dropped with
Spark's state store; no watermark is set because an event counts however
late it arrives, so that state grows with the number of distinct keys
(use the RocksDB state store provider at scale). Each job keeps its
progress in a checkpoint folder and resumes from it after a stop.

Results that change as late events arrive are keyed tables
(``shelfwise.sources.changes``): each micro-batch adds its own summed rows,
and readers merge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.clickstream import CAMPAIGN_FUNNEL_SQL, FUNNEL_STAGES, campaign_funnel, session_campaign, session_key
from shelfwise.operators.common import event_type
from shelfwise.operators.engagement import payload_fields
from shelfwise.sources.changes import add_change, compact, read_changes
from shelfwise.sources.schema import RETAIL_SCHEMAS


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clickstream files under ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(RETAIL_SCHEMAS["web_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def keep_table(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    available_now: bool,
    changes_of: Callable[[DataFrame, int], DataFrame] | None = None,
):
    """Add what every micro-batch of ``rows`` merges to, to a keyed table.

    ``changes_of`` turns a batch and its number into the rows to merge, if
    they are not the batch's own. Batches follow one another, so each can fold the table's changes when they
    have become many; a stream that never ends keeps its table readable too.
    """

    def add_batch(batch: DataFrame, epoch: int) -> None:
        add_change(merge(changes_of(batch, epoch) if changes_of else batch), table_path, epoch)
        compact(batch.sparkSession, table_path, schema, merge)

    return _run(rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch), available_now)


# Clean event table

CLEAN_EVENT_COLUMNS = (
    "web_event_id", "customer_id", "session_id", "event_type", "event_datetime",
    "utm_campaign", "product_id", "quantity",
)


def clean_events(events: DataFrame) -> DataFrame:
    """Normalised event columns: event type trimmed and lower-cased, payload product and quantity as whole numbers.

    A missing, null, non-numeric or malformed quantity is NULL; negative values are kept.
    """
    product, qty = payload_fields()
    return events.select(
        "web_event_id",
        "customer_id",
        "session_id",
        event_type().alias("event_type"),
        "event_datetime",
        "utm_campaign",
        product.alias("product_id"),
        qty.alias("quantity"),
    )


def web_events_stream_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append each distinct event once to a clean Parquet table.

    The file sink records committed batches in its own log, so a restart
    from the checkpoint neither loses nor repeats rows.
    """
    stream = clean_events(event_stream(spark, source, max_files_per_trigger).dropDuplicates(["web_event_id"]))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", table_path)
        .outputMode("append")
    )
    return _run(writer, available_now)


# Per-campaign funnel

SESSIONS_SCHEMA = "session string, utm_campaign string, " + ", ".join(f"has_{s} int" for s in FUNNEL_STAGES)


def _stage_flags() -> list[F.Column]:
    return [F.max(f"has_{s}").alias(f"has_{s}") for s in FUNNEL_STAGES]


def _merge_sessions(df: DataFrame) -> DataFrame:
    return df.groupBy("session").agg(F.min("utm_campaign").alias("utm_campaign"), *_stage_flags())


def streaming_campaign_funnel(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep every session's campaign and funnel stages current as events arrive.

    A session's smallest campaign and its stages so far merge by minimum and
    maximum. Each micro-batch therefore adds one small row per session it
    has events of, and needs no state of earlier ones. A late event can move
    its session to another campaign; repeated deliveries change nothing.
    """
    stages = [F.coalesce((event_type() == s).cast("int"), F.lit(0)).alias(f"has_{s}") for s in FUNNEL_STAGES]
    campaign = F.when(F.col("utm_campaign") != "", F.col("utm_campaign")).alias("utm_campaign")
    rows = event_stream(spark, source, max_files_per_trigger).select(session_key().alias("session"), campaign, *stages)
    return keep_table(rows, table_path, checkpoint_path, SESSIONS_SCHEMA, _merge_sessions, available_now)


def read_campaign_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """Current counts of every campaign with at least one session."""
    sessions = read_changes(spark, table_path, SESSIONS_SCHEMA).groupBy("session")
    flags = sessions.agg(session_campaign().alias("campaign"), *_stage_flags())
    return campaign_funnel(flags).select("campaign", "views", "cart_adds", "checkouts", "purchases")


# Hourly counts


def hour_start(ts: str) -> F.Column:
    """The hour a zone-less timestamp falls in, built field by field so no time zone applies."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))

HOURLY_SCHEMA = "hour_start timestamp_ntz, event_type string, events bigint, sessions bigint"


def _sum_hourly(df: DataFrame) -> DataFrame:
    return df.groupBy("hour_start", "event_type").agg(
        F.sum("events").cast("long").alias("events"), F.sum("sessions").cast("long").alias("sessions")
    )


def streaming_hourly_event_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Events and distinct sessions per event-time hour and event type, however late events arrive.

    Two de-duplications share the stream: by event id (each event counts
    once) and by (hour, type, session) (each session counts once per
    group). Both emit only first sightings, so every micro-batch yields
    additive deltas that merge into the hourly table.
    """
    timed = event_stream(spark, source, max_files_per_trigger).filter(
        F.col("event_datetime").isNotNull()
    ).select(
        "web_event_id",
        "session_id",
        hour_start("event_datetime").alias("hour_start"),
        event_type().alias("event_type"),
    )
    events = timed.dropDuplicates(["web_event_id"]).select(
        "hour_start", "event_type", F.lit(1).cast("long").alias("events"), F.lit(0).cast("long").alias("sessions")
    )
    sessions = (
        timed.filter(F.col("session_id").isNotNull())
        .dropDuplicates(["hour_start", "event_type", "session_id"])
        .select(
            "hour_start", "event_type", F.lit(0).cast("long").alias("events"), F.lit(1).cast("long").alias("sessions")
        )
    )

    return keep_table(events.unionByName(sessions), table_path, checkpoint_path, HOURLY_SCHEMA, _sum_hourly, available_now)


def read_hourly_event_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return _sum_hourly(read_changes(spark, table_path, HOURLY_SCHEMA))


# Customer last seen

LAST_SEEN_SCHEMA = "customer_id bigint, last_event_at timestamp_ntz, events bigint, sessions bigint, purchases bigint"


def _merge_last_seen(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.max("last_event_at").alias("last_event_at"),
        F.sum("events").cast("long").alias("events"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
    )


def streaming_customer_last_seen(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Upsert per-customer last activity and running totals as events stream in.

    The last event time is the latest event time, not the latest arrival.
    Distinct sessions are counted by a (customer, session) de-duplication
    rather than a set per customer, so the busiest account never holds a
    large state row.
    """
    known = event_stream(spark, source, max_files_per_trigger).filter(F.col("customer_id").isNotNull())
    events = known.dropDuplicates(["web_event_id"]).select(
        "customer_id",
        F.col("event_datetime").alias("last_event_at"),
        F.lit(1).cast("long").alias("events"),
        F.lit(0).cast("long").alias("sessions"),
        F.coalesce(event_type() == "purchase", F.lit(False)).cast("long").alias("purchases"),
    )
    sessions = (
        known.filter(F.col("session_id").isNotNull())
        .dropDuplicates(["customer_id", "session_id"])
        .select(
            "customer_id",
            F.lit(None).cast("timestamp_ntz").alias("last_event_at"),
            F.lit(0).cast("long").alias("events"),
            F.lit(1).cast("long").alias("sessions"),
            F.lit(0).cast("long").alias("purchases"),
        )
    )

    return keep_table(events.unionByName(sessions), table_path, checkpoint_path, LAST_SEEN_SCHEMA, _merge_last_seen, available_now)


def read_customer_last_seen(spark: SparkSession, table_path: str) -> DataFrame:
    return _merge_last_seen(read_changes(spark, table_path, LAST_SEEN_SCHEMA))


# SQL statements of the final tables: each equals a batch query over the whole table.

_UNIQUE = "(SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY web_event_id) = 1)"
_WHOLE = "CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def _field(name: str) -> str:
    return _WHOLE.format(x=f"(CASE WHEN json_valid(event_json) THEN json_extract_string(event_json, '$.{name}') END)")


WEB_EVENTS_STREAM_INGEST_SQL = f"""
SELECT web_event_id, customer_id, session_id, lower(trim(event_type)) AS event_type, event_datetime,
       utm_campaign, {_field("product_id")} AS product_id, {_field("quantity")} AS quantity
FROM {_UNIQUE} u
"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_datetime) AS hour_start, lower(trim(event_type)) AS event_type,
       count(*) AS events, count(DISTINCT session_id) AS sessions
FROM {_UNIQUE} u WHERE event_datetime IS NOT NULL GROUP BY 1, 2
"""

STREAMING_CUSTOMER_LAST_SEEN_SQL = f"""
SELECT customer_id, max(event_datetime) AS last_event_at, count(*) AS events,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
FROM {_UNIQUE} u WHERE customer_id IS NOT NULL GROUP BY 1
"""

STREAMING_CAMPAIGN_FUNNEL_SQL = f"""
SELECT campaign, views, cart_adds, checkouts, purchases FROM ({CAMPAIGN_FUNNEL_SQL})
"""
