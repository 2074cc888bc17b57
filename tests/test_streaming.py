"""Streaming jobs: several micro-batches, restart from a checkpoint, and late events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import clickstream
from shelfwise.sources import changes, read_table
from shelfwise.sources.schema import RETAIL_SCHEMAS
from shelfwise.streaming import clickstream as st
from tests.conftest import assert_same_rows, rows_of_spark


def _split(spark, events, folder, parts=3):
    """Write the events as ``parts`` files in arrival (id) order."""
    events.repartitionByRange(parts, "web_event_id").write.mode("overwrite").parquet(folder)


def test_funnel_and_counts_survive_a_restart(spark, small_location, tmp_path):
    events = read_table(spark, small_location, "web_events")
    src = str(tmp_path / "src")
    first = events.filter(F.col("web_event_id") < events.approxQuantile("web_event_id", [0.6], 0.0)[0])
    rest = events.subtract(first)
    first.repartition(2).write.parquet(src + "/a")
    funnel, hourly, last = (str(tmp_path / n) for n in ("funnel", "hourly", "last"))
    glob = src + "/*"
    st.streaming_campaign_funnel(spark, glob, funnel, str(tmp_path / "ck1"), max_files_per_trigger=1)
    st.streaming_hourly_event_counts(spark, glob, hourly, str(tmp_path / "ck2"), max_files_per_trigger=1)
    st.streaming_customer_last_seen(spark, glob, last, str(tmp_path / "ck3"), max_files_per_trigger=1)
    rest.write.parquet(src + "/b")
    st.streaming_campaign_funnel(spark, glob, funnel, str(tmp_path / "ck1"), max_files_per_trigger=1)
    st.streaming_hourly_event_counts(spark, glob, hourly, str(tmp_path / "ck2"))
    st.streaming_customer_last_seen(spark, glob, last, str(tmp_path / "ck3"))
    # a rerun with nothing new changes nothing
    st.streaming_campaign_funnel(spark, glob, funnel, str(tmp_path / "ck1"))

    want_funnel = clickstream.campaign_funnel(clickstream.session_stage_flags(events)).select(
        "campaign", "views", "cart_adds", "checkouts", "purchases"
    )
    assert_same_rows(rows_of_spark(st.read_campaign_funnel(spark, funnel)), rows_of_spark(want_funnel))
    u = events.dropDuplicates(["web_event_id"])
    want_hourly = u.filter("event_datetime is not null").groupBy(
        F.date_trunc("hour", "event_datetime").cast("timestamp_ntz"), F.lower(F.trim("event_type"))
    ).agg(F.count("*"), F.count_distinct("session_id"))
    assert_same_rows(rows_of_spark(st.read_hourly_event_counts(spark, hourly)), rows_of_spark(want_hourly))
    want_last = u.filter("customer_id is not null").groupBy("customer_id").agg(
        F.max("event_datetime"), F.count("*"), F.count_distinct("session_id"),
        F.count_if(F.lower(F.trim("event_type")) == "purchase"),
    )
    assert_same_rows(rows_of_spark(st.read_customer_last_seen(spark, last)), rows_of_spark(want_last))


def test_endless_streams_fold_their_changes(spark, small_location, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "UNFOLDED", 2)
    events, src, table = read_table(spark, small_location, "web_events"), str(tmp_path / "src"), str(tmp_path / "t")
    _split(spark, events, src, parts=5)
    query = st.streaming_hourly_event_counts(spark, src, table, str(tmp_path / "ck"), max_files_per_trigger=1, available_now=False)
    try:
        query.processAllAvailable()
        assert len(changes._current(spark, table)) <= 2
        counted = st.read_hourly_event_counts(spark, table).agg(F.sum("events")).first()[0]
        assert counted == events.where("event_datetime IS NOT NULL").select("web_event_id").distinct().count()
    finally:
        query.stop()


def test_late_event_moves_a_session_between_campaigns(spark, tmp_path):
    t = dt.datetime(2025, 1, 1, 10)
    schema = RETAIL_SCHEMAS["web_events"]
    # made-up events: the late one carries a smaller campaign name and a purchase
    early = [(1, 1, "s", "page_view", t, "zeta", "{}"), (2, 2, "r", "page_view", t, "zeta", "{}")]
    late = [(3, 1, "s", "purchase", t - dt.timedelta(days=3), "alpha", "{}"), (1, 1, "s", "page_view", t, "zeta", "{}")]
    src = str(tmp_path / "src")
    spark.createDataFrame(early, schema).write.parquet(src + "/1")
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    st.streaming_campaign_funnel(spark, src + "/*", table, ck)
    assert rows_of_spark(st.read_campaign_funnel(spark, table)) == [("zeta", 2, 0, 0, 0)]
    spark.createDataFrame(late, schema).write.parquet(src + "/2")
    st.streaming_campaign_funnel(spark, src + "/*", table, ck)
    got = sorted(rows_of_spark(st.read_campaign_funnel(spark, table)))
    assert got == [("alpha", 1, 0, 0, 1), ("zeta", 1, 0, 0, 0)]


def test_clean_event_stream_appends_each_event_once(spark, small_location, tmp_path):
    events = read_table(spark, small_location, "web_events")
    src = str(tmp_path / "src")
    _split(spark, events, src + "/a")
    table, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    st.web_events_stream_ingest(spark, src + "/*", table, ck, max_files_per_trigger=1)
    events.limit(50).write.parquet(src + "/b")  # the same events delivered again
    st.web_events_stream_ingest(spark, src + "/*", table, ck)
    out = spark.read.parquet(table)
    assert out.count() == events.select("web_event_id").distinct().count()
    assert out.select("web_event_id").distinct().count() == out.count()
    assert out.filter(F.col("event_type") != F.lower(F.trim("event_type"))).count() == 0
