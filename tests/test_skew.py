"""One customer holding a third of all rows: skewed joins are split and results stay exact."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfwise.operators import cohorts, engagement
from shelfwise.sources.schema import RETAIL_SCHEMAS
from tests.conftest import assert_same_rows, rows_of_spark

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed_events(spark):
    rng = random.Random(17)
    base = dt.datetime(2025, 1, 1)
    rows = []
    # made-up clickstream: customer 1 is a heavy automated account with a third of all events
    for i in range(1, 6001):
        customer = 1 if i % 3 == 0 else rng.randint(2, 400)
        kind = rng.choice(["page_view"] * 8 + ["add_to_cart", "purchase"])
        rows.append((i, customer, f"s{customer}-{i // 40}", kind, base + dt.timedelta(minutes=rng.randint(0, 90000)), None, "{}"))
    return spark.createDataFrame(rows, RETAIL_SCHEMAS["web_events"]).repartition(8)


@pytest.fixture()
def skewed_orders(spark):
    rng = random.Random(23)
    base = dt.datetime(2024, 1, 1)
    rows = [
        (i, 1 if i % 3 == 0 else rng.randint(2, 300), 1, base + dt.timedelta(hours=rng.randint(0, 9000)), "delivered")
        for i in range(1, 3001)
    ]
    return spark.createDataFrame(rows, RETAIL_SCHEMAS["shop_orders"]).repartition(8)


def _with_conf(spark, conf, build):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = build()
        rows = rows_of_spark(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return rows, plan


@pytest.mark.parametrize(
    "build",
    [
        lambda e, o: engagement.events_to_first_purchase(e),
        lambda e, o: cohorts.repeat_purchase_cohorts(o),
        lambda e, o: engagement.customer_activity_features(
            e.select("customer_id").distinct(), e
        ),
    ],
    ids=["first_purchase", "repeat_cohorts", "activity_features"],
)
def test_skew_split_keeps_results_exact(spark, skewed_events, skewed_orders, build):
    split, plan = _with_conf(spark, SKEW_CONF, lambda: build(skewed_events, skewed_orders))
    plain, _ = _with_conf(
        spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}, lambda: build(skewed_events, skewed_orders)
    )
    assert_same_rows(split, plain)


def test_hot_keys_finds_the_heavy_account(spark, skewed_events):
    from shelfwise.operators.common import hot_keys

    hot = hot_keys(skewed_events, "customer_id", pieces=20).collect()
    # a third of 6,000 rows against an even share of 300 rows: cut into 7 pieces
    assert [(r.customer_id, r._salts) for r in hot] == [(1, 7)]


def test_salted_join_equals_plain_join(spark, skewed_events):
    from pyspark.sql import functions as F

    from shelfwise.operators.common import join_spreading_hot_keys

    small = skewed_events.groupBy("customer_id").agg(F.max("event_datetime").alias("last"))
    for how in ("inner", "left"):
        got = join_spreading_hot_keys(skewed_events, small.filter(F.col("customer_id") < 300), "customer_id", "web_event_id", how, pieces=50)
        want = skewed_events.join(small.filter(F.col("customer_id") < 300), "customer_id", how)
        assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


@pytest.mark.parametrize("width", ["37", "200"])
def test_sessions_cross_many_slices(spark, location, duck, width):
    """With narrow slices most customers run across several of them; sessions must not change."""
    from shelfwise.operators import clickstream
    from shelfwise.sources import read_table
    from tests.conftest import rows_of_duck

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", width)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows_of_spark(clickstream.inactivity_sessions(read_table(spark, location, "web_events")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same_rows(got, rows_of_duck(duck, clickstream.INACTIVITY_SESSIONS_SQL))
