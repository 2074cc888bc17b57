"""Approximate statistics stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import engagement, sketches
from shelfwise.sources import read_table


def test_daily_uniques_within_five_percent(spark, location):
    events = read_table(spark, location, "web_events")
    est = sketches.approx_daily_uniques(events)
    exact = events.filter("event_datetime is not null").groupBy(F.to_date("event_datetime").alias("event_date")).agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("session_id").alias("s")
    )
    for r in est.join(exact, "event_date").collect():
        for e, x in ((r.customers_est, r.c), (r.sessions_est, r.s)):
            assert (x == 0 and e == 0) or abs(e - x) <= 0.05 * x
    assert est.count() == exact.count()


def test_quantiles_rank_error(spark, location):
    efforts = engagement.events_to_first_purchase(read_table(spark, location, "web_events"))
    values = sorted(r[0] for r in efforts.select("events_to_purchase").collect())
    n = len(values)
    for r in sketches.approx_quantiles(efforts, "events_to_purchase").collect():
        below = sum(v <= r.value for v in values)
        above = sum(v >= r.value for v in values)
        assert below >= (r.percentile - 0.01) * n and above >= (1 - r.percentile - 0.01) * n


def test_top_viewed_products(spark, location):
    events = read_table(spark, location, "web_events")
    top = sketches.approx_top_viewed_products(events).collect()
    product, _ = engagement.payload_fields()
    exact = {
        r.p: r.n
        for r in events.dropDuplicates(["web_event_id"])
        .filter(F.lower(F.trim("event_type")) == "page_view")
        .select(product.alias("p"))
        .filter("p is not null")
        .groupBy("p")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    for r in top:
        assert abs(r.views_est - exact[r.product_id]) <= 0.01 * exact[r.product_id]
        assert exact[r.product_id] >= 0.99 * twentieth
    listed = {r.product_id for r in top}
    assert all(p in listed for p, v in exact.items() if v > 1.01 * twentieth)
