"""Hand-built inputs for the rules most easily misread. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import baskets, clickstream, cohorts, engagement, fulfilment, inventory, trends
from shelfwise.sources.schema import RETAIL_SCHEMAS


def T(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def D(s: str | None):
    return None if s is None else Decimal(s)


def make(spark, name, rows):
    return spark.createDataFrame(rows, RETAIL_SCHEMAS[name])


def event(i, customer, session, kind, ts, campaign=None, payload="{}"):
    return (i, customer, session, kind, T(ts), campaign, payload)


def test_costliest_orders_pairs_lines_with_each_shipment(spark):
    orders = make(spark, "shop_orders", [
        (1, 10, 1, T("2025-01-01 10:00:00"), "Delivered"),
        (2, 11, 1, T("2025-01-02 10:00:00"), " shipped "),
        (3, 12, 1, T("2025-01-03 10:00:00"), "cancelled"),
        (4, 13, 1, T("2025-01-04 10:00:00"), "delivered"),
        (5, 14, 1, T("2025-01-05 10:00:00"), "delivered"),
    ])
    products = make(spark, "products", [(100, "a", "b", "c", D("2.00"), "TRUE"), (101, "d", "b", "c", D("1.50"), "TRUE")])
    items = make(spark, "order_items", [
        (1, 1, 100, 3, D("5.00"), D("15.00")), (2, 1, 101, 2, D("4.00"), D("8.00")),
        (3, 2, 100, 5, D("5.00"), D("25.00")), (4, 3, 100, 50, D("5.00"), D("250.00")),
        (5, 4, 100, 1, D("5.00"), D("5.00")), (6, 5, 100, 1, D("5.00"), D("5.00")),
    ])
    shipments = make(spark, "shipments", [
        (1, "A", D("5.00"), T("2025-01-02 00:00:00"), None), (1, "A", D("7.00"), T("2025-01-02 00:00:00"), None),
        (2, "B", D("4.00"), None, None), (2, "B", D("4.00"), None, None),
        (3, "B", D("1.00"), None, None), (5, "B", None, None, None),
    ])
    got = [tuple(r) for r in fulfilment.costliest_orders(items, orders, products, shipments).collect()]
    # order 2: item cost 10 counted for both equal-cost rows, shipping once; order 5: NULL cost last
    assert got == [(2, 24.0), (1, 16.0), (1, 14.0), (5, None)]


def test_bundle_score_example(spark):
    products = make(spark, "products", [(1, "hero", "b", "c", D("1.00"), "true"), (2, "other", "b", "c", D("1.00"), "true")])
    items = make(spark, "order_items", [
        (1, 10, 1, 1, D("100.00"), D("100.00")),
        (2, 11, 1, 1, D("100.00"), D("100.00")), (3, 11, 2, 1, D("40.00"), D("40.00")),
        (4, 12, 1, 1, D("100.00"), D("100.00")), (5, 12, 2, 2, D("30.00"), D("60.00")),
    ])
    rows = [r.asDict() for r in baskets.hero_bundle_scores(items, products, n=1).collect()]
    assert [(r["combo"], r["orders"], r["hero_orders"]) for r in rows] == [("2", 2, 3), ("hero_alone", 1, 3)]
    combo, alone = rows
    assert (combo["order_share_pct"], combo["avg_basket"], combo["uplift_pct"], combo["score"]) == (66.67, 150.0, 50.0, 3333.33)
    assert (alone["uplift_pct"], alone["score"], alone["solo_avg_basket"]) == (0.0, None, 100.0)


def test_session_campaign_and_flags(spark):
    events = make(spark, "web_events", [
        event(1, 5, "s1", " Page_View ", "2025-01-01 10:00:00", None),
        event(2, 5, "s1", "add_to_cart", "2025-01-01 10:01:00", ""),
        event(3, 5, "s1", "search", "2025-01-01 10:02:00", "back2school,retarget_cart"),
        event(4, 5, "s1", "CHECKOUT", "2025-01-01 10:03:00", " spring_launch "),
        event(4, 5, "s1", "CHECKOUT", "2025-01-01 10:03:00", " spring_launch "),
        event(5, None, "s2", "page_view", None, ""),
        event(9, None, None, "purchase", "2025-01-01 11:00:00", "summer,x"),
    ])
    got = {r.session_id: tuple(r)[1:] for r in clickstream.session_stage_flags(events).collect()}
    assert got == {
        "s1": ("spring_launch", 1, 1, 1, 0),
        "s2": ("unknown", 1, 0, 0, 0),
        "null_session_9": ("summer", 0, 0, 0, 1),
    }


def test_repeat_purchase_cohorts_edges(spark):
    orders = make(spark, "shop_orders", [
        (5, 1, 1, None, "delivered"), (3, 1, 1, T("2024-01-01 09:00:00"), "delivered"),
        (7, 2, 1, T("2024-02-01 10:00:00"), "created"), (6, 2, 1, T("2024-02-01 10:00:00"), "cancelled"),
        (8, 3, 1, T("2024-03-01 10:00:00"), "delivered"),
        (9, None, 1, T("2024-03-01 10:00:00"), "delivered"), (10, None, 1, T("2024-03-02 10:00:00"), "delivered"),
        (11, 4, 1, T("2024-01-01 23:59:00"), "delivered"), (12, 4, 1, T("2024-02-01 00:01:00"), "delivered"),
        (13, 4, 1, T("2024-06-01 00:01:00"), "delivered"),
    ])
    got = {r.customer_id: (r.days_between, r.cohort) for r in cohorts.repeat_purchase_cohorts(orders).collect()}
    assert got == {1: (None, "No Second Order"), 2: (0, "Cohort 1"), 4: (31, "Cohort 2")}
    single = {r.customer_id: r.cohort for r in cohorts.repeat_purchase_cohorts(orders, include_single=True).collect()}
    assert single[3] == "No Second Order" and None not in single and len(single) == 4


def test_inactivity_sessions_cross_midnight(spark):
    rows = [
        event(1, 7, "a", "page_view", "2025-01-01 23:50:00"),
        event(2, 7, "a", "purchase", "2025-01-02 00:10:00"),
        event(2, 7, "a", "purchase", "2025-01-02 00:10:00"),
        event(3, 7, "b", "page_view", "2025-01-02 00:45:00"),
    ]
    # a chain of events 25 minutes apart over two midnights stays one session
    start = dt.datetime(2025, 1, 5, 22, 0)
    for k in range(0, 70):
        rows.append((100 + k, 8, "c", "page_view", start + dt.timedelta(minutes=25 * k), None, "{}"))
    events = make(spark, "web_events", rows)
    got = sorted(tuple(r) for r in clickstream.inactivity_sessions(events).collect())
    assert got[0] == (7, 1, T("2025-01-01 23:50:00"), T("2025-01-02 00:10:00"), 2, 1)
    assert got[1] == (7, 2, T("2025-01-02 00:45:00"), T("2025-01-02 00:45:00"), 1, 0)
    assert got[2][:2] == (8, 1) and got[2][4] == 70 and len(got) == 3


def test_inactivity_sessions_around_the_gap(spark):
    """Exactly the gap stays together, also between slots of the clock and before 1970; odd rows count as before."""
    events = make(spark, "web_events", [
        event(1, 1, "a", " PURCHASE ", "2025-01-01 10:00:00"), event(1, 1, "a", " PURCHASE ", "2025-01-01 10:00:00"),
        event(2, 1, "b", None, "2025-01-01 10:29:59.999999"), event(3, 1, None, "purchase", "2025-01-01 10:59:59.999999"),
        event(4, 1, "a", "", "2025-01-01 11:30:00"),
        event(5, 2, "a", "page_view", "1969-12-31 23:44:00"), event(6, 2, "a", "page_view", "1970-01-01 00:15:00"),
        event(7, None, "a", "purchase", "2025-01-01 10:00:00"), event(8, 1, "a", "purchase", None),
    ])
    got = sorted(tuple(r) for r in clickstream.inactivity_sessions(events).collect())
    assert got == [
        (1, 1, T("2025-01-01 10:00:00"), T("2025-01-01 10:59:59.999999"), 3, 2),
        (1, 2, T("2025-01-01 11:30:00"), T("2025-01-01 11:30:00"), 1, 0),
        (2, 1, T("1969-12-31 23:44:00"), T("1969-12-31 23:44:00"), 1, 0),
        (2, 2, T("1970-01-01 00:15:00"), T("1970-01-01 00:15:00"), 1, 0),
    ]
    assert clickstream.inactivity_sessions(events, gap_minutes=0).count() == 6


def test_inactivity_sessions_sort_few_rows_of_a_busy_customer(spark, monkeypatch):
    sorted_rows, range_sorted = [], clickstream.range_sorted

    def counting(df, order):
        sorted_rows.append(df.count())
        return range_sorted(df, order)

    monkeypatch.setattr(clickstream, "range_sorted", counting)
    start = dt.datetime(2025, 1, 1)
    events = make(spark, "web_events", [(i, 1, None, "page_view", start + dt.timedelta(seconds=7 * i), None, "{}") for i in range(1000)])
    assert [tuple(r)[4:] for r in clickstream.inactivity_sessions(events).collect()] == [(1000, 0)]
    assert sorted_rows == [4]


def test_first_purchase_position_orders_null_times_first(spark):
    events = make(spark, "web_events", [
        event(1, 1, "s", "page_view", None),
        event(2, 1, "s", "purchase", "2025-01-01 10:00:00"),
        event(2, 1, "s", "purchase", "2025-01-01 10:00:00"),
        event(3, 1, "s", "page_view", "2025-01-01 09:00:00"),
        event(4, 1, "s", "purchase", "2025-01-02 09:00:00"),
        event(5, 2, "t", "page_view", "2025-01-01 09:00:00"),
        event(6, None, "u", "purchase", "2025-01-01 09:00:00"),
        event(8, 3, "v", "PURCHASE", "2025-01-01 09:00:00"),
        event(7, 3, "v", "page_view", "2025-01-01 09:00:00"),
    ])
    got = {r.customer_id: r.events_to_purchase for r in engagement.events_to_first_purchase(events).collect()}
    assert got == {1: 3, 3: 2}


def test_cart_adds_payload_rules(spark):
    products = make(spark, "products", [(1, "p1", "Acme", "c", D("1.00"), "true"), (2, "p2", None, "c", D("1.00"), "true")])
    events = make(spark, "web_events", [
        event(1, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 1, "quantity": "2"}'),
        event(2, 1, "s", "Add_To_Cart", "2025-01-01 10:00:00", None, '{"product_id": "1", "quantity": -3}'),
        event(3, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 1, "quantity": null}'),
        event(3, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 1, "quantity": null}'),
        event(4, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 99, "quantity": 4}'),
        event(5, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 1, "quantity": 5'),
        event(6, 1, "s", "add_to_cart", "2025-01-01 10:00:00", None, '{"product_id": 2, "quantity": 0}'),
        event(7, 1, "s", "page_view", "2025-01-01 10:00:00", None, '{"product_id": 1, "quantity": 9}'),
    ])
    got = {r.brand: (r.cart_adds, r.units) for r in engagement.cart_adds_by_brand(events, products).collect()}
    assert got == {"Acme": (3, 4), "unknown": (3, 5)}


def test_monthly_growth_compares_with_previous_present_month(spark):
    orders = make(spark, "shop_orders", [
        (1, 1, 1, T("2024-09-10 10:00:00"), "delivered"),
        (2, 1, 1, T("2024-10-10 10:00:00"), "delivered"),
        (3, 1, 1, T("2024-12-10 10:00:00"), "delivered"),
        (4, 1, 1, T("2024-12-11 10:00:00"), "cancelled"),
        (5, 1, 1, T("2025-09-01 00:00:00"), "delivered"),
    ])
    items = make(spark, "order_items", [
        (1, 1, 1, 2, D("1.00"), D("10.00")),
        (2, 2, 1, 3, D("1.00"), D("15.00")),
        (3, 3, 1, 1, D("1.00"), D("7.50")),
        (4, 4, 1, 100, D("1.00"), D("100.00")),
        (5, 5, 1, 100, D("1.00"), D("100.00")),
    ])
    got = [tuple(r) for r in trends.monthly_growth(items, orders).collect()]
    assert got == [("Sep-2024", 2, 10.0, None, None), ("Oct-2024", 3, 15.0, 50, 50), ("Dec-2024", 1, 7.5, -67, -50)]


def test_reconciliation_keeps_null_keys_apart(spark):
    movements = make(spark, "inventory_movements", [
        (1, None, T("2025-01-05 00:00:00"), 4), (1, 10, T("2025-01-05 00:00:00"), 6), (1, 10, T("2025-01-05 00:00:00"), 6),
    ])
    orders = make(spark, "shop_orders", [(1, 1, 1, T("2025-01-07 00:00:00"), "cancelled"), (2, 1, None, T("2025-01-07 00:00:00"), "delivered")])
    items = make(spark, "order_items", [(1, 1, 10, 5, D("1.00"), D("5.00")), (2, 2, 10, 2, D("1.00"), D("2.00"))])
    rec = inventory.inventory_sales_reconciliation(inventory.monthly_inventory(movements), inventory.monthly_store_sales(items, orders))
    got = sorted((tuple(r) for r in rec.collect()), key=str)
    assert got == sorted([(1, None, "2025-01", 4, 0), (1, 10, "2025-01", 12, 5), (None, 10, "2025-01", 0, 2)], key=str)
    aligned = inventory.inventory_demand_alignment(rec).collect()
    assert {(r.product_id, r.store_id): r.alignment for r in aligned}[(10, 1)] == "Inventory Issue"


@pytest.mark.parametrize("mark_hours,bucket", [(0.5, "up_to_1h"), (3, "up_to_1d"), (30, "up_to_7d"), (200, "over_7d")])
def test_late_arrival_buckets(spark, mark_hours, bucket):
    base = dt.datetime(2025, 1, 1)
    events = make(spark, "web_events", [
        (1, 1, "s", "page_view", base + dt.timedelta(hours=mark_hours), None, "{}"),
        (2, 1, "s", "page_view", base, None, "{}"),
        (3, 1, "s", "page_view", None, None, "{}"),
    ])
    got = {r.lateness_bucket: (r.events, r.max_lateness_seconds) for r in clickstream.late_arrival_profile(events).collect()}
    assert got == {"on_time": (1, 0), bucket: (1, int(mark_hours * 3600))}


def test_stitching_needs_exactly_one_customer(spark):
    events = make(spark, "web_events", [
        event(1, None, "one", "page_view", "2025-01-01 10:00:00"), event(2, 5, "one", "page_view", "2025-01-01 10:00:00"),
        event(3, None, "two", "page_view", "2025-01-01 10:00:00"), event(4, 5, "two", "page_view", "2025-01-01 10:00:00"),
        event(5, 6, "two", "page_view", "2025-01-01 10:00:00"), event(6, None, None, "page_view", "2025-01-01 10:00:00"),
        event(7, None, "none", "page_view", "2025-01-01 10:00:00"),
    ])
    got = {r.web_event_id: r.resolved_customer_id for r in clickstream.stitched_web_events(events).collect()}
    assert got == {1: 5, 2: 5, 3: None, 4: 5, 5: 6, 6: None, 7: None}
