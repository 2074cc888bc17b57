"""Small hand-worked cases, one per report rule. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.operators import (
    baskets,
    catalog,
    clickstream,
    cohorts,
    engagement,
    fulfilment,
    inventory,
    returns,
    sales,
    trends,
)
from shelfwise.sources.schema import RETAIL_SCHEMAS


def T(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def D(s):
    return None if s is None else Decimal(s)


def make(spark, name, rows):
    return spark.createDataFrame(rows, RETAIL_SCHEMAS[name])


def product(pid, name="p", brand="b", category="c", cost="1.00", active="true"):
    return (pid, name, brand, category, D(cost), active)


def order(oid, customer=1, store=1, ts="2025-01-05 10:00:00", status="delivered"):
    return (oid, customer, store, T(ts), status)


def line(lid, oid, pid, qty=1, price="1.00", amount=None):
    return (lid, oid, pid, qty, D(price), D(amount if amount is not None else price))


def event(i, customer, session, kind, ts, campaign=None, payload="{}"):
    return (i, customer, session, kind, T(ts), campaign, payload)


def test_active_share_and_store_age(spark):
    products = make(spark, "products", [product(1, active="true"), product(2, active="TRUE "), product(3, active="false"), product(4, active=None)])
    assert catalog.active_product_share(products).first()[0] == 50.0
    stores = make(spark, "stores", [(1, "a", "x", dt.date(2022, 12, 31)), (2, "b", "x", dt.date(2023, 1, 1)), (3, "c", "x", None)])
    assert {r.store_class: r.stores for r in catalog.store_age_counts(stores).collect()} == {"old": 2, "new": 1}


def test_city_customers_once_and_as_written(spark):
    stores = make(spark, "stores", [(1, "a", "Lyon", dt.date(2020, 1, 1)), (2, "b", "Lyon", dt.date(2021, 1, 1))])
    customers = make(spark, "customers", [(1, "Lyon"), (2, "Lyon"), (3, "Lyon"), (4, "lyon"), (5, None)])
    assert [tuple(r) for r in catalog.top_cities_by_customers(customers, stores).collect()] == [("Lyon", "old", 3)]
    written = catalog.top_cities_by_customers(customers, stores, as_written=True)
    assert [tuple(r) for r in written.collect()] == [("Lyon", "old", 6)]


def test_category_sales_counts_live_orders_only(spark):
    orders = make(spark, "shop_orders", [order(1, status="delivered"), order(2, status="created"), order(3, status="cancelled"), order(4, status=None)])
    items = make(spark, "order_items", [line(1, 1, 1, amount="10.00"), line(2, 2, 1, amount="20.00"), line(3, 3, 1, amount="40.00"), line(4, 4, 1, amount="80.00")])
    products = make(spark, "products", [product(1, category="toys")])
    assert [tuple(r) for r in sales.category_sales(items, orders, products).collect()] == [("toys", 30.0)]


def test_top_products_ties_go_by_name(spark):
    products = make(spark, "products", [product(i, name=f"n{i}", category="c") for i in range(1, 7)])
    orders = make(spark, "shop_orders", [order(1)])
    items = make(spark, "order_items", [line(i, 1, i, qty=2) for i in range(1, 7)])
    got = [r.product_name for r in sales.top_products_per_category(items, orders, products).collect()]
    assert sorted(got) == ["n1", "n2", "n3", "n4", "n5"]


def test_month_name_is_full(spark):
    products = make(spark, "products", [product(1)])
    orders = make(spark, "shop_orders", [order(1, ts="2025-01-05 00:00:00")])
    items = make(spark, "order_items", [line(1, 1, 1, qty=3)])
    assert [tuple(r) for r in sales.monthly_category_units(items, orders, products).collect()] == [("c", "January", 1, 3)]


def test_lead_time_split(spark):
    orders = make(spark, "shop_orders", [order(1)])
    shipments = make(spark, "shipments", [
        (1, "X", D("1.00"), T("2025-01-01 10:00:00"), T("2025-01-02 09:00:00")),
        (1, "X", D("1.00"), T("2025-01-01 10:00:00"), T("2025-01-03 09:00:00")),
        (1, "X", D("1.00"), T("2025-01-01 10:00:00"), T("2025-01-04 09:00:00")),
        (1, "X", D("1.00"), T("2025-01-01 10:00:00"), None),
    ])
    assert [tuple(r) for r in fulfilment.carrier_lead_time_split(shipments, orders).collect()] == [("x", 33, 33)]


def test_cost_to_serve_pairs(spark):
    orders = make(spark, "shop_orders", [order(1), order(2)])
    products = make(spark, "products", [product(1, cost="100.00")])
    items = make(spark, "order_items", [line(1, 1, 1), line(2, 2, 1)])
    shipments = make(spark, "shipments", [(1, "X", D("5.00"), None, None), (1, "X", D("7.00"), None, None), (2, "X", D("5.00"), None, None), (2, "X", D("5.00"), None, None)])
    got = sorted(tuple(r) for r in fulfilment.costliest_orders(items, orders, products, shipments).collect())
    assert got == [(1, 105.0), (1, 107.0), (2, 205.0)]


def test_growth_rounds_exact_ratio_and_skips_missing_month(spark):
    orders = make(spark, "shop_orders", [order(1, ts="2024-09-10 00:00:00"), order(2, ts="2024-11-10 00:00:00")])
    items = make(spark, "order_items", [line(1, 1, 1, qty=40), line(2, 2, 1, qty=63)])
    got = [(r.month, r.units_change_pct) for r in trends.monthly_growth(items, orders).collect()]
    assert got == [("Sep-2024", None), ("Nov-2024", 58)]


def test_average_order_value(spark):
    orders = make(spark, "shop_orders", [order(1), order(2)])
    items = make(spark, "order_items", [line(1, 1, 1, amount="10.00"), line(2, 1, 1, amount="20.00"), line(3, 2, 1, amount="30.00")])
    assert [tuple(r) for r in trends.monthly_aov(items, orders).collect()] == [("Jan-2025", 30.0)]


def test_return_impact(spark):
    orders = make(spark, "shop_orders", [order(1)])
    products = make(spark, "products", [product(1, category="c")])
    items = make(spark, "order_items", [line(1, 1, 1, qty=32)])
    rets = make(spark, "order_returns", [(1, 1, D("10.00")), (1, 4, D("30.00"))])
    got = returns.category_return_impact(items, orders, products, rets).first()
    assert tuple(got) == ("c", 32, 5, 15.63, 40.0, 20.0, 8.0)


def test_store_share_rounds_half_up(spark):
    orders = make(spark, "shop_orders", [order(1)])
    products = make(spark, "products", [product(1, name="a"), product(2, name="b")])
    stores = make(spark, "stores", [(1, "s", "x", None)])
    items = make(spark, "order_items", [line(1, 1, 1, qty=1), line(2, 1, 2, qty=31)])
    got = {r.product_id: r.share_pct for r in returns.store_demand_share(items, orders, products, stores).collect()}
    assert got == {1: 3.13, 2: 96.88}


def test_high_demand_high_return_needs_both_above_mean(spark):
    orders = make(spark, "shop_orders", [order(1)])
    products = make(spark, "products", [product(1), product(2), product(3)])
    stores = make(spark, "stores", [(1, "s", "x", None)])
    items = make(spark, "order_items", [line(1, 1, 1, qty=40), line(2, 1, 2, qty=40), line(3, 1, 3, qty=10)])
    rets = make(spark, "order_returns", [(1, 4, None), (3, 2, None)])
    got = [(r.product_id, r.return_rate_pct) for r in returns.high_demand_high_return(items, orders, products, stores, rets).collect()]
    assert got == [(1, 10.0)]


def _gap_orders(spark):
    rows, oid = [], 0
    for customer, gap in enumerate([0, 30, 31, 60, 61, 90, 91], start=1):
        for day in (0, gap):
            oid += 1
            rows.append(order(oid, customer=customer, ts=(dt.datetime(2024, 1, 1) + dt.timedelta(days=day)).isoformat(sep=" ")))
    rows.append(order(99, customer=50, ts="2024-01-01 00:00:00"))
    return make(spark, "shop_orders", rows)


def test_cohort_bounds_distribution_and_gaps(spark):
    c = cohorts.repeat_purchase_cohorts(_gap_orders(spark))
    got = {r.customer_id: r.cohort for r in c.collect()}
    assert [got[i] for i in range(1, 8)] == ["Cohort 1", "Cohort 1", "Cohort 2", "Cohort 2", "Cohort 3", "Cohort 3", "Cohort 4"]
    assert 50 not in got
    assert [tuple(r) for r in cohorts.cohort_distribution(c).collect()] == [
        ("Cohort 1", 2, "29%"), ("Cohort 2", 2, "29%"), ("Cohort 3", 2, "29%"), ("Cohort 4", 1, "14%")
    ]
    assert [tuple(r) for r in cohorts.cohort_avg_gap(c).collect()] == [("Cohort 1", 15), ("Cohort 2", 46), ("Cohort 3", 76), ("Cohort 4", 91)]


def test_alignment_labels(spark):
    moves = make(spark, "inventory_movements", [
        (1, 1, T("2025-01-02 00:00:00"), 10), (1, 2, T("2025-01-02 00:00:00"), 11), (1, 4, T("2025-01-02 00:00:00"), -6),
    ])
    orders = make(spark, "shop_orders", [order(1, store=1, ts="2025-01-03 00:00:00")])
    items = make(spark, "order_items", [line(1, 1, 1, qty=5), line(2, 1, 2, qty=5), line(3, 1, 3, qty=5)])
    rec = inventory.inventory_sales_reconciliation(inventory.monthly_inventory(moves), inventory.monthly_store_sales(items, orders))
    got = {r.product_id: r.alignment for r in inventory.inventory_demand_alignment(rec).collect()}
    assert got == {1: "Within Demand", 2: "Inventory Issue", 3: "Within Demand", 4: "Inventory Issue"}


def test_cart_quantities_and_session_campaigns(spark):
    products = make(spark, "products", [product(1, brand="Acme")])
    events = make(spark, "web_events", [
        event(1, 1, "s", "add_to_cart", "2025-01-01 00:00:00", "", '{"product_id": 1, "quantity": 2}'),
        event(2, 1, "s", "add_to_cart", "2025-01-01 00:00:00", "b", '{"product_id": 1, "quantity": "3"}'),
        event(3, 1, "s", "add_to_cart", "2025-01-01 00:00:00", "a,z", '{"product_id": 1}'),
        event(4, 1, None, "add_to_cart", "2025-01-01 00:00:00", None, '{"product_id": 1, "quantity": null}'),
        event(5, 1, None, "page_view", "2025-01-01 00:00:00", None, "{}"),
    ])
    assert [tuple(r) for r in engagement.cart_adds_by_brand(events, products).collect()] == [("Acme", 4, 7)]
    flags = {r.session_id: r.campaign for r in clickstream.session_stage_flags(events).collect()}
    assert flags == {"s": "a", "null_session_4": "unknown", "null_session_5": "unknown"}


def test_funnel_rates_can_exceed_100(spark):
    events = make(spark, "web_events", [
        event(1, 1, "s1", "page_view", "2025-01-01 00:00:00", "c"), event(2, 1, "s1", "add_to_cart", "2025-01-01 00:00:00", "c"),
        event(3, 1, "s2", "add_to_cart", "2025-01-01 00:00:00", "c"),
    ])
    row = clickstream.campaign_funnel(clickstream.session_stage_flags(events)).first()
    assert (row.cart_of_view, row.checkout_of_cart, row.purchase_of_checkout, row.purchase_of_view) == ("200%", "0%", None, "0%")


def test_activity_features_and_their_fan_out_form(spark):
    customers = make(spark, "customers", [(1, "x"), (2, "y")])
    events = make(spark, "web_events", [
        event(1, 1, "old1", "page_view", "2025-06-01 00:00:00"), event(2, 1, "old2", "page_view", "2025-06-02 00:00:00"),
        event(3, 1, "s", "page_view", "2025-08-20 00:00:00"), event(4, 1, "s", "add_to_cart", "2025-08-20 00:01:00"),
        event(5, 1, "s", "purchase", "2025-08-20 00:02:00"), event(6, None, None, "page_view", "2025-08-31 18:00:00"),
        event(7, 3, "u", "page_view", "2025-08-01 18:00:00"), event(8, 3, "v", "page_view", "2025-08-01 17:59:00"),
    ])
    got = {r.customer_id: tuple(r)[2:] for r in engagement.customer_activity_features(customers, events).collect()}
    assert got == {1: (1, 1, 1), 2: (0, 0, 0)}
    written = {r.customer_id: tuple(r)[2:] for r in engagement.customer_activity_features_as_written(customers, events).collect()}
    assert written == {1: (15, 5, 5), 2: (0, 0, 0)}
    everyone = make(spark, "customers", [(3, "z")])
    recent = engagement.customer_activity_features(everyone, events).first()
    assert recent.sessions == 1  # only the event at 18:00 is within 30 days of the 18:00 anchor


def test_lapsed_customer_boundaries(spark):
    base = [event(i, 1, f"m{i}", "page_view", f"2025-03-{i + 1:02d} 10:00:00") for i in range(1, 7)]
    for extra, expected in (("2025-07-17 23:59:00", [(1, 7)]), ("2025-07-18 00:00:00", []), ("2025-09-01 08:00:00", [(1, 6)])):
        events = make(spark, "web_events", base + [event(99, 1, "late", "page_view", extra)])
        assert [tuple(r) for r in engagement.lapsed_customers(events).collect()] == expected, extra


def test_first_purchase_position_and_buckets(spark):
    events = make(spark, "web_events", [
        event(i, 1, "s", kind, f"2025-01-01 10:0{i}:00") for i, kind in enumerate(["page_view", "page_view", "purchase", "page_view", "purchase"], start=1)
    ])
    assert engagement.events_to_first_purchase(events).first().events_to_purchase == 3
    efforts = spark.createDataFrame([(i, 5) for i in range(1, 7)], "customer_id long, events_to_purchase long")
    got = [r.bucket for r in engagement.purchase_effort_quartiles(efforts).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4]


def test_combo_sorts_numerically_and_missing_baseline(spark):
    products = make(spark, "products", [product(1, name="hero"), product(2), product(10)])
    items = make(spark, "order_items", [
        line(1, 1, 1, price="100.00"), line(2, 1, 10), line(3, 1, 2), line(4, 1, 2),
    ])
    companions = baskets.hero_order_companions(items, baskets.hero_products(items, products, 1))
    row = companions.first()
    assert (list(row.combo), row.combo_size) == ([2, 10], 2)
    scored = baskets.hero_bundle_scores(items, products, 1).first()
    assert (scored.combo, scored.solo_avg_basket, scored.uplift_pct, scored.score) == ("2,10", 0.0, None, None)


def _three_orders(spark):
    """Order 1 has two lines, a line returned twice and two parcels; order 2 is cancelled; order 3 has nothing."""
    orders = make(spark, "shop_orders", [
        order(1, customer=7, ts="2025-01-05 10:00:00", status=" Delivered"),
        order(2, customer=7, ts="2025-01-01 10:00:00", status="CANCELLED"),
        order(3, customer=7, ts="2025-02-01 00:00:00", status="created"),
        order(4, customer=None),
    ])
    items = make(spark, "order_items", [line(10, 1, 1, 2, amount="20.00"), line(11, 1, 2, 1, amount="0.10"), line(12, 2, 1, 1, amount="99.00")])
    returns = make(spark, "order_returns", [(10, 1, D("5.05")), (10, 1, D("5.05")), (11, 1, None), (12, 1, D("99.00"))])
    return orders, items, returns


def test_customer_summary_counts_repeated_returns_and_skips_cancelled_orders(spark):
    orders, items, returns = _three_orders(spark)
    customers = make(spark, "customers", [(7, "Lyon"), (8, None)])
    got = sorted(tuple(r) for r in cohorts.customer_order_summary(customers, orders, items, returns).collect())
    assert got == [
        (7, 2, T("2025-01-05 10:00:00"), T("2025-02-01 00:00:00"), 20.1, 10.1, 10.0),
        (8, 0, None, None, 0.0, 0.0, 0.0),
    ]


def test_fulfilment_status_is_undelivered_while_a_parcel_is(spark):
    orders, items, returns = _three_orders(spark)
    shipped, done = T("2025-01-06 00:00:00"), T("2025-01-08 00:00:00")
    parcels = [(1, "a", D("1.00"), shipped, done), (1, "a", D("1.00"), done, None), (2, "a", D("1.00"), shipped, done)]
    rows = fulfilment.order_fulfilment_status(orders, items, make(spark, "shipments", parcels), returns).collect()
    assert sorted(tuple(r) for r in rows)[:3] == [
        (1, "delivered", 2, 3, 20.1, 2, shipped, None, 3, 10.1),
        (2, "cancelled", 1, 1, 99.0, 1, shipped, done, 1, 99.0),
        (3, "created", 0, 0, 0.0, 0, None, None, 0, 0.0),
    ]


def test_rolling_revenue_spans_seven_calendar_days(spark):
    days = ["2025-01-01 23:59:59", "2025-01-07 00:00:00", "2025-01-08 00:00:00"]
    orders = make(spark, "shop_orders", [order(i, ts=day) for i, day in enumerate(days)] + [order(9, ts=days[0], status="cancelled")])
    items = make(spark, "order_items", [line(0, 0, 1, amount="1.00"), line(1, 1, 1, amount="2.00"), line(2, 2, 1, amount="4.00"), line(3, 9, 1, amount="8.00")])
    got = sorted(tuple(r) for r in trends.rolling_7day_revenue(orders, items).collect())
    assert got == [(dt.date(2025, 1, 1), 1.0, 1.0), (dt.date(2025, 1, 7), 2.0, 3.0), (dt.date(2025, 1, 8), 4.0, 6.0)]


def test_ordered_funnel_needs_each_stage_after_the_one_before(spark):
    at = "2025-01-01 10:0{}:00".format
    rows = [
        # s: cart before the view does not count, the later one does; the purchase comes before the checkout
        event(1, 1, "s", "add_to_cart", at(0), "x"), event(2, 1, "s", "page_view", at(1)), event(3, 1, "s", "add_to_cart", at(3)),
        event(4, 1, "s", "purchase", at(4)), event(5, 1, "s", "checkout", at(5)),
        # r: all stages at the same moment
        *(event(6 + i, 2, "r", kind, at(2), "x") for i, kind in enumerate(["page_view", "add_to_cart", "checkout", " Purchase"])),
        # events without a session are sessions of their own
        event(10, 3, None, "page_view", at(1), "y"), event(11, 3, None, "add_to_cart", at(2), "y"), event(12, 3, "t", "page_view", None, "z"),
    ]
    got = sorted(tuple(r) for r in clickstream.ordered_session_funnel(make(spark, "web_events", rows)).collect())
    assert got == [("x", 2, 2, 2, 1), ("y", 1, 0, 0, 0), ("z", 0, 0, 0, 0)]


def test_stock_accumulates_over_months_with_movements(spark):
    rows = [(1, 1, T("2025-01-31 23:00:00"), 5), (1, 1, T("2025-01-02 00:00:00"), 5), (1, 1, T("2025-03-01 00:00:00"), -12), (1, None, T("2025-03-01 00:00:00"), 7)]
    got = sorted(tuple(r) for r in inventory.stock_on_hand(make(spark, "inventory_movements", rows)).collect())
    assert got == [(1, 1, "2025-01", 10, 10), (1, 1, "2025-03", -12, -2)]


def test_basket_sizes_count_a_product_once(spark):
    items = make(spark, "order_items", [line(1, 1, 1), line(2, 1, 1), line(3, 2, 1), line(4, 3, 1), line(5, 3, 2)])
    assert sorted(tuple(r) for r in baskets.basket_size_distribution(items).collect()) == [(1, 2, 66.67), (2, 1, 33.33)]
