"""Worked examples of carts, next purchases, order-time features and the revenue stream. All rows are made up for the tests."""

from __future__ import annotations

import itertools

from shelfwise.operators import affinity, history, journeys
from shelfwise.streaming import store_revenue
from tests.test_hand_cases import D, T, event, line, make, order


def cart(product, quantity=None):
    return f'{{"product_id": {product}}}' if quantity is None else f'{{"product_id": {product}, "quantity": {quantity}}}'


def test_what_is_left_in_carts(spark):
    at = "2025-01-01 10:00:0{}".format
    events = make(spark, "web_events", [
        event(1, None, "a", "remove_from_cart", at(1), payload=cart(5, 1)), event(2, None, "a", " Add_To_Cart", at(2), payload=cart(5, 3)), event(2, None, "a", " Add_To_Cart", at(2), payload=cart(5, 3)),
        event(3, 9, "a", "page_view", at(5)), event(4, 7, "a", None, None), event(5, None, "a", "add_to_cart", at(3), payload=cart(6)), event(6, None, "a", "remove_from_cart", at(4), payload=cart(6, -4)),
        event(7, 1, "b", "add_to_cart", at(1), payload=cart(5)), event(8, 1, "b", "purchase", None),
        event(9, 1, None, "add_to_cart", None, payload=cart(8, 2)), event(10, 1, None, "purchase", at(1)),
        event(11, 1, "c", "add_to_cart", at(1), payload="broken"), event(12, 1, "d", "remove_from_cart", at(1), payload=cart(5)),
    ])
    rows = {tuple(r) for r in journeys.abandoned_carts(events).collect()}
    assert rows == {("a", 5, 7, 2, T(at(5))), ("null_session_9", 8, 1, 2, None)}


def test_next_purchases_need_a_later_order(spark):
    days = {1: "2025-01-01", 2: "2025-01-02", 3: "2025-01-03"}
    orders, items, n = [], [], itertools.count(1)
    baskets = {c: [(1, [10]), (2, [20]), (3, [10])] for c in (1, 2, 3)} | {4: [(1, [10, 20]), (1, [20])], None: [(1, [10]), (2, [20])]}
    for customer, bought in baskets.items():
        for day, products in bought:
            o = next(n)
            orders.append(order(o, customer=customer, ts=f"{days[day]} 10:00:00", status=None))
            items += [line(next(n), o, p) for p in products] * 2
    found = affinity.next_purchase_affinity(make(spark, "order_items", items), make(spark, "shop_orders", orders)).collect()
    assert {tuple(r) for r in found} == {(a, b, 3, 0.75, 0.75, 0.75) for a, b in ((10, 20), (20, 10), (10, 10))}


def test_features_see_only_what_came_before(spark):
    ordered = "2025-03-31 10:00:00"
    orders = make(spark, "shop_orders", [
        order(1, ts="2025-03-01 23:00:00", status="cancelled"), order(2, ts=ordered), order(3, ts=ordered), order(4, ts="2025-03-31 12:00:00"),
        order(5, customer=2, ts=ordered), order(6, customer=None), order(7, ts=None),
    ])
    items = make(spark, "order_items", [line(1, 1, 1, amount="0.10"), line(2, 1, 1, amount="0.20"), line(3, 2, 1, amount="5.00"), (4, 3, 1, 1, D("1.00"), None), line(5, 7, 1)])
    events = make(spark, "web_events", [
        event(1, 1, "a", "purchase", "2025-03-01 10:00:00"), event(1, 1, "a", "purchase", "2025-03-01 10:00:00"),  # exactly 30 days before
        event(2, 1, "b", "add_to_cart", "2025-03-01 09:59:59"), event(3, 1, "b", "add_to_cart", ordered),  # around the period
        event(4, 1, "c", "view", "2025-01-01 10:00:00"), event(5, 1, "c", "view", "2025-03-20 10:00:00"), event(6, 1, "c", " Purchase", "2025-03-25 10:00:00"),
        event(7, 1, None, "add_to_cart", "2025-03-31 09:59:59"), event(8, 1, "d", "purchase", None), event(9, None, "e", "purchase", "2025-03-30 10:00:00"),
    ])
    rows = {r[0]: tuple(r[1:]) for r in history.order_time_features(items, orders, events).collect()}
    assert rows == {
        1: (1, 0, 0.0, None, 2, 1, 1), 2: (1, 1, 0.3, 30, 2, 1, 2), 3: (1, 1, 0.3, 30, 2, 1, 2),
        4: (1, 3, 5.3, 0, 2, 2, 1), 5: (2, 0, 0.0, None, 0, 0, 0),
    }


def test_only_orders_and_whole_days_are_summed_up_for_features(spark, monkeypatch):
    """Many events of a day go on as one row; orders that come twice and rows without a type or amount count as before."""
    kept, cut_lineage = [], history.cut_lineage

    def counting(df):
        kept.append(df.count())
        return cut_lineage(df)

    monkeypatch.setattr(history, "cut_lineage", counting)
    orders = make(spark, "shop_orders", [order(1, ts="2025-03-01 10:00:00")] * 2 + [order(2, ts="2025-03-03 10:00:00")])
    items = make(spark, "order_items", [line(1, 1, 1, amount="0.30"), (2, 1, 1, 1, D("1.00"), None)])
    day = [event(i, 1, "a", "add_to_cart" if i % 2 else None, f"2025-03-02 10:{i:02}:00") for i in range(60)]
    rows = sorted(tuple(r) for r in history.order_time_features(items, orders, make(spark, "web_events", day)).collect())
    assert rows == [(1, 1, 0, 0.0, None, 0, 0, 0)] * 2 + [(2, 1, 2, 0.6, 2, 1, 30, 0)]
    # two times of orders, the day of the events and the day on which they leave the period
    assert kept == [4]


def test_revenue_is_the_same_for_every_order_of_arrival(spark, tmp_path):
    parts = {
        "shop_orders": [order(1), order(2, store=None), order(3, status=" Cancelled"), order(4, ts=None), order(5)],
        "order_items": [line(1, 1, 1, amount="2.10"), line(2, 1, 1, amount="0.20"), line(3, 2, 1, amount="4.00"), line(4, 3, 1), line(5, 4, 1)],
        "order_returns": [(1, 1, D("0.10")), (1, 1, D("0.10")), (3, 1, None), (4, 1, D("1.00"))],
    }
    day = T("2025-01-05 00:00:00").date()
    want = {(1, day, 1, 2.3, 0.2, 2.1), (None, day, 1, 4.0, 0.0, 4.0)}
    for arrival in (("order_returns", "order_items", "shop_orders"), ("shop_orders", "order_returns", "order_items")):
        root = tmp_path / arrival[0]
        sources = {name: str(root / name) for name in parts}
        for name, rows in parts.items():
            make(spark, name, rows).limit(0).write.parquet(sources[name])
        for turn in (slice(0, 2), slice(2, None)):
            for name in arrival:
                make(spark, name, parts[name][turn]).coalesce(1).write.mode("append").parquet(sources[name])
                # each run starts anew from the checkpoint
                store_revenue.streaming_store_revenue(spark, sources, str(root / "table"), str(root / "checkpoint"))
        assert {tuple(r) for r in store_revenue.read_store_revenue(spark, str(root / "table")).collect()} == want


def test_revenue_stream_keeps_its_rows_out_of_memory(spark, tmp_path, monkeypatch):
    """Rows that wait for others are kept in files, which are folded now and then, not in a state store."""
    monkeypatch.setattr("shelfwise.sources.changes.UNFOLDED", 2)
    sources = {name: str(tmp_path / name) for name in store_revenue.TABLES}
    for n in range(5):  # a line comes a batch before its order and a batch after its return
        for name, row in (("order_returns", (n + 1, 1, D("0.50"))), ("order_items", line(n, n, 1, amount="2.00")), ("shop_orders", order(n - 1))):
            make(spark, name, [row]).coalesce(1).write.mode("append").parquet(sources[name])
    query = store_revenue.streaming_store_revenue(spark, sources, str(tmp_path / "table"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert len(query.recentProgress) >= 5 and not any(p.stateOperators for p in query.recentProgress)
    (found,) = store_revenue.read_store_revenue(spark, str(tmp_path / "table")).collect()
    assert (found["orders"], found["revenue"], found["refunds"]) == (4, 8.0, 1.5)
