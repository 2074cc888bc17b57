"""Recommendations: rules on made-up rows, and hits in later purchases on the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shelfwise.operators.recommendations import product_recommendations, purchases
from shelfwise.sources import read_table
from tests.conftest import data_dir
from tests.test_hand_cases import line, make, order, product


def test_own_habits_and_what_is_left(spark):
    products = make(spark, "products", [product(i, category="a" if i < 10 else None) for i in (*range(1, 7), *range(11, 17))])
    orders = make(spark, "shop_orders", [order(i, customer=i) for i in range(1, 5)] + [order(8, customer=1, ts="2025-07-01 00:00:00"), order(9, customer=8, status="cancelled"), order(10, customer=None)])
    baskets = {1: range(1, 7), 2: [11, 12, 13], 3: [11, 1], 4: [1, 99], 8: [11], 9: [1], 10: [16]}
    items = make(spark, "order_items", [line(100 * o + p, o, p) for o, ps in baskets.items() for p in ps])
    rows = defaultdict(list)
    for r in product_recommendations(items, orders, products, n=10, habit=1).orderBy("customer_id", "rank").collect():
        rows[r["customer_id"]].append((r["rank"], r["product_id"], r["score"]))
    assert set(rows) == {1, 2, 3, 4}
    assert [p for _, p, _ in rows[1]] == [11, 12, 13, 14, 15, 16]
    assert [p for _, p, _ in rows[2]][:2] == [1, 2] and rows[2][-1][0] == 9
    assert all([r for r, _, _ in x] == list(range(1, len(x) + 1)) and [s for *_, s in x] == sorted((s for *_, s in x), reverse=True) for x in rows.values())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recommendations_hit_later_purchases(spark, scale):
    tables = [read_table(spark, data_dir(scale), n) for n in ("order_items", "shop_orders", "products")]
    before, after = defaultdict(set), defaultdict(set)
    for r in purchases(*tables).selectExpr("customer_id", "product_id", "bought_at < '2025-07-01' AS early").collect():
        (before if r["early"] else after)[r["customer_id"]].add(r["product_id"])
    buyers = Counter(p for ps in before.values() for p in ps)
    popular = sorted((r["product_id"] for r in tables[2].collect()), key=lambda p: (-buyers[p], p))
    plain = 0
    for customer, ps in before.items():
        left = (p for p in popular if p not in ps)
        plain += sum(p in after[customer] for _, p in zip(range(10), left))
    got = product_recommendations(*tables).collect()
    assert {(r["customer_id"], r["rank"]) for r in got} == {(c, k + 1) for c, ps in before.items() for k in range(min(10, len(popular) - len(ps)))}
    assert len({(r["customer_id"], r["product_id"]) for r in got}) == len(got) and not any(r["product_id"] in before[r["customer_id"]] for r in got)
    assert sum(r["product_id"] in after[r["customer_id"]] for r in got) >= 0.8 * plain
