"""Frequent product sets, rules and co-purchase clusters against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import affinity
from shelfwise.sources import read_table
from shelfwise.sources.schema import RETAIL_SCHEMAS


def _baskets(seed: int = 1, n: int = 60):
    rng = random.Random(seed)
    # made-up baskets: a few popular products and a long tail, some repeated lines
    out = []
    for order in range(1, n + 1):
        size = rng.choice([1, 1, 2, 3, 3, 4])
        products = [rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]) for _ in range(size)]
        out.append((order, products))
    return out


def _items(spark, baskets):
    rows, line = [], 0
    for order, products in baskets:
        for p in products:
            line += 1
            rows.append((line, order, p, 1, Decimal("1.00"), Decimal("1.00")))
    return spark.createDataFrame(rows, RETAIL_SCHEMAS["order_items"])


def _brute_itemsets(baskets, per_mille):
    sets = [frozenset(p) for _, p in baskets]
    need = -(-len(sets) * per_mille // 1000)
    counts = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            for sub in itertools.combinations(sorted(s), k):
                counts[sub] += 1
    return {k: v for k, v in counts.items() if v >= need}, len(sets)


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    baskets = _baskets()
    items = _items(spark, baskets)
    freq, n = _brute_itemsets(baskets, 100)
    got = {tuple(r["items"]): r["orders"] for r in affinity.frequent_itemsets(items, 100).collect()}
    assert got == freq
    rules = affinity.association_rules(affinity.frequent_itemsets(items, 100), n, 0.1).collect()
    want = {}
    for z, cz in freq.items():
        if len(z) < 2:
            continue
        for y in z:
            x = tuple(v for v in z if v != y)
            conf = cz / freq[x]
            if conf >= 0.1:
                want[(x, y)] = (cz, cz / n, conf, conf * n / freq[(y,)])
    got_rules = {(tuple(r.antecedent), r.consequent): (r.orders, r.support, r.confidence, r.lift) for r in rules}
    assert got_rules.keys() == want.keys()
    for k, v in want.items():
        assert got_rules[k][0] == v[0]
        assert all(abs(a - b) < 1e-12 for a, b in zip(got_rules[k][1:], v[1:]))


def test_default_support_on_small_tables(spark, small_location):
    items = read_table(spark, small_location, "order_items")
    baskets = [(r.order_id, list(r.items)) for r in affinity.order_item_sets(items).collect()]
    freq, _ = _brute_itemsets(baskets, 2)
    got = {tuple(r["items"]): r["orders"] for r in affinity.frequent_itemsets(items).collect()}
    assert got == freq


def test_components_match_union_find(spark, location):
    items = read_table(spark, location, "order_items")
    pairs = Counter()
    for r in affinity.order_item_sets(items).collect():
        for a, b in itertools.combinations(sorted(r["items"]), 2):
            pairs[(a, b)] += 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in pairs.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    got = {r.product_id: (r.component_id, r.component_size) for r in affinity.product_copurchase_components(items).collect()}
    assert got == want


def test_pair_affinity_invariants(spark, location):
    items = read_table(spark, location, "order_items")
    pairs = affinity.product_pair_affinity(items)
    bad = pairs.filter(
        (F.col("product_a") >= F.col("product_b"))
        | (F.col("together") < 3)
        | (F.col("confidence_a_b") > 1)
        | (F.col("confidence_b_a") > 1)
    )
    assert bad.count() == 0 and pairs.count() > 0


def test_pair_counts_exact_with_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(affinity, "PIECE", 4)
    rng = random.Random(21)
    # made-up orders: many small baskets plus a few very large ones
    baskets = [(o, [rng.randint(1, 12) for _ in range(rng.choice([1, 2, 3]))]) for o in range(1, 120)]
    baskets += [(1000 + j, list(range(1, 13)) if j < 2 else list(range(3, 11))) for j in range(4)]
    items = _items(spark, baskets)
    want = Counter()
    for _, products in baskets:
        for a, b in itertools.combinations(sorted(set(products)), 2):
            want[(a, b)] += 1
    for min_orders in (3, 5, 6):
        got = {
            (r.product_a, r.product_b): r.together
            for r in affinity.co_purchase_counts(affinity.order_products(items), min_orders).collect()
        }
        assert got == {k: v for k, v in want.items() if v >= min_orders}, min_orders
    # a single large order among small ones
    few = [(o, p) for o, p in baskets if o < 1000] + [(1000, list(range(1, 13)))]
    items = _items(spark, few)
    want = Counter()
    for _, products in few:
        for a, b in itertools.combinations(sorted(set(products)), 2):
            want[(a, b)] += 1
    got = {(r.product_a, r.product_b): r.together for r in affinity.co_purchase_counts(affinity.order_products(items), 3).collect()}
    assert got == {k: v for k, v in want.items() if v >= 3}


def test_rule_confidence_threshold_is_exact(spark):
    # made-up baskets: product 1 in 30 orders, products 1 and 2 together in exactly 3 of them
    baskets = [(o, [1, 2] if o <= 3 else [1]) for o in range(1, 31)] + [(o, [2]) for o in range(31, 34)]
    items = _items(spark, baskets)
    sets = affinity.frequent_itemsets(items, 50)
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in affinity.association_rules(sets, 33, 0.1).collect()}
    assert rules[((1,), 2)] == 3 / 30
