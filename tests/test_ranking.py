"""Scalable ranking helpers against brute force: equal buckets, global row numbers, prefix maxima."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.common import (
    bucket_of_rank,
    with_equal_buckets,
    with_global_row_number,
    with_prefix_max,
)


def _ntile(n: int, k: int) -> list[int]:
    q, m = divmod(n, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (q + 1 if b <= m else q)
    return out


@pytest.mark.parametrize("k", [1, 3, 4, 5, 7])
def test_bucket_formula_equals_ntile(spark, k):
    rows = [(n, r) for n in range(1, 40) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    got = {(x.n, x.r): x.b for x in df.select("n", "r", bucket_of_rank(F.col("r"), F.col("n"), k).alias("b")).collect()}
    for n in range(1, 40):
        assert [got[(n, r)] for r in range(1, n + 1)] == _ntile(n, k)


def test_equal_buckets_split_ties_by_id(spark):
    rng = random.Random(3)
    # made-up values with heavy ties: most rows share one value
    rows = [(i, 1 if rng.random() < 0.6 else rng.randint(1, 9)) for i in range(1, 502)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    got = {r.id: r.bucket for r in with_equal_buckets(df, [F.asc("v"), F.asc("id")], 4).collect()}
    ordered = sorted(rows, key=lambda t: (t[1], t[0]))
    want = dict(zip([i for i, _ in ordered], _ntile(len(rows), 4)))
    assert got == want


def test_global_row_number_is_dense_and_ordered(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    got = sorted((r.row_number, r.v, r.id) for r in with_global_row_number(df, [F.desc("v"), F.asc("id")]).collect())
    want = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert [g[0] for g in got] == list(range(1, 301))
    assert [(g[2], g[1]) for g in got] == [(i, v) for i, v in want]


def test_prefix_max_equals_running_maximum(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    got = {r.id: r.m for r in with_prefix_max(df, [F.asc("id")], "v", "m").collect()}
    best = None
    for i, v in rows:
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)
