"""Exact rounding, percent text and JSON whole-number parsing."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, half_up_whole, percent_text, whole_number


def _expected(n: int, d: int, places: int):
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def test_half_up_ratio_matches_decimal_rounding(spark):
    rng = random.Random(11)
    cases = [(1, 32, 2), (23 * 100, 40, 0), (5, 1000, 2), (-5, 1000, 2), (1005, 1000, 2), (0, 7, 2), (3, 0, 2)]
    cases += [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6), rng.choice([0, 1, 2, 4])) for _ in range(400)]
    df = spark.createDataFrame(cases, "n long, d long, p int")
    results = {}
    for places in (0, 1, 2, 4):
        rows = (
            df.filter(F.col("p") == places)
            .select("n", "d", half_up_ratio(F.col("n"), F.col("d"), places).alias("r"))
            .collect()
        )
        results.update({(r.n, r.d, places): r.r for r in rows})
    for n, d, p in cases:
        assert results[(n, d, p)] == _expected(n, d, p), (n, d, p)


def test_money_scale_and_whole_rounding(spark):
    df = spark.createDataFrame([("0.05", 2), ("2.50", 1), ("-0.05", 2), ("1.00", 3)], "amount string, n long")
    df = df.select(F.col("amount").cast("decimal(12,2)").alias("a"), "n")
    got = df.select(
        half_up_ratio(F.col("a"), F.col("n"), 2, scale=2).alias("avg"),
        half_up_whole(F.col("a") * 100, F.col("n"), scale=2).alias("pct"),
    ).collect()
    assert [r.avg for r in got] == [0.03, 2.5, -0.03, 0.33]
    assert [r.pct for r in got] == [3, 250, -3, 33]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (5, 4), (0, 0), (1, 200)], "n long, d long")
    got = [r[0] for r in df.select(percent_text(F.col("n"), F.col("d"))).collect()]
    assert got == ["33%", "67%", "125%", None, "1%"]


def test_whole_number_accepts_numbers_and_numeric_text_only(spark):
    texts = ["3", " 12 ", "-1", "3.0", "x", "", None, "1e2", "007"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [3, 12, -1, None, None, None, None, None, 7]
