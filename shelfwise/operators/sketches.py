"""Approximate traffic statistics from mergeable sketches.

Distinct counts use Apache DataSketches HLL sketches and quantiles use
Spark's Greenwald-Khanna summaries; both are combined per executor before
the shuffle, so their cost does not grow with the hottest key.

The HLL sketch keeps exact coupon lists while a group is small, so small
days are counted (practically) exactly, and switches to 2^lg_k registers
(standard error about 1.04 / sqrt(2^lg_k), 0.8% at the default) as a
group grows. Spark's ``approx_count_distinct`` has no such small-range
mode: one register collision on a day with 15 visitors is already a 7%
error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import event_type, unique_events
from shelfwise.operators.engagement import payload_fields

PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """Aggregate: estimated distinct non-NULL values. Each gets a mark, as sketches ignore empty text."""
    marked = F.concat(F.lit("="), F.col(col).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)), F.lit(0)).cast("double")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its place, type, rows, NULLs and estimated distinct values.

    All columns are counted in one pass, with a sketch of fixed size each.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(table.schema):
        counts += [F.count(F.col(f"`{field.name}`")).alias(f"known_{i}"), distinct_estimate(f"`{field.name}`").alias(f"distinct_{i}")]
    columns = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"known_{i}")).alias("null_count"), F.col(f"distinct_{i}").alias("distinct_est"),
        )
        for i, field in enumerate(table.schema)
    ]
    return table.agg(*counts).select(F.inline(F.array(*columns)))


def approx_daily_uniques(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct known customers and sessions per calendar day from HLL sketches.

    A day without any known customer (or session) reports 0.
    """
    return (
        events.filter(F.col("event_datetime").isNotNull())
        .groupBy(F.to_date("event_datetime").alias("event_date"))
        .agg(distinct_estimate("customer_id", lg_k).alias("customers_est"), distinct_estimate("session_id", lg_k).alias("sessions_est"))
    )


def approx_quantiles(
    values: DataFrame, column: str, percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of ``column``; rank error at most 1/``accuracy`` of the rows.

    An empty input gives no rows.
    """
    summary = values.agg(
        F.percentile_approx(column, list(percentiles), accuracy).alias("_values")
    )
    return summary.select(
        F.posexplode("_values").alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("_i") + 1).alias("percentile"),
        F.col("value").cast("long"),
    )


def approx_top_viewed_products(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed products with their view counts.

    Views are counted per product with a partial aggregate, so the most
    viewed product is combined on each executor before the shuffle and the
    counts are exact (within any error bound); a top-k keeps ``n`` rows.
    """
    views = events.filter(event_type() == "page_view").select("web_event_id", "event_json")
    product, _ = payload_fields()
    return (
        unique_events(views)
        .select(product.alias("product_id"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("views_est"))
        .orderBy(F.desc("views_est"), F.asc("product_id"))
        .limit(n)
    )
