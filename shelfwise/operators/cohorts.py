"""Customer cohorts, retention and value reports over orders.

No report here sorts a customer's orders in a per-customer window: one
account places about 3% of all orders, and a window would put all of them
in one task. The first order is a ``min`` aggregate (combined on every
executor before the shuffle); the second is the ``min`` over the orders
after it, found with a join that spreads the busiest customers over many
tasks (``join_spreading_hot_keys``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, half_up_whole, money, month_key, percent_text
from shelfwise.functions.sqltext import LIVE, half_up, half_up_whole as sql_whole
from shelfwise.operators.common import join_spreading_hot_keys, live_orders, orders_excluding, time_order_key, with_equal_buckets
from shelfwise.operators.fulfilment import returns_by_line
from shelfwise.operators.trends import order_totals

NO_SECOND_ORDER = "No Second Order"


def cohort_label(days: F.Column, bounds: tuple[int, ...] = (30, 60, 90)) -> F.Column:
    """``Cohort 1`` for 0..bounds[0] days, ``Cohort 2`` up to bounds[1], ..., the last above all bounds."""
    label = F.when((days >= 0) & (days <= bounds[0]), F.lit("Cohort 1"))
    for i in range(1, len(bounds)):
        label = label.when((days > bounds[i - 1]) & (days <= bounds[i]), F.lit(f"Cohort {i + 1}"))
    label = label.when(days > bounds[-1], F.lit(f"Cohort {len(bounds) + 1}"))
    return label.otherwise(F.lit(NO_SECOND_ORDER))


def repeat_purchase_cohorts(
    orders: DataFrame,
    bounds: tuple[int, ...] = (30, 60, 90),
    include_single: bool = False,
    exclude_statuses: Sequence[str] = (),
) -> DataFrame:
    """First and second order per customer, the calendar days between them and the cohort.

    Orders of any status with a customer are ranked by time (NULL first),
    then order id. ``include_single=True`` also lists one-order customers.
    """
    known = orders_excluding(orders, exclude_statuses).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", time_order_key("order_datetime", "order_id").alias("_key")
    )
    first = known.groupBy("customer_id").agg(F.min("_key").alias("_first"))
    second = (
        join_spreading_hot_keys(known, first, "customer_id", "order_id")
        .filter(F.col("_key") > F.col("_first"))
        .groupBy("customer_id")
        .agg(F.min("_key").alias("_second"))
    )
    how = "left" if include_single else "inner"
    pairs = first.join(second, "customer_id", how)
    first_at = F.col("_first.time")
    second_at = F.col("_second.time")
    days = F.datediff(F.to_date(second_at), F.to_date(first_at))
    return pairs.select(
        "customer_id",
        first_at.alias("first_order_at"),
        second_at.alias("second_order_at"),
        days.cast("int").alias("days_between"),
        cohort_label(days, bounds).alias("cohort"),
    )


_COHORTS_SQL = """
WITH r AS (
  SELECT customer_id, order_datetime,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime ASC NULLS FIRST, order_id) AS rn
  FROM shop_orders WHERE customer_id IS NOT NULL),
p AS (
  SELECT a.customer_id, a.order_datetime AS first_order_at, b.order_datetime AS second_order_at,
         CAST(date_diff('day', CAST(a.order_datetime AS DATE), CAST(b.order_datetime AS DATE)) AS INTEGER) AS d
  FROM r a {join} r b ON a.customer_id = b.customer_id AND b.rn = 2
  WHERE a.rn = 1 {extra})
SELECT customer_id, first_order_at, second_order_at, d AS days_between,
       CASE WHEN d BETWEEN 0 AND 30 THEN 'Cohort 1' WHEN d BETWEEN 31 AND 60 THEN 'Cohort 2'
            WHEN d BETWEEN 61 AND 90 THEN 'Cohort 3' WHEN d > 90 THEN 'Cohort 4'
            ELSE 'No Second Order' END AS cohort
FROM p
"""
REPEAT_PURCHASE_COHORTS_SQL = _COHORTS_SQL.format(join="JOIN", extra="")
REPEAT_PURCHASE_COHORTS_INCLUDE_SINGLE_SQL = _COHORTS_SQL.format(join="LEFT JOIN", extra="")


def cohort_distribution(cohorts: DataFrame) -> DataFrame:
    """Customers per cohort and their whole-percent share of all cohort rows."""
    total = cohorts.select(F.count(F.lit(1))).scalar()
    return (
        cohorts.groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("cohort", "customers", percent_text(F.col("customers"), total).alias("share"))
        .orderBy("cohort")
    )


COHORT_DISTRIBUTION_SQL = f"""
WITH c AS ({REPEAT_PURCHASE_COHORTS_SQL})
SELECT cohort, count(*) AS customers,
       CAST({sql_whole("count(*) * 100", "(SELECT count(*) FROM c)")} AS VARCHAR) || '%' AS share
FROM c GROUP BY cohort
"""


def cohort_avg_gap(cohorts: DataFrame) -> DataFrame:
    """Mean days between first and second order per cohort, rounded to whole days."""
    return (
        cohorts.groupBy("cohort")
        .agg(half_up_whole(F.sum("days_between"), F.count("days_between")).alias("avg_days"))
        .orderBy("cohort")
    )


COHORT_AVG_GAP_SQL = f"""
WITH c AS ({REPEAT_PURCHASE_COHORTS_SQL})
SELECT cohort, {sql_whole("sum(days_between)", "count(days_between)")} AS avg_days
FROM c GROUP BY cohort
"""


def _active_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, month start) pairs of live orders with a customer and a time."""
    return (
        live_orders(orders)
        .filter(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
        .select("customer_id", F.trunc("order_datetime", "month").alias("_month"))
        .distinct()
    )


def cohort_retention_matrix(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again 0, 1, 2 ... months later.

    Orders are reduced to distinct (customer, month) pairs first, so even the
    busiest account contributes at most one row per month.
    """
    active = _active_months(orders)
    first = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(first, "customer_id")
        .select(
            "_cohort",
            F.months_between("_month", "_cohort").cast("int").alias("month_offset"),
        )
        .groupBy("_cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return offsets.join(sizes, "_cohort").select(
        month_key("_cohort").alias("cohort_month"),
        "month_offset",
        F.col("cohort_size").cast("long"),
        F.col("active_customers").cast("long"),
        half_up_ratio(F.col("active_customers") * 100, F.col("cohort_size"), 2).alias(
            "retention_pct"
        ),
    )


COHORT_RETENTION_MATRIX_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_datetime) AS m
  FROM shop_orders WHERE {LIVE} AND customer_id IS NOT NULL AND order_datetime IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.c, a.m) AS INTEGER) AS month_offset,
       CAST(s.n AS BIGINT) AS cohort_size, count(*) AS active_customers,
       {half_up("count(*) * 100", "s.n", 2)} AS retention_pct
FROM a JOIN f ON a.customer_id = f.customer_id JOIN s ON f.c = s.c
GROUP BY f.c, a.m, s.n
"""


def new_vs_returning_customers(orders: DataFrame) -> DataFrame:
    """Active customers per month split into first-time and returning buyers."""
    active = _active_months(orders)
    first = active.groupBy("customer_id").agg(F.min("_month").alias("_first"))
    monthly = (
        active.join(first, "customer_id")
        .groupBy("_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("_month") == F.col("_first")).alias("new_customers"),
        )
    )
    return monthly.select(
        month_key("_month").alias("month"),
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_datetime) AS m
  FROM shop_orders WHERE {LIVE} AND customer_id IS NOT NULL AND order_datetime IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, count(*) AS active_customers,
       count(*) FILTER (WHERE a.m = f.c) AS new_customers,
       count(*) - count(*) FILTER (WHERE a.m = f.c) AS returning_customers
FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY a.m
"""


def _live_order_values(orders: DataFrame, items: DataFrame, returns: DataFrame | None) -> DataFrame:
    """Live orders with their revenue and, when returns are given, refunds."""
    per_order = live_orders(orders).select("order_id", "customer_id", "order_datetime").join(
        order_totals(items).select("order_id", "revenue"), "order_id", "left"
    )
    if returns is not None:
        refunds = (
            items.select("order_item_id", "order_id")
            .join(returns_by_line(returns).select("order_item_id", "refund"), "order_item_id")
            .groupBy("order_id")
            .agg(F.sum("refund").alias("refunds"))
        )
        per_order = per_order.join(refunds, "order_id", "left")
    return per_order


def customer_order_summary(
    customers: DataFrame, orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Per registered customer: live orders, first and last order, revenue, refunds and net revenue."""
    per_customer = (
        _live_order_values(orders, items, returns)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
            F.sum("revenue").alias("revenue"),
            F.sum("refunds").alias("refunds"),
        )
    )
    zero = F.lit(0)
    revenue = F.coalesce("revenue", zero)
    refunds = F.coalesce("refunds", zero)
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("live_orders", zero).cast("long").alias("live_orders"),
        "first_order_at",
        "last_order_at",
        money(revenue).alias("revenue"),
        money(refunds).alias("refunds"),
        money(revenue - refunds).alias("net_revenue"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH lo AS (SELECT order_id, customer_id, order_datetime FROM shop_orders WHERE {LIVE}),
rev AS (SELECT i.order_id, sum(i.line_amount) AS revenue FROM order_items i GROUP BY 1),
ref AS (SELECT i.order_id, sum(r.refund_amount) AS refunds
        FROM order_returns r JOIN order_items i ON r.order_item_id = i.order_item_id GROUP BY 1),
pc AS (SELECT lo.customer_id, count(*) AS n, min(lo.order_datetime) AS f, max(lo.order_datetime) AS l,
              coalesce(sum(rev.revenue), 0) AS revenue, coalesce(sum(ref.refunds), 0) AS refunds
       FROM lo LEFT JOIN rev ON lo.order_id = rev.order_id LEFT JOIN ref ON lo.order_id = ref.order_id
       GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(pc.n, 0) AS BIGINT) AS live_orders, pc.f AS first_order_at,
       pc.l AS last_order_at, CAST(coalesce(pc.revenue, 0) AS DOUBLE) AS revenue,
       CAST(coalesce(pc.refunds, 0) AS DOUBLE) AS refunds,
       CAST(coalesce(pc.revenue, 0) - coalesce(pc.refunds, 0) AS DOUBLE) AS net_revenue
FROM customers c LEFT JOIN pc ON c.customer_id = pc.customer_id
"""


def rfm_segments(orders: DataFrame, items: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..groups for every buying customer.

    Each score splits the customers into equal-sized groups by a global rank
    (ties by customer id), computed with a range-partitioned sort rather
    than an unpartitioned ``ntile`` window.
    """
    anchor = orders.select(F.max("order_datetime")).scalar()
    base = (
        _live_order_values(orders, items, None)
        .filter(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_datetime").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("_monetary"),
        )
        .select(
            "customer_id",
            F.datediff(F.to_date(anchor), F.to_date("_last")).cast("int").alias("recency_days"),
            "frequency",
            "_monetary",
        )
    )
    cid = F.asc("customer_id")
    scored = with_equal_buckets(base, [F.desc("recency_days"), cid], groups, "r_score")
    scored = with_equal_buckets(scored, [F.asc("frequency"), cid], groups, "f_score")
    scored = with_equal_buckets(scored, [F.asc("_monetary"), cid], groups, "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        money("_monetary").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


RFM_SEGMENTS_SQL = f"""
WITH lo AS (SELECT order_id, customer_id, order_datetime FROM shop_orders
            WHERE {LIVE} AND customer_id IS NOT NULL AND order_datetime IS NOT NULL),
rev AS (SELECT order_id, sum(line_amount) AS revenue FROM order_items GROUP BY 1),
b AS (SELECT lo.customer_id,
             CAST(date_diff('day', CAST(max(lo.order_datetime) AS DATE),
                  CAST((SELECT max(order_datetime) FROM shop_orders) AS DATE)) AS INTEGER) AS recency_days,
             count(*) AS frequency, coalesce(sum(rev.revenue), 0) AS monetary
      FROM lo LEFT JOIN rev ON lo.order_id = rev.order_id GROUP BY 1)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM b
"""
