"""Monthly and daily revenue trends over live orders.

Lines are summed per order before the order's date is attached, so the
join to orders carries one row per order rather than one per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, half_up_whole, local_time, money, month_key, month_label
from shelfwise.functions.sqltext import LIVE, half_up, half_up_whole as sql_whole
from shelfwise.operators.common import LIVE_EXCLUDED, live_orders, orders_excluding
from shelfwise.operators.fulfilment import returns_by_line


def order_totals(items: DataFrame) -> DataFrame:
    """Units, charged revenue (NULL if every amount is NULL) and line count per order."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def _ts(value: str) -> F.Column:
    return local_time(value)


def monthly_growth(
    items: DataFrame,
    orders: DataFrame,
    start: str = "2024-09-01",
    end: str = "2025-09-01",
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Monthly units and revenue in ``[start, end)`` with month-over-month change.

    The previous month is the preceding month present in the output; the
    change of revenue compares the rounded revenues. The window that finds
    it runs over one row per month of the range.
    """
    dated = orders_excluding(orders, exclude_statuses).filter(
        (F.col("order_datetime") >= _ts(start)) & (F.col("order_datetime") < _ts(end))
    ).select("order_id", F.trunc("order_datetime", "month").alias("_month"))
    monthly = (
        order_totals(items)
        .join(dated, "order_id")
        .groupBy("_month")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    w = Window.orderBy("_month")
    prev_units = F.lag("units").over(w)
    prev_revenue = F.lag("revenue").over(w)
    return (
        monthly.select(
            "_month",
            month_label("_month").alias("month"),
            F.col("units").cast("long").alias("units"),
            money("revenue").alias("revenue"),
            half_up_whole((F.col("units") - prev_units) * 100, prev_units).alias(
                "units_change_pct"
            ),
            half_up_whole((F.col("revenue") - prev_revenue) * 100, prev_revenue, scale=2).alias(
                "revenue_change_pct"
            ),
        )
        .orderBy("_month")
        .drop("_month")
    )


MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', o.order_datetime) AS m0, sum(i.quantity) AS units,
         sum(i.line_amount) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.order_datetime >= TIMESTAMP '2024-09-01' AND o.order_datetime < TIMESTAMP '2025-09-01'
  GROUP BY 1),
p AS (SELECT *, lag(units) OVER (ORDER BY m0) AS pu, lag(revenue) OVER (ORDER BY m0) AS pr FROM m)
SELECT strftime(m0, '%b-%Y') AS month, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DOUBLE) AS revenue,
       {sql_whole("(units - pu) * 100", "pu")} AS units_change_pct,
       {sql_whole("(revenue - pr) * 100", "pr", scale=2)} AS revenue_change_pct
FROM p ORDER BY m0
"""


def monthly_aov(items: DataFrame, orders: DataFrame, exclude_statuses: Sequence[str] = LIVE_EXCLUDED) -> DataFrame:
    """Average order value per calendar month of live orders, over all history.

    Orders without lines do not count; orders with no time form a NULL month.
    Rows come back in month order.
    """
    per_order = order_totals(items).join(
        orders_excluding(orders, exclude_statuses).select("order_id", "order_datetime"), "order_id"
    )
    monthly = per_order.groupBy(F.trunc("order_datetime", "month").alias("_month")).agg(
        F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_orders")
    )
    return (
        monthly.select(
            "_month",
            month_label("_month").alias("month"),
            half_up_ratio(F.col("_revenue"), F.col("_orders"), 2, scale=2).alias(
                "avg_order_value"
            ),
        )
        .orderBy(F.asc_nulls_first("_month"))
        .drop("_month")
    )


MONTHLY_AOV_SQL = f"""
SELECT strftime(date_trunc('month', o.order_datetime), '%b-%Y') AS month,
       {half_up("sum(i.line_amount)", "count(DISTINCT o.order_id)", 2, scale=2)} AS avg_order_value
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE {LIVE}
GROUP BY date_trunc('month', o.order_datetime)
ORDER BY date_trunc('month', o.order_datetime) NULLS FIRST
"""


def net_revenue_by_month(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross charged revenue, refunds on those sales and net revenue per order month."""
    refunds = items.select("order_item_id", "order_id").join(
        returns_by_line(returns).select("order_item_id", "refund"), "order_item_id"
    )
    refunds_per_order = refunds.groupBy("order_id").agg(F.sum("refund").alias("refunds"))
    per_order = order_totals(items).join(refunds_per_order, "order_id", "left")
    dated = live_orders(orders).filter(F.col("order_datetime").isNotNull()).select(
        "order_id", month_key("order_datetime").alias("month")
    )
    zero = F.lit(0)
    monthly = (
        per_order.join(dated, "order_id")
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("revenue"), zero).alias("gross"),
            F.coalesce(F.sum("refunds"), zero).alias("refunds"),
        )
    )
    return monthly.select(
        "month",
        money("gross").alias("gross"),
        money("refunds").alias("refunds"),
        money(F.col("gross") - F.col("refunds")).alias("net"),
    )


NET_REVENUE_BY_MONTH_SQL = f"""
WITH lines AS (
  SELECT i.order_item_id, i.line_amount, strftime(o.order_datetime, '%Y-%m') AS month
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.order_datetime IS NOT NULL),
g AS (SELECT month, coalesce(sum(line_amount), 0) AS gross FROM lines GROUP BY 1),
r AS (SELECT l.month, sum(r.refund_amount) AS refunds
      FROM order_returns r JOIN lines l ON r.order_item_id = l.order_item_id GROUP BY 1)
SELECT g.month, CAST(g.gross AS DOUBLE) AS gross, CAST(coalesce(r.refunds, 0) AS DOUBLE) AS refunds,
       CAST(g.gross - coalesce(r.refunds, 0) AS DOUBLE) AS net
FROM g LEFT JOIN r ON g.month = r.month
"""


def rolling_7day_revenue(orders: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Daily live revenue and its trailing ``days``-calendar-day total.

    Instead of a window over one partition of all days, each day's revenue
    is sent to itself and the ``days - 1`` following dates and summed there;
    days without lines count 0.
    """
    daily = (
        order_totals(items)
        .join(
            live_orders(orders)
            .filter(F.col("order_datetime").isNotNull())
            .select("order_id", F.to_date("order_datetime").alias("order_date")),
            "order_id",
        )
        .groupBy("order_date")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    )
    spread = (
        daily.select("order_date", "revenue", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead"))
        .select(F.date_add("order_date", F.col("_ahead").cast("int")).alias("order_date"), "revenue")
        .groupBy("order_date")
        .agg(F.sum("revenue").alias("revenue_7d"))
    )
    return daily.join(spread, "order_date").select(
        "order_date", money("revenue").alias("revenue"), money("revenue_7d").alias("revenue_7d")
    )


ROLLING_7DAY_REVENUE_SQL = f"""
WITH d AS (
  SELECT CAST(o.order_datetime AS DATE) AS order_date, coalesce(sum(i.line_amount), 0) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.order_datetime IS NOT NULL GROUP BY 1)
SELECT a.order_date, CAST(a.revenue AS DOUBLE) AS revenue, CAST(sum(b.revenue) AS DOUBLE) AS revenue_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY a.order_date, a.revenue
"""


def store_monthly_revenue(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, units and revenue per store and month, with the store's revenue rank that month.

    The rank window is partitioned by month and sees one row per store.
    """
    dated = (
        live_orders(orders)
        .filter(F.col("order_datetime").isNotNull())
        .select("order_id", "store_id", month_key("order_datetime").alias("month"))
    )
    monthly = (
        order_totals(items)
        .join(dated, "order_id")
        .groupBy("store_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .join(stores.select("store_id", "store_name"), "store_id")
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"))
    return monthly.select(
        "store_id",
        "store_name",
        "month",
        F.col("orders").cast("long"),
        F.col("units").cast("long"),
        money("revenue").alias("revenue"),
        F.rank().over(w).cast("int").alias("month_rank"),
    )


STORE_MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT o.store_id, strftime(o.order_datetime, '%Y-%m') AS month, count(DISTINCT o.order_id) AS orders,
         sum(i.quantity) AS units, sum(i.line_amount) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.order_datetime IS NOT NULL AND o.store_id IN (SELECT store_id FROM stores)
  GROUP BY 1, 2)
SELECT m.store_id, s.store_name, m.month, CAST(m.orders AS BIGINT) AS orders, CAST(m.units AS BIGINT) AS units,
       CAST(m.revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC NULLS LAST) AS INTEGER) AS month_rank
FROM m JOIN stores s ON m.store_id = s.store_id
"""
