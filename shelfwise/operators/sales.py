"""Sales reports over live orders.

Each report aggregates order lines to the product grain first (a partial
aggregate on each executor, then one shuffle of at most one row per
product and key), and only then joins the product catalogue. A best
seller on a tenth of all lines therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, local_time, money, month_key
from shelfwise.functions.sqltext import FULFILLED, LIVE, half_up
from shelfwise.operators.common import FULFILLED_EXCLUDED, LIVE_EXCLUDED, in_population, live_orders, orders_excluding


def live_lines(items: DataFrame, orders: DataFrame, *order_cols: str, exclude_statuses: Sequence[str] = LIVE_EXCLUDED) -> DataFrame:
    """Lines of live orders (or another population), carrying the requested order columns."""
    live = orders_excluding(orders, exclude_statuses).select("order_id", *order_cols)
    return items.join(live, "order_id")


def category_sales(items: DataFrame, orders: DataFrame, products: DataFrame, exclude_statuses: Sequence[str] = LIVE_EXCLUDED) -> DataFrame:
    """Charged sales per category over live orders (NULL category is its own row)."""
    per_product = live_lines(items, orders, exclude_statuses=exclude_statuses).groupBy("product_id").agg(
        F.sum("line_amount").alias("sales")
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("sales").alias("sales"))
        .select("category", money("sales").alias("sales"))
    )


CATEGORY_SALES_SQL = f"""
SELECT p.category, CAST(sum(i.line_amount) AS DOUBLE) AS sales
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE {LIVE}
GROUP BY p.category
"""


def top_products_per_category(
    items: DataFrame, orders: DataFrame, products: DataFrame, n: int = 5,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Up to ``n`` best-selling (name, brand) groups per category by units.

    Products sharing name and brand merge. Ties go to the name, then the
    brand, NULL brand first. The per-category window runs over aggregated
    rows (one per name and brand), and Spark limits each group before the
    shuffle.
    """
    per_product = live_lines(items, orders, exclude_statuses=exclude_statuses).groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    grouped = (
        per_product.join(
            products.select("product_id", "category", "product_name", "brand"), "product_id"
        )
        .groupBy("category", "product_name", "brand")
        .agg(F.sum("units").alias("units"))
    )
    w = Window.partitionBy("category").orderBy(
        F.desc("units"), F.asc("product_name"), F.asc_nulls_first("brand")
    )
    return (
        grouped.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .select("category", "product_name", "brand", F.col("units").cast("long"))
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH g AS (
  SELECT p.category, p.product_name, p.brand, sum(i.quantity) AS units
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE {LIVE}
  GROUP BY 1, 2, 3)
SELECT category, product_name, brand, CAST(units AS BIGINT) AS units FROM g
QUALIFY row_number() OVER (PARTITION BY category
                           ORDER BY units DESC, product_name ASC, brand ASC NULLS FIRST) <= 5
"""


def _year_range(year: int):
    return local_time(f"{year}-01-01"), local_time(f"{year + 1}-01-01")


def monthly_category_units(
    items: DataFrame, orders: DataFrame, products: DataFrame, year: int = 2025,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Units per category and calendar month of one year, over live orders.

    The year is a half-open timestamp range, which Parquet can use to skip
    row groups, rather than ``year(ts) = y``, which it cannot.
    """
    start, end = _year_range(year)
    dated = orders_excluding(orders, exclude_statuses).filter(
        (F.col("order_datetime") >= start) & (F.col("order_datetime") < end)
    ).select("order_id", F.month("order_datetime").alias("month_number"))
    per_product = items.join(dated, "order_id").groupBy("product_id", "month_number").agg(
        F.sum("quantity").alias("units")
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month_number")
        .agg(F.sum("units").alias("units"))
        .select(
            "category",
            F.date_format(F.make_date(F.lit(year), "month_number", F.lit(1)), "MMMM").alias(
                "month_name"
            ),
            F.col("month_number").cast("int"),
            F.col("units").cast("long"),
        )
    )


MONTHLY_CATEGORY_UNITS_SQL = f"""
SELECT p.category, monthname(o.order_datetime) AS month_name,
       CAST(month(o.order_datetime) AS INTEGER) AS month_number,
       CAST(sum(i.quantity) AS BIGINT) AS units
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE {LIVE} AND o.order_datetime >= TIMESTAMP '2025-01-01' AND o.order_datetime < TIMESTAMP '2026-01-01'
GROUP BY 1, 2, 3
"""


def category_product_revenue_ranks(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Products ranked by live revenue within their category, gapped and dense.

    NULL revenue (every amount NULL) ranks after all others; equal revenues
    share a rank.
    """
    per_product = live_lines(items, orders).groupBy("product_id").agg(
        F.sum("line_amount").alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"))
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .select(
            "category",
            "product_id",
            money("revenue").alias("revenue"),
            F.rank().over(w).cast("int").alias("revenue_rank"),
            F.dense_rank().over(w).cast("int").alias("revenue_dense_rank"),
        )
    )


CATEGORY_PRODUCT_REVENUE_RANKS_SQL = f"""
WITH r AS (
  SELECT p.category, p.product_id, sum(i.line_amount) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE {LIVE} GROUP BY 1, 2)
SELECT category, product_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_dense_rank
FROM r
"""


def year_over_year_category_units(
    items: DataFrame, orders: DataFrame, products: DataFrame, year: int = 2025
) -> DataFrame:
    """Units per category and month number in ``year`` against ``year - 1``."""
    start, _ = _year_range(year - 1)
    _, end = _year_range(year)
    dated = live_orders(orders).filter(
        (F.col("order_datetime") >= start) & (F.col("order_datetime") < end)
    ).select(
        "order_id",
        F.year("order_datetime").alias("_year"),
        F.month("order_datetime").alias("month_number"),
    )
    per_product = items.join(dated, "order_id").groupBy("product_id", "month_number").agg(
        F.sum(F.when(F.col("_year") == year - 1, F.col("quantity")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("_year") == year, F.col("quantity")).otherwise(0)).alias("after"),
    )
    by_category = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month_number")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    return by_category.select(
        "category",
        F.col("month_number").cast("int"),
        F.col("before").cast("long").alias(f"units_{year - 1}"),
        F.col("after").cast("long").alias(f"units_{year}"),
        half_up_ratio((F.col("after") - F.col("before")) * 100, F.col("before"), 2).alias(
            "change_pct"
        ),
    )


YEAR_OVER_YEAR_CATEGORY_UNITS_SQL = f"""
WITH m AS (
  SELECT p.category, CAST(month(o.order_datetime) AS INTEGER) AS month_number,
         sum(CASE WHEN year(o.order_datetime) = 2024 THEN i.quantity ELSE 0 END) AS u24,
         sum(CASE WHEN year(o.order_datetime) = 2025 THEN i.quantity ELSE 0 END) AS u25
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE {LIVE} AND o.order_datetime >= TIMESTAMP '2024-01-01' AND o.order_datetime < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2)
SELECT category, month_number, CAST(u24 AS BIGINT) AS units_2024, CAST(u25 AS BIGINT) AS units_2025,
       {half_up("(u25 - u24) * 100", "u24", 2)} AS change_pct
FROM m
"""


def sales_cube(items: DataFrame, orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per store city, category and month with all subtotals, under three order populations.

    A totalled dimension is NULL and has its flag set; NULL is also a group of
    its own. Distinct orders do not add up over categories, so each order's
    first category stands for the whole order where categories are totalled.
    All other sums add up, and the subtotals are made from one small table of
    cells rather than from the lines.
    """
    populations = {"all": (), "live": LIVE_EXCLUDED, "fulfilled": FULFILLED_EXCLUDED}
    known = orders.select(
        "order_id", "store_id", month_key("order_datetime").alias("month"), *(in_population(x).alias(name) for name, x in populations.items())
    )
    per_order = (
        items.select("order_id", "product_id", "line_amount")
        .join(products.select("product_id", "category"), "product_id", "left")
        .join(known, "order_id")
        .groupBy("order_id", "store_id", "month", *populations, "category")
        .agg(F.sum("line_amount").alias("revenue"))
        # an order has few categories, so this window stays small
        .withColumn("first", F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1)
    )
    cells = per_order.groupBy("store_id", "category", "month").agg(
        *(F.sum(F.col(p).cast("long")).alias(f"parts_{p}") for p in populations),
        *(F.sum((F.col(p) & F.col("first")).cast("long")).alias(f"orders_{p}") for p in populations),
        *(F.sum(F.when(F.col(p), F.col("revenue"))).alias(f"revenue_{p}") for p in populations),
    )
    flags = {c: F.grouping(c).cast("int") for c in ("city", "category", "month")}
    return (
        cells.join(stores.select("store_id", "city"), "store_id", "left")
        .cube(*flags)
        .agg(
            *(flag.alias(f"{c}_total") for c, flag in flags.items()),
            *(F.when(flags["category"] == 1, F.sum(f"orders_{p}")).otherwise(F.sum(f"parts_{p}")).alias(f"orders_{p}") for p in populations),
            *(F.coalesce(money(F.sum(f"revenue_{p}")), F.lit(0.0)).alias(f"revenue_{p}") for p in populations),
        )
        .select(*flags, *(f"{c}_total" for c in flags), *(f"orders_{p}" for p in populations), *(f"revenue_{p}" for p in populations))
    )


SALES_CUBE_SQL = f"""
WITH l AS (
  SELECT s.city, p.category, strftime(o.order_datetime, '%Y-%m') AS month, o.order_id, i.line_amount AS amount,
         coalesce({LIVE}, false) AS live, coalesce({FULFILLED}, false) AS fulfilled
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN stores s ON o.store_id = s.store_id LEFT JOIN products p ON i.product_id = p.product_id)
SELECT city, category, month, CAST(grouping(city) AS INTEGER) AS city_total,
       CAST(grouping(category) AS INTEGER) AS category_total, CAST(grouping(month) AS INTEGER) AS month_total,
       count(DISTINCT order_id) AS orders_all, count(DISTINCT order_id) FILTER (WHERE live) AS orders_live,
       count(DISTINCT order_id) FILTER (WHERE fulfilled) AS orders_fulfilled,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue_all, CAST(coalesce(sum(amount) FILTER (WHERE live), 0) AS DOUBLE) AS revenue_live,
       CAST(coalesce(sum(amount) FILTER (WHERE fulfilled), 0) AS DOUBLE) AS revenue_fulfilled
FROM l GROUP BY CUBE (city, category, month)
"""
