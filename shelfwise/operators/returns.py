"""Return impact and store demand reports over live orders.

Sales and returns are aggregated separately and only then joined:
joining returns to lines first would count a line's sale once per
return row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, money, month_key
from shelfwise.functions.sqltext import LIVE, half_up
from shelfwise.operators.common import LIVE_EXCLUDED, live_orders, orders_excluding
from shelfwise.operators.fulfilment import returns_by_line


def _live_lines(items: DataFrame, orders: DataFrame, *order_cols: str, exclude_statuses: Sequence[str] = LIVE_EXCLUDED) -> DataFrame:
    return items.join(orders_excluding(orders, exclude_statuses).select("order_id", *order_cols), "order_id")


def category_return_impact(
    items: DataFrame, orders: DataFrame, products: DataFrame, returns: DataFrame,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Units sold and returned, return rate and refunds per category.

    Categories join by equality, so the NULL category shows no returns.
    Missing return measures are 0; the refund per unit is NULL without
    returned units. Sorted by return rate, highest first.
    """
    lines = _live_lines(items, orders, exclude_statuses=exclude_statuses).select("order_item_id", "product_id", "quantity")
    sold = (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    returned = (
        returns_by_line(returns)
        .join(lines.select("order_item_id", "product_id"), "order_item_id")
        .groupBy("product_id")
        .agg(
            F.sum("units_returned").alias("units_returned"),
            F.sum("refund").alias("refund"),
            F.sum("refund_rows").alias("refund_rows"),
        )
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("units_returned").alias("units_returned"),
            F.sum("refund").alias("total_refund"),
            F.sum("refund_rows").alias("refund_rows"),
        )
    )
    zero = F.lit(0)
    joined = sold.join(returned, sold["category"] == returned["category"], "left").select(
        sold["category"],
        F.col("units_sold"),
        F.coalesce("units_returned", zero).alias("units_returned"),
        F.coalesce("total_refund", zero).alias("total_refund"),
        F.col("refund_rows"),
    )
    return joined.select(
        "category",
        F.col("units_sold").cast("long"),
        F.col("units_returned").cast("long"),
        F.when(
            F.col("units_sold") > 0,
            half_up_ratio(F.col("units_returned") * 100, F.col("units_sold"), 2),
        ).alias("return_rate_pct"),
        money("total_refund").alias("total_refund"),
        F.coalesce(
            half_up_ratio(F.col("total_refund"), F.col("refund_rows"), 2, scale=2), F.lit(0.0)
        ).alias("avg_refund_per_return"),
        F.when(
            F.col("units_returned") > 0,
            half_up_ratio(F.col("total_refund"), F.col("units_returned"), 2, scale=2),
        ).alias("avg_refund_per_unit"),
    ).orderBy(F.desc_nulls_last("return_rate_pct"))


CATEGORY_RETURN_IMPACT_SQL = f"""
WITH lines AS (
  SELECT i.order_item_id, i.quantity, p.category
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id WHERE {LIVE}),
sold AS (SELECT category, sum(quantity) AS units_sold FROM lines GROUP BY 1),
ret AS (SELECT l.category, sum(r.quantity_returned) AS ur, sum(r.refund_amount) AS tr,
               count(r.refund_amount) AS nr
        FROM order_returns r JOIN lines l ON r.order_item_id = l.order_item_id GROUP BY 1)
SELECT s.category, CAST(s.units_sold AS BIGINT) AS units_sold,
       CAST(coalesce(r.ur, 0) AS BIGINT) AS units_returned,
       CASE WHEN s.units_sold > 0 THEN {half_up("coalesce(r.ur, 0) * 100", "s.units_sold", 2)} END AS return_rate_pct,
       CAST(coalesce(r.tr, 0) AS DOUBLE) AS total_refund,
       coalesce({half_up("coalesce(r.tr, 0)", "coalesce(r.nr, 0)", 2, scale=2)}, 0.0) AS avg_refund_per_return,
       CASE WHEN coalesce(r.ur, 0) > 0 THEN {half_up("coalesce(r.tr, 0)", "r.ur", 2, scale=2)} END AS avg_refund_per_unit
FROM sold s LEFT JOIN ret r ON s.category = r.category
"""


def _store_product_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Live lines whose store and product are both known, with the order's store."""
    known_stores = stores.select("store_id")
    return (
        _live_lines(items, orders, "store_id", exclude_statuses=exclude_statuses)
        .join(known_stores, "store_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
    )


def _with_store_share(df: DataFrame, measure: str, stores: DataFrame, products: DataFrame) -> DataFrame:
    w = Window.partitionBy("store_id")
    return (
        df.join(stores.select("store_id", "store_name"), "store_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "store_id",
            "store_name",
            "product_id",
            "product_name",
            F.col(measure).cast("long").alias(measure),
            half_up_ratio(F.col(measure) * 100, F.sum(measure).over(w), 2).alias("share_pct"),
        )
    )


def store_demand_share(
    items: DataFrame, orders: DataFrame, products: DataFrame, stores: DataFrame,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Each product's share of its store's units sold.

    The store total is a window over the aggregated (store, product) rows,
    at most one per catalogue product in each store.
    """
    sold = _store_product_lines(items, orders, products, stores, exclude_statuses).groupBy(
        "store_id", "product_id"
    ).agg(F.sum("quantity").alias("units_sold"))
    return _with_store_share(sold, "units_sold", stores, products)


STORE_DEMAND_SHARE_SQL = f"""
WITH u AS (
  SELECT o.store_id, i.product_id, sum(i.quantity) AS units_sold
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.store_id IN (SELECT store_id FROM stores)
    AND i.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2)
SELECT u.store_id, s.store_name, u.product_id, p.product_name, CAST(u.units_sold AS BIGINT) AS units_sold,
       {half_up("u.units_sold * 100", "sum(u.units_sold) OVER (PARTITION BY u.store_id)", 2)} AS share_pct
FROM u JOIN stores s ON u.store_id = s.store_id JOIN products p ON u.product_id = p.product_id
"""


def store_return_share(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    returns: DataFrame,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Each product's share of its store's returned units; a return belongs to its order's store."""
    lines = _store_product_lines(items, orders, products, stores, exclude_statuses).select(
        "order_item_id", "store_id", "product_id"
    )
    returned = (
        returns_by_line(returns)
        .join(lines, "order_item_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("units_returned").alias("units_returned"))
    )
    return _with_store_share(returned, "units_returned", stores, products)


STORE_RETURN_SHARE_SQL = f"""
WITH u AS (
  SELECT o.store_id, i.product_id, sum(r.quantity_returned) AS units_returned
  FROM order_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
  JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.store_id IN (SELECT store_id FROM stores)
    AND i.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2)
SELECT u.store_id, s.store_name, u.product_id, p.product_name, CAST(u.units_returned AS BIGINT) AS units_returned,
       {half_up("u.units_returned * 100", "sum(u.units_returned) OVER (PARTITION BY u.store_id)", 2)} AS share_pct
FROM u JOIN stores s ON u.store_id = s.store_id JOIN products p ON u.product_id = p.product_id
"""


def store_product_sales_returns(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    returns: DataFrame,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Units sold and returned (0 if none) per store and product, live orders."""
    lines = _store_product_lines(items, orders, products, stores, exclude_statuses).select(
        "order_item_id", "store_id", "product_id", "quantity"
    )
    sold = lines.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
    returned = (
        returns_by_line(returns)
        .join(lines.select("order_item_id", "store_id", "product_id"), "order_item_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("units_returned").alias("units_returned"))
    )
    return sold.join(returned, ["store_id", "product_id"], "left").withColumn(
        "units_returned", F.coalesce("units_returned", F.lit(0))
    )


def high_demand_high_return(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    returns: DataFrame,
    min_sold: int | None = None,
    min_returned: int | None = None,
    exclude_statuses: Sequence[str] = LIVE_EXCLUDED,
) -> DataFrame:
    """Store products strictly above their store's mean on both units sold and units returned.

    With ``min_sold`` or ``min_returned``, at least that many units take the
    place of the store's mean. The means are compared exactly, as ``x * n > sum``, from window totals
    over the store's aggregated rows. Sorted by store, then return rate.
    """
    sr = store_product_sales_returns(items, orders, products, stores, returns, exclude_statuses)
    w = Window.partitionBy("store_id")
    totals = sr.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("units_sold").over(w).alias("_sold"),
        F.sum("units_returned").over(w).alias("_returned"),
    )

    def enough(units: str, total: str, least: int | None) -> Column:
        return F.col(units) * F.col("_n") > F.col(total) if least is None else F.col(units) >= least

    above = enough("units_sold", "_sold", min_sold) & enough("units_returned", "_returned", min_returned)
    return (
        totals.filter(above)
        .join(stores.select("store_id", "store_name"), "store_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "store_id",
            "store_name",
            "product_id",
            "product_name",
            F.col("units_sold").cast("long"),
            F.col("units_returned").cast("long"),
            half_up_ratio(F.col("units_returned") * 100, F.col("units_sold"), 2).alias(
                "return_rate_pct"
            ),
        )
        .orderBy(F.asc("store_id"), F.desc_nulls_last("return_rate_pct"))
    )


HIGH_DEMAND_HIGH_RETURN_SQL = f"""
WITH lines AS (
  SELECT i.order_item_id, o.store_id, i.product_id, i.quantity
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE {LIVE} AND o.store_id IN (SELECT store_id FROM stores)
    AND i.product_id IN (SELECT product_id FROM products)),
sold AS (SELECT store_id, product_id, sum(quantity) AS us FROM lines GROUP BY 1, 2),
ret AS (SELECT l.store_id, l.product_id, sum(r.quantity_returned) AS ur
        FROM order_returns r JOIN lines l ON r.order_item_id = l.order_item_id GROUP BY 1, 2),
sr AS (SELECT s.store_id, s.product_id, s.us, coalesce(r.ur, 0) AS ur
       FROM sold s LEFT JOIN ret r ON s.store_id = r.store_id AND s.product_id = r.product_id),
m AS (SELECT *, avg(us) OVER (PARTITION BY store_id) AS mus, avg(ur) OVER (PARTITION BY store_id) AS mur FROM sr)
SELECT m.store_id, st.store_name, m.product_id, p.product_name, CAST(m.us AS BIGINT) AS units_sold,
       CAST(m.ur AS BIGINT) AS units_returned, {half_up("m.ur * 100", "m.us", 2)} AS return_rate_pct
FROM m JOIN stores st ON m.store_id = st.store_id JOIN products p ON m.product_id = p.product_id
WHERE m.us > m.mus AND m.ur > m.mur
"""


def monthly_category_return_rate(
    items: DataFrame, orders: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Units sold, units returned and return rate per category and order month."""
    dated = live_orders(orders).filter(F.col("order_datetime").isNotNull()).select(
        "order_id", month_key("order_datetime").alias("month")
    )
    lines = items.join(dated, "order_id").select("order_item_id", "product_id", "month", "quantity")
    sold = lines.groupBy("product_id", "month").agg(F.sum("quantity").alias("units_sold"))
    returned = (
        returns_by_line(returns)
        .join(lines.select("order_item_id", "product_id", "month"), "order_item_id")
        .groupBy("product_id", "month")
        .agg(F.sum("units_returned").alias("units_returned"))
    )
    per_product = sold.join(returned, ["product_id", "month"], "left")
    monthly = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.coalesce(F.sum("units_returned"), F.lit(0)).alias("units_returned"),
        )
    )
    return monthly.select(
        "category",
        "month",
        F.col("units_sold").cast("long"),
        F.col("units_returned").cast("long"),
        half_up_ratio(F.col("units_returned") * 100, F.col("units_sold"), 2).alias(
            "return_rate_pct"
        ),
    )


MONTHLY_CATEGORY_RETURN_RATE_SQL = f"""
WITH lines AS (
  SELECT i.order_item_id, i.quantity, p.category, strftime(o.order_datetime, '%Y-%m') AS month
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE {LIVE} AND o.order_datetime IS NOT NULL),
sold AS (SELECT category, month, sum(quantity) AS us FROM lines GROUP BY 1, 2),
ret AS (SELECT l.category, l.month, sum(r.quantity_returned) AS ur
        FROM order_returns r JOIN lines l ON r.order_item_id = l.order_item_id GROUP BY 1, 2)
SELECT s.category, s.month, CAST(s.us AS BIGINT) AS units_sold, CAST(coalesce(r.ur, 0) AS BIGINT) AS units_returned,
       {half_up("coalesce(r.ur, 0) * 100", "s.us", 2)} AS return_rate_pct
FROM sold s LEFT JOIN ret r ON s.category IS NOT DISTINCT FROM r.category AND s.month = r.month
"""
