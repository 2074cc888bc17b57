"""Stock movements against sales.

The monthly flows are the grain of every report here; running totals
are taken per (store, product) over at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import month_key
from shelfwise.operators.common import orders_excluding

KEYS = ["store_id", "product_id", "month"]


def monthly_inventory(movements: DataFrame) -> DataFrame:
    """Net stock movement per store, product and ``yyyy-MM`` month (a flow, not stock on hand)."""
    return movements.groupBy(
        "store_id", "product_id", month_key("movement_datetime").alias("month")
    ).agg(F.sum("quantity_delta").cast("long").alias("net_movement"))


MONTHLY_INVENTORY_SQL = """
SELECT store_id, product_id, strftime(movement_datetime, '%Y-%m') AS month,
       CAST(sum(quantity_delta) AS BIGINT) AS net_movement
FROM inventory_movements GROUP BY 1, 2, 3
"""


def monthly_store_sales(items: DataFrame, orders: DataFrame, exclude_statuses: Sequence[str] = ()) -> DataFrame:
    """Units sold per store, product and month, by default over orders of any status."""
    dated = orders_excluding(orders, exclude_statuses).select("order_id", "store_id", month_key("order_datetime").alias("month"))
    return (
        items.select("order_id", "product_id", "quantity")
        .join(dated, "order_id")
        .groupBy("store_id", "product_id", "month")
        .agg(F.sum("quantity").cast("long").alias("units_sold"))
    )


MONTHLY_STORE_SALES_SQL = """
SELECT o.store_id, i.product_id, strftime(o.order_datetime, '%Y-%m') AS month,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2, 3
"""


def inventory_sales_reconciliation(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Every (store, product, month) of either side with both measures, 0 where a side is missing.

    A key with a NULL part never matches, so it appears once from each side.
    """
    zero = F.lit(0)
    return inventory.join(sales, KEYS, "full").select(
        *KEYS,
        F.coalesce("net_movement", zero).cast("long").alias("net_movement"),
        F.coalesce("units_sold", zero).cast("long").alias("units_sold"),
    )


INVENTORY_SALES_RECONCILIATION_SQL = f"""
WITH inv AS ({MONTHLY_INVENTORY_SQL}), s AS ({MONTHLY_STORE_SALES_SQL})
SELECT coalesce(inv.store_id, s.store_id) AS store_id, coalesce(inv.product_id, s.product_id) AS product_id,
       coalesce(inv.month, s.month) AS month,
       CAST(coalesce(inv.net_movement, 0) AS BIGINT) AS net_movement, CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold
FROM inv FULL JOIN s ON inv.store_id = s.store_id AND inv.product_id = s.product_id AND inv.month = s.month
"""


def inventory_demand_alignment(reconciled: DataFrame, tolerance: int = 5) -> DataFrame:
    """``Within Demand`` when movement and units sold differ by at most ``tolerance``, else ``Inventory Issue``."""
    gap = F.abs(F.col("net_movement") - F.col("units_sold"))
    return reconciled.withColumn(
        "alignment",
        F.when(gap <= tolerance, F.lit("Within Demand")).otherwise(F.lit("Inventory Issue")),
    ).orderBy(*KEYS)


INVENTORY_DEMAND_ALIGNMENT_SQL = f"""
SELECT *, CASE WHEN abs(net_movement - units_sold) <= 5 THEN 'Within Demand' ELSE 'Inventory Issue' END AS alignment
FROM ({INVENTORY_SALES_RECONCILIATION_SQL})
ORDER BY store_id NULLS FIRST, product_id NULLS FIRST, month NULLS FIRST
"""


def stock_on_hand(movements: DataFrame) -> DataFrame:
    """Running stock per store and product at the end of each month with movements.

    The running total is a window per (store, product) over the monthly
    flows, one row per month, so no partition grows with the ledger.
    """
    monthly = monthly_inventory(movements.filter(F.col("product_id").isNotNull()))
    w = Window.partitionBy("store_id", "product_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(*KEYS, "net_movement", F.sum("net_movement").over(w).cast("long").alias("stock_on_hand"))


STOCK_ON_HAND_SQL = """
WITH m AS (
  SELECT store_id, product_id, strftime(movement_datetime, '%Y-%m') AS month, sum(quantity_delta) AS net_movement
  FROM inventory_movements WHERE product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT store_id, product_id, month, CAST(net_movement AS BIGINT) AS net_movement,
       CAST(sum(net_movement) OVER (PARTITION BY store_id, product_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stock_on_hand
FROM m
"""
