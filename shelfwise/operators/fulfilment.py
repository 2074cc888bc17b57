"""Carrier, cost-to-serve and order fulfilment reports.

Shipments are not keyed: an order can ship in two parcels and a row can
appear twice. Reports that count shipment rows count every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import code, half_up_ratio, half_up_whole, money, month_key
from shelfwise.functions.sqltext import FULFILLED, half_up, half_up_whole as sql_whole
from shelfwise.operators.common import FULFILLED_EXCLUDED, orders_excluding


def _fulfilled_shipments(shipments: DataFrame, orders: DataFrame, exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED) -> DataFrame:
    keys = orders_excluding(orders, exclude_statuses).select("order_id")
    return shipments.join(keys, "order_id", "left_semi")


def lead_days() -> F.Column:
    """Calendar days from the shipping date to the delivery date."""
    return F.datediff(F.to_date("delivered_at"), F.to_date("shipped_at"))


def carrier_summary(shipments: DataFrame, orders: DataFrame, exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED) -> DataFrame:
    """Shipment rows and mean shipping cost per carrier, fulfilled orders only."""
    return (
        _fulfilled_shipments(shipments, orders, exclude_statuses)
        .groupBy(code("carrier").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("shipping_cost").alias("_cost"),
            F.count("shipping_cost").alias("_n"),
        )
        .select(
            "carrier",
            "orders",
            half_up_ratio(F.col("_cost"), F.col("_n"), 2, scale=2).alias("avg_shipping_cost"),
        )
    )


CARRIER_SUMMARY_SQL = f"""
SELECT lower(trim(s.carrier)) AS carrier, count(*) AS orders,
       {half_up("sum(s.shipping_cost)", "count(s.shipping_cost)", 2, scale=2)} AS avg_shipping_cost
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
WHERE {FULFILLED.replace("status", "o.status")}
GROUP BY 1
"""


def carrier_lead_time_split(shipments: DataFrame, orders: DataFrame, exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED) -> DataFrame:
    """Per carrier, whole-percent shares of delivered shipments slower and faster than the overall mean lead time.

    The overall mean is a scalar subquery over the same population, so no
    join or broadcast is needed to compare each row with it.
    """
    pop = (
        _fulfilled_shipments(shipments, orders, exclude_statuses)
        .filter(F.col("delivered_at").isNotNull())
        .select(code("carrier").alias("carrier"), lead_days().alias("lead"))
    )
    mean = pop.select(F.avg("lead")).scalar()
    return (
        pop.groupBy("carrier")
        .agg(
            F.count_if(F.col("lead") > mean).alias("_above"),
            F.count_if(F.col("lead") < mean).alias("_below"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            "carrier",
            half_up_whole(F.col("_above") * 100, F.col("_n")).alias("pct_above"),
            half_up_whole(F.col("_below") * 100, F.col("_n")).alias("pct_below"),
        )
        .orderBy("carrier")
    )


CARRIER_LEAD_TIME_SPLIT_SQL = f"""
WITH pop AS (
  SELECT lower(trim(s.carrier)) AS carrier,
         date_diff('day', CAST(s.shipped_at AS DATE), CAST(s.delivered_at AS DATE)) AS lead
  FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
  WHERE {FULFILLED.replace("status", "o.status")} AND s.delivered_at IS NOT NULL),
m AS (SELECT avg(lead) AS mean FROM pop)
SELECT carrier,
       {sql_whole("100 * count(*) FILTER (WHERE lead > m.mean)", "count(*)")} AS pct_above,
       {sql_whole("100 * count(*) FILTER (WHERE lead < m.mean)", "count(*)")} AS pct_below
FROM pop, m GROUP BY carrier ORDER BY carrier
"""


def carrier_monthly_lead_time(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered shipments and lead-time statistics per carrier and shipping month.

    The median is the lower median (position ceil(n/2)), computed exactly by
    ``percentile_disc``, whose state is a count per distinct lead time.
    """
    pop = (
        _fulfilled_shipments(shipments, orders)
        .filter(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
        .select(
            code("carrier").alias("carrier"),
            month_key("shipped_at").alias("month"),
            lead_days().alias("lead"),
        )
    )
    return pop.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("delivered"),
        half_up_ratio(F.sum("lead"), F.count("lead"), 2).alias("avg_lead_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead)").cast("int").alias(
            "median_lead_days"
        ),
        F.max("lead").cast("int").alias("max_lead_days"),
    )


CARRIER_MONTHLY_LEAD_TIME_SQL = f"""
WITH pop AS (
  SELECT lower(trim(s.carrier)) AS carrier, strftime(s.shipped_at, '%Y-%m') AS month,
         date_diff('day', CAST(s.shipped_at AS DATE), CAST(s.delivered_at AS DATE)) AS lead
  FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
  WHERE {FULFILLED.replace("status", "o.status")} AND s.shipped_at IS NOT NULL AND s.delivered_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier, month ORDER BY lead) AS rn,
             count(*) OVER (PARTITION BY carrier, month) AS n FROM pop)
SELECT carrier, month, count(*) AS delivered,
       {half_up("sum(lead)", "count(lead)", 2)} AS avg_lead_days,
       CAST(max(CASE WHEN rn = (n + 1) // 2 THEN lead END) AS INTEGER) AS median_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days
FROM r GROUP BY carrier, month
"""


def costliest_orders(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
    n: int = 20,
    exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED,
) -> DataFrame:
    """The ``n`` fulfilled orders with the highest cost to serve.

    Cost to serve pairs every line of an order with every shipment row
    of that order and groups by (order, shipping cost). That equals the
    order's item cost times the number of shipment rows with that cost,
    plus the cost once, which is computed here without emitting the pairs:
    item cost per order and shipment rows per (order, cost) are each
    aggregated and then joined on the order.
    """
    lines = items.join(orders_excluding(orders, exclude_statuses).select("order_id"), "order_id", "left_semi").join(
        products.select("product_id", "unit_cost"), "product_id"
    )
    item_cost = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_cost") * F.col("quantity")).alias("item_cost")
    )
    parcels = shipments.groupBy("order_id", "shipping_cost").agg(
        F.count(F.lit(1)).alias("parcels")
    )
    cost = F.col("item_cost") * F.col("parcels") + F.col("shipping_cost")
    return (
        item_cost.join(parcels, "order_id")
        .select("order_id", money(cost).alias("cost_to_serve"))
        .orderBy(F.desc_nulls_last("cost_to_serve"), F.asc("order_id"))
        .limit(n)
    )


COSTLIEST_ORDERS_SQL = f"""
SELECT o.order_id, CAST(sum(p.unit_cost * i.quantity) + s.shipping_cost AS DOUBLE) AS cost_to_serve
FROM order_items i JOIN products p ON i.product_id = p.product_id
JOIN shipments s ON i.order_id = s.order_id
JOIN shop_orders o ON i.order_id = o.order_id
WHERE {FULFILLED.replace("status", "o.status")}
GROUP BY o.order_id, s.shipping_cost
ORDER BY cost_to_serve DESC NULLS LAST, o.order_id
LIMIT 20
"""


ANOMALIES = (
    "repeated_row",
    "delivered_before_shipped",
    "unknown_order",
    "order_not_fulfilled",
    "missing_cost",
    "undelivered",
)


def shipment_anomalies(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Counts of suspicious shipment rows, one row per kind (always six rows).

    A row may count under several kinds. ``repeated_row`` is rows minus
    distinct rows.
    """
    known = orders.select("order_id", F.lit(True).alias("_known"), code("status").alias("_status"))
    flagged = shipments.join(known, "order_id", "left")
    distinct_rows = shipments.distinct().select(F.count(F.lit(1))).scalar()
    counts = flagged.agg(
        (F.count(F.lit(1)) - distinct_rows).alias("repeated_row"),
        F.count_if(F.col("delivered_at") < F.col("shipped_at")).alias("delivered_before_shipped"),
        F.count_if(F.col("_known").isNull()).alias("unknown_order"),
        F.count_if(F.col("_status").isin(*FULFILLED_EXCLUDED)).alias("order_not_fulfilled"),
        F.count_if(F.col("shipping_cost").isNull()).alias("missing_cost"),
        F.count_if(F.col("delivered_at").isNull()).alias("undelivered"),
    )
    return counts.unpivot([], list(ANOMALIES), "anomaly", "shipment_rows").select(
        "anomaly", F.col("shipment_rows").cast("long")
    )


SHIPMENT_ANOMALIES_SQL = """
WITH f AS (SELECT s.*, o.order_id AS known, lower(trim(o.status)) AS st
           FROM shipments s LEFT JOIN shop_orders o ON s.order_id = o.order_id)
SELECT 'repeated_row' AS anomaly,
       CAST((SELECT count(*) FROM shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS BIGINT) AS shipment_rows
UNION ALL SELECT 'delivered_before_shipped', count(*) FILTER (WHERE delivered_at < shipped_at) FROM f
UNION ALL SELECT 'unknown_order', count(*) FILTER (WHERE known IS NULL) FROM f
UNION ALL SELECT 'order_not_fulfilled', count(*) FILTER (WHERE st IN ('cancelled', 'created')) FROM f
UNION ALL SELECT 'missing_cost', count(*) FILTER (WHERE shipping_cost IS NULL) FROM f
UNION ALL SELECT 'undelivered', count(*) FILTER (WHERE delivered_at IS NULL) FROM f
"""


def returns_by_line(returns: DataFrame) -> DataFrame:
    """Every return row (repeats included) summed per order line."""
    return returns.groupBy("order_item_id").agg(
        F.sum("quantity_returned").alias("units_returned"),
        F.sum("refund_amount").alias("refund"),
        F.count("refund_amount").alias("refund_rows"),
    )


def order_fulfilment_status(
    orders: DataFrame, items: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """One wide row per order: its lines, shipments and returns.

    Each fact table is aggregated to the order grain on its own, so the
    three left joins are one-to-one and never multiply rows. The delivery
    time is NULL while any parcel of the order is undelivered.
    """
    per_line = items.select("order_item_id", "order_id").join(
        returns_by_line(returns), "order_item_id"
    )
    returned = per_line.groupBy("order_id").agg(
        F.sum("units_returned").alias("returned_units"), F.sum("refund").alias("refunds")
    )
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("order_value"),
    )
    parcels = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max("delivered_at").alias("_last"),
        F.count("delivered_at").alias("_delivered"),
    )
    zero = F.lit(0)
    return (
        orders.select("order_id", code("status").alias("status"))
        .join(lines, "order_id", "left")
        .join(parcels, "order_id", "left")
        .join(returned, "order_id", "left")
        .select(
            "order_id",
            "status",
            F.coalesce("lines", zero).cast("long").alias("lines"),
            F.coalesce("units", zero).cast("long").alias("units"),
            money(F.coalesce("order_value", zero)).alias("order_value"),
            F.coalesce("shipments", zero).cast("long").alias("shipments"),
            "first_shipped_at",
            F.when(F.col("_delivered") == F.col("shipments"), F.col("_last")).alias(
                "last_delivered_at"
            ),
            F.coalesce("returned_units", zero).cast("long").alias("returned_units"),
            money(F.coalesce("refunds", zero)).alias("refunds"),
        )
    )


ORDER_FULFILMENT_STATUS_SQL = """
WITH l AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(line_amount) AS val
           FROM order_items GROUP BY 1),
s AS (SELECT order_id, count(*) AS n, min(shipped_at) AS first_shipped,
             CASE WHEN count(delivered_at) = count(*) THEN max(delivered_at) END AS last_delivered
      FROM shipments GROUP BY 1),
r AS (SELECT i.order_id, sum(r.quantity_returned) AS ru, sum(r.refund_amount) AS rf
      FROM order_returns r JOIN order_items i ON r.order_item_id = i.order_item_id GROUP BY 1)
SELECT o.order_id, lower(trim(o.status)) AS status,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, CAST(coalesce(l.units, 0) AS BIGINT) AS units,
       CAST(coalesce(l.val, 0) AS DOUBLE) AS order_value, CAST(coalesce(s.n, 0) AS BIGINT) AS shipments,
       s.first_shipped AS first_shipped_at, s.last_delivered AS last_delivered_at,
       CAST(coalesce(r.ru, 0) AS BIGINT) AS returned_units, CAST(coalesce(r.rf, 0) AS DOUBLE) AS refunds
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
LEFT JOIN s ON o.order_id = s.order_id LEFT JOIN r ON o.order_id = r.order_id
"""


def carrier_delivery_sla(shipments: DataFrame, orders: DataFrame, promised_days: int = 5, exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED) -> DataFrame:
    """Share of delivered shipments that arrive within ``promised_days`` calendar days, per carrier and shipping month."""
    delivered = _fulfilled_shipments(shipments, orders, exclude_statuses).filter("shipped_at IS NOT NULL AND delivered_at IS NOT NULL")
    return (
        delivered.groupBy(code("carrier").alias("carrier"), month_key("shipped_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered"), F.sum((lead_days() <= promised_days).cast("long")).alias("on_time"))
        .withColumn("on_time_pct", half_up_ratio(F.col("on_time") * 100, F.col("delivered"), 2))
    )


CARRIER_DELIVERY_SLA_SQL = f"""
WITH d AS (
  SELECT lower(trim(s.carrier)) AS carrier, strftime(s.shipped_at, '%Y-%m') AS month,
         date_diff('day', CAST(s.shipped_at AS DATE), CAST(s.delivered_at AS DATE)) <= 5 AS on_time
  FROM shipments s
  WHERE s.shipped_at IS NOT NULL AND s.delivered_at IS NOT NULL
    AND s.order_id IN (SELECT order_id FROM shop_orders WHERE {FULFILLED})),
c AS (SELECT carrier, month, count(*) AS delivered, count(*) FILTER (WHERE on_time) AS on_time FROM d GROUP BY 1, 2)
SELECT *, {half_up("on_time * 100", "delivered")} AS on_time_pct FROM c
"""


def store_profit_and_loss(
    items: DataFrame, orders: DataFrame, products: DataFrame, shipments: DataFrame, returns: DataFrame,
    exclude_statuses: Sequence[str] = FULFILLED_EXCLUDED,
) -> DataFrame:
    """Revenue, refunds, item cost, shipping cost and profit per store and order month.

    Refunds are summed per line, and lines and shipments per order, before
    they meet, so a line returned twice or an order in two parcels counts each
    amount once. Units without a known cost are reported, not costed.
    """
    refunds = returns.groupBy("order_item_id").agg(F.sum("refund_amount").alias("refunds"))
    lines = (
        items.join(products.select("product_id", "unit_cost"), "product_id", "left").join(refunds, "order_item_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("line_amount").alias("revenue"),
            F.sum("refunds").alias("refunds"),
            F.sum(F.col("unit_cost") * F.col("quantity")).alias("item_cost"),
            F.sum(F.when(F.col("unit_cost").isNull(), F.col("quantity"))).alias("uncosted_units"),
        )
    )
    shipping = shipments.groupBy("order_id").agg(F.sum("shipping_cost").alias("shipping_cost"))
    amounts = ("revenue", "refunds", "item_cost", "shipping_cost")
    totals = (
        orders_excluding(orders, exclude_statuses).join(lines, "order_id", "left").join(shipping, "order_id", "left")
        .groupBy("store_id", month_key("order_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts),
            F.coalesce(F.sum("uncosted_units"), F.lit(0)).alias("uncosted_units"),
        )
    )
    profit = F.col("revenue") - F.col("refunds") - F.col("item_cost") - F.col("shipping_cost")
    exact = {c: F.col(c).cast("double").alias(c) for c in amounts}
    return totals.select(
        "store_id", "month", "orders", exact["revenue"], exact["refunds"], exact["item_cost"], "uncosted_units", exact["shipping_cost"], profit.cast("double").alias("profit")
    )


STORE_PROFIT_AND_LOSS_SQL = f"""
WITH r AS (SELECT order_item_id, sum(refund_amount) AS refunds FROM order_returns GROUP BY 1),
l AS (
  SELECT i.order_id, sum(i.line_amount) AS revenue, sum(r.refunds) AS refunds, sum(p.unit_cost * i.quantity) AS item_cost,
         sum(i.quantity) FILTER (WHERE p.unit_cost IS NULL) AS uncosted
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id LEFT JOIN r ON i.order_item_id = r.order_item_id
  GROUP BY 1),
s AS (SELECT order_id, sum(shipping_cost) AS shipping FROM shipments GROUP BY 1),
t AS (
  SELECT o.store_id, strftime(o.order_datetime, '%Y-%m') AS month, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue,
         coalesce(sum(refunds), 0) AS refunds, coalesce(sum(item_cost), 0) AS item_cost,
         CAST(coalesce(sum(uncosted), 0) AS BIGINT) AS uncosted_units, coalesce(sum(shipping), 0) AS shipping_cost
  FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN s ON o.order_id = s.order_id
  WHERE {FULFILLED} GROUP BY 1, 2)
SELECT store_id, month, orders, CAST(revenue AS DOUBLE) AS revenue, CAST(refunds AS DOUBLE) AS refunds, CAST(item_cost AS DOUBLE) AS item_cost,
       uncosted_units, CAST(shipping_cost AS DOUBLE) AS shipping_cost,
       CAST(revenue - refunds - item_cost - shipping_cost AS DOUBLE) AS profit
FROM t
"""
