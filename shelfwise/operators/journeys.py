"""What customers do after a campaign visit or a search.

Busy accounts are never compared event by event: events are reduced to one row
per session, campaign and day before they meet orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, money
from shelfwise.functions.sqltext import LIVE, UNIQUE_EVENTS, half_up
from shelfwise.operators.clickstream import SESSION_STAGE_FLAGS_SQL, session_campaign, session_key
from shelfwise.operators.common import LIVE_EXCLUDED, event_type, orders_excluding, unique_events
from shelfwise.operators.engagement import json_whole_sql, enclosed, payload_fields


def campaign_revenue_attribution(
    items: DataFrame, orders: DataFrame, events: DataFrame, days: int = 7, exclude_statuses: Sequence[str] = LIVE_EXCLUDED
) -> DataFrame:
    """Orders, customers and revenue per campaign that the customer had a session of within ``days`` before ordering.

    The interval is from exactly ``days`` before the order up to, not
    including, its time. An order counts in full for each of its campaigns.

    A customer's events of one campaign and day are known by the first and the
    last. An order meets them through its own day and the ``days`` before it, so
    the join is on customer and day: the first event decides on the day of the
    order, the last one on the day the interval begins, and any event between.
    """
    utm = F.col("utm_campaign")
    daily = events.groupBy(session_key().alias("session_id"), "customer_id", F.to_date("event_datetime").alias("day")).agg(
        F.min("event_datetime").alias("first"), F.max("event_datetime").alias("last"), F.min(F.when(utm != "", utm)).alias("utm_campaign")
    )
    campaigns = daily.groupBy("session_id").agg(session_campaign().alias("campaign"))
    visits = (
        daily.where("customer_id IS NOT NULL AND day IS NOT NULL").drop("utm_campaign").join(campaigns, "session_id")
        .groupBy("customer_id", "campaign", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    bought = orders_excluding(orders, exclude_statuses).where("customer_id IS NOT NULL AND order_datetime IS NOT NULL").select("order_id", "customer_id", "order_datetime")
    start = F.col("order_datetime") - F.make_dt_interval(F.lit(days))
    met = (
        bought.withColumn("day", F.explode(F.expr(f"transform(sequence(0, {int(days)}), d -> date_sub(to_date(order_datetime), d))")))
        .join(visits, ["customer_id", "day"])
        .where((F.col("first") < F.col("order_datetime")) & (F.col("last") >= start))
        .select("order_id", "customer_id", "campaign").distinct()
    )
    value = items.groupBy("order_id").agg(F.sum("line_amount").alias("revenue"))
    return (
        met.join(value, "order_id", "left")
        .groupBy("campaign", "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("campaign").agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.coalesce(money(F.sum("revenue")), F.lit(0.0)).alias("revenue"))
    )


CAMPAIGN_REVENUE_ATTRIBUTION_SQL = f"""
WITH s AS ({SESSION_STAGE_FLAGS_SQL}),
v AS (
  SELECT e.customer_id, s.campaign, e.event_datetime AS at FROM web_events e
  JOIN s ON s.session_id = coalesce(e.session_id, 'null_session_' || CAST(e.web_event_id AS VARCHAR))),
m AS (
  SELECT DISTINCT o.order_id, o.customer_id, v.campaign FROM shop_orders o JOIN v ON v.customer_id = o.customer_id
  AND v.at >= o.order_datetime - INTERVAL 7 DAY AND v.at < o.order_datetime WHERE {LIVE}),
i AS (SELECT order_id, sum(line_amount) AS revenue FROM order_items GROUP BY 1)
SELECT campaign, count(*) AS orders, count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
FROM m LEFT JOIN i ON m.order_id = i.order_id GROUP BY 1
"""


def search_term_conversion(events: DataFrame) -> DataFrame:
    """Searches and sessions per search term, and the sessions that then add to the cart or purchase.

    A term is the payload's ``query``, if that is a text that is not blank, trimmed and
    lower-cased. Malformed payloads, and such with other text after them, name
    no term. A session converts by an event at or after its first search for
    the term, which its last such event tells.
    """
    timed = events.where("session_id IS NOT NULL AND event_datetime IS NOT NULL")
    payload = F.try_parse_json(enclosed())
    query = F.try_variant_get(payload, "$.documents[0].query", "variant")
    whole = (F.try_variant_get(payload, "$.complete", "int") == 1) & F.try_variant_get(payload, "$.documents[1]", "variant").isNull()
    searches = (
        unique_events(timed.where(event_type() == "search")).select("session_id", "event_datetime", query.alias("query"), whole.alias("whole"))
        .where(F.col("whole") & (F.schema_of_variant("query") == "STRING"))
        .withColumn("term", F.lower(F.trim(F.col("query").cast("string")))).where("term <> ''")
        .groupBy("term", "session_id").agg(F.count(F.lit(1)).alias("searches"), F.min("event_datetime").alias("searched"))
    )
    last = {kind: F.max(F.when(event_type() == kind, F.col("event_datetime"))).alias(kind) for kind in ("add_to_cart", "purchase")}
    goals = timed.where(event_type().isin(*last)).groupBy("session_id").agg(*last.values())
    counts = searches.join(goals, "session_id", "left").groupBy("term").agg(
        F.sum("searches").alias("searches"),
        F.count(F.lit(1)).alias("sessions"),
        *(F.count(F.when(F.col(kind) >= F.col("searched"), 1)).alias(name) for kind, name in (("add_to_cart", "cart_sessions"), ("purchase", "purchase_sessions"))),
    )
    return counts.select(
        "*", *(half_up_ratio(F.col(f"{kind}_sessions") * 100, F.col("sessions"), 2).alias(f"{kind}_pct") for kind in ("cart", "purchase"))
    )


SEARCH_TERM_CONVERSION_SQL = f"""
WITH e AS (SELECT *, lower(trim(event_type)) AS kind FROM {UNIQUE_EVENTS} WHERE session_id IS NOT NULL AND event_datetime IS NOT NULL),
q AS (
  SELECT session_id, event_datetime, lower(trim(json_extract_string(event_json, '$.query'))) AS term FROM e
  WHERE kind = 'search' AND json_valid(event_json)
    AND CASE WHEN json_valid(event_json) THEN json_type(event_json, '$.query') END = 'VARCHAR'),
f AS (SELECT term, session_id, count(*) AS n, min(event_datetime) AS searched FROM q WHERE term <> '' GROUP BY 1, 2),
g AS (
  SELECT session_id, max(event_datetime) FILTER (WHERE kind = 'add_to_cart') AS cart,
         max(event_datetime) FILTER (WHERE kind = 'purchase') AS purchase FROM e GROUP BY 1),
c AS (
  SELECT term, CAST(sum(n) AS BIGINT) AS searches, count(*) AS sessions, count(*) FILTER (WHERE cart >= searched) AS cart_sessions,
         count(*) FILTER (WHERE purchase >= searched) AS purchase_sessions
  FROM f LEFT JOIN g ON f.session_id = g.session_id GROUP BY 1)
SELECT *, {half_up("cart_sessions * 100", "sessions")} AS cart_pct, {half_up("purchase_sessions * 100", "sessions")} AS purchase_pct FROM c
"""


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products left in the carts of sessions without a purchase, and the customer to remind.

    Units are those added minus those removed, in any order; a missing or
    unreadable quantity counts as 1. Cart events are summed per session and
    product before they meet the sessions, of which one row each is left.
    """
    kind = event_type()
    sessions = (
        events.groupBy(session_key().alias("session_id"))
        .agg(F.min("customer_id").alias("customer_id"), F.max("event_datetime").alias("last_event_at"), *(F.max(F.coalesce(kind == k, F.lit(False))).alias(k) for k in ("add_to_cart", "purchase")))
        .where("add_to_cart AND NOT purchase")
    )
    product, quantity = payload_fields()
    units = F.when(quantity.isNull() | (quantity < 0), F.lit(1)).otherwise(quantity)
    left = (
        unique_events(events.where(kind.isin("add_to_cart", "remove_from_cart")))
        .select(session_key().alias("session_id"), product.alias("product_id"), F.when(kind == "add_to_cart", units).otherwise(-units).alias("units"))
        .where("product_id IS NOT NULL")
        .groupBy("session_id", "product_id").agg(F.sum("units").alias("units"))
        .where("units > 0")
    )
    return left.join(sessions, "session_id").select("session_id", "product_id", "customer_id", "units", "last_event_at")


ABANDONED_CARTS_SQL = f"""
WITH e AS (
  SELECT *, coalesce(session_id, 'null_session_' || CAST(web_event_id AS VARCHAR)) AS session, lower(trim(event_type)) AS kind,
         {json_whole_sql("product_id")} AS pid, {json_whole_sql("quantity")} AS q FROM {UNIQUE_EVENTS} u),
s AS (
  SELECT session, min(customer_id) AS customer_id, max(event_datetime) AS last_event_at FROM e GROUP BY 1
  HAVING bool_or(kind = 'add_to_cart') AND NOT coalesce(bool_or(kind = 'purchase'), false)),
u AS (
  SELECT session, pid, sum((CASE WHEN kind = 'add_to_cart' THEN 1 ELSE -1 END) * (CASE WHEN q IS NULL OR q < 0 THEN 1 ELSE q END)) AS units
  FROM e WHERE kind IN ('add_to_cart', 'remove_from_cart') AND pid IS NOT NULL GROUP BY 1, 2)
SELECT s.session AS session_id, pid AS product_id, customer_id, CAST(units AS BIGINT) AS units, last_event_at
FROM u JOIN s ON u.session = s.session WHERE units > 0
"""
