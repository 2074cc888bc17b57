"""Customer engagement reports over the clickstream.

Per-customer results are computed with aggregates (combined per executor
before the shuffle) and joins, never with a window over one customer's
events: an automated account produces about a tenth of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import local_time, whole_number
from shelfwise.functions.sqltext import UNIQUE_EVENTS
from shelfwise.operators.common import (
    event_type,
    join_spreading_hot_keys,
    time_order_key,
    unique_events,
    with_equal_buckets,
)

PAYLOAD_SCHEMA = "documents ARRAY<STRUCT<product_id: STRING, quantity: STRING>>, complete INT"


def enclosed(json_col: str = "event_json") -> Column:
    """The JSON text inside a larger document, so that a parser cannot stop before the text's end."""
    return F.concat(F.lit('{"documents":['), F.col(json_col), F.lit('],"complete":1}'))


def payload_fields(json_col: str = "event_json") -> tuple[Column, Column]:
    """``product_id`` and ``quantity`` of the JSON payload as whole numbers, else NULL.

    The document is parsed once; fields are read as text so a JSON number
    and numeric text agree. A malformed document gives NULL for both, and so
    does one with other text after it.
    """
    whole = F.from_json(enclosed(json_col), PAYLOAD_SCHEMA)
    p = F.when((whole["complete"] == 1) & (F.size(whole["documents"]) == 1), whole["documents"][0])
    return whole_number(p["product_id"]), whole_number(p["quantity"])


def cart_adds_by_brand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add-to-cart events and units per brand of the product named in the payload.

    A missing, null, non-numeric or negative quantity counts as 1.
    Unmatched products and NULL brands form the ``unknown`` row. Events are
    summed per product id before the catalogue is joined. Sorted by cart
    adds, most first.
    """
    adds = events.filter(event_type() == "add_to_cart").select("web_event_id", "event_json")
    product, qty = payload_fields()
    per_product = (
        unique_events(adds)
        .select(
            product.alias("product_id"),
            F.when(qty.isNull() | (qty < 0), F.lit(1)).otherwise(qty).alias("_qty"),
        )
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("cart_adds"), F.sum("_qty").alias("units"))
    )
    return (
        per_product.join(products.select("product_id", "brand"), "product_id", "left")
        .groupBy(F.coalesce("brand", F.lit("unknown")).alias("brand"))
        .agg(F.sum("cart_adds").cast("long").alias("cart_adds"), F.sum("units").cast("long").alias("units"))
        .orderBy(F.desc("cart_adds"), F.asc("brand"))
    )


_WHOLE_SQL = "CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def json_whole_sql(field: str) -> str:
    x = f"(CASE WHEN json_valid(event_json) THEN json_extract_string(event_json, '$.{field}') END)"
    return _WHOLE_SQL.format(x=x)


CART_ADDS_BY_BRAND_SQL = f"""
WITH a AS (
  SELECT {json_whole_sql("product_id")} AS pid, {json_whole_sql("quantity")} AS q
  FROM {UNIQUE_EVENTS} u WHERE lower(trim(event_type)) = 'add_to_cart')
SELECT coalesce(p.brand, 'unknown') AS brand, count(*) AS cart_adds,
       CAST(sum(CASE WHEN a.q IS NULL OR a.q < 0 THEN 1 ELSE a.q END) AS BIGINT) AS units
FROM a LEFT JOIN products p ON a.pid = p.product_id GROUP BY 1
"""


def _ts(value: str) -> Column:
    return local_time(value)


def _anchor(events: DataFrame, as_of: str | None) -> tuple[DataFrame, Column]:
    """Events up to ``as_of`` and the anchor time: ``as_of``, else the latest event of all."""
    if as_of is not None:
        kept = events.filter(F.col("event_datetime") <= _ts(as_of))
        return kept, _ts(as_of)
    return events, events.select(F.max("event_datetime")).scalar()


def customer_activity_features(
    customers: DataFrame,
    events: DataFrame,
    days: int = 30,
    as_of: str | None = None,
) -> DataFrame:
    """Per customer: last event time, and distinct sessions, cart adds and purchases in the last ``days``.

    The anchor is the latest event in the table, anonymous ones included,
    unless ``as_of`` is given. Recent means at or after anchor minus
    exactly ``days`` days, time of day kept. Customers without events get
    NULL, 0, 0, 0.
    """
    events, anchor = _anchor(events, as_of)
    recent = F.col("event_datetime") >= anchor - F.make_dt_interval(days=F.lit(days))
    t = event_type()
    known = unique_events(
        events.filter(F.col("customer_id").isNotNull()).select(
            "web_event_id", "customer_id", "session_id", "event_type", "event_datetime"
        )
    )
    per = known.groupBy("customer_id").agg(
        F.max("event_datetime").alias("last_event_at"),
        F.count_distinct(F.when(recent, F.col("session_id"))).alias("sessions"),
        F.count_if(recent & (t == "add_to_cart")).alias("cart_adds"),
        F.count_if(recent & (t == "purchase")).alias("purchases"),
    )
    zero = F.lit(0)
    return customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        "last_event_at",
        F.coalesce("sessions", zero).cast("long").alias("sessions"),
        F.coalesce("cart_adds", zero).cast("long").alias("cart_adds"),
        F.coalesce("purchases", zero).cast("long").alias("purchases"),
    )


CUSTOMER_ACTIVITY_FEATURES_SQL = f"""
WITH a AS (SELECT max(event_datetime) - INTERVAL 30 DAY AS since FROM web_events),
p AS (
  SELECT u.customer_id, max(u.event_datetime) AS last_event_at,
         count(DISTINCT CASE WHEN u.event_datetime >= a.since THEN u.session_id END) AS sessions,
         count(*) FILTER (WHERE u.event_datetime >= a.since AND lower(trim(u.event_type)) = 'add_to_cart') AS cart_adds,
         count(*) FILTER (WHERE u.event_datetime >= a.since AND lower(trim(u.event_type)) = 'purchase') AS purchases
  FROM {UNIQUE_EVENTS} u, a WHERE u.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, p.last_event_at, coalesce(p.sessions, 0) AS sessions,
       coalesce(p.cart_adds, 0) AS cart_adds, coalesce(p.purchases, 0) AS purchases
FROM customers c LEFT JOIN p ON c.customer_id = p.customer_id
"""


def customer_activity_features_as_written(
    customers: DataFrame, events: DataFrame, days: int = 30, as_of: str | None = None
) -> DataFrame:
    """The fan-out form of the counts: each customer's lifetime events joined with their recent events.

    Every recent count is multiplied by the customer's lifetime number of
    event rows. The product is computed from two aggregates instead of
    materialising the per-customer fan-out.
    """
    events, anchor = _anchor(events, as_of)
    recent = F.col("event_datetime") >= anchor - F.make_dt_interval(days=F.lit(days))
    t = event_type()
    per = (
        events.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("event_datetime").alias("last_event_at"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(recent & F.col("session_id").isNotNull()).alias("_sessions"),
            F.count_if(recent & (t == "add_to_cart")).alias("_carts"),
            F.count_if(recent & (t == "purchase")).alias("_purchases"),
        )
    )
    zero = F.lit(0)
    rows = F.col("_rows")
    return customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        "last_event_at",
        F.coalesce(rows * F.col("_sessions"), zero).cast("long").alias("sessions"),
        F.coalesce(rows * F.col("_carts"), zero).cast("long").alias("cart_adds"),
        F.coalesce(rows * F.col("_purchases"), zero).cast("long").alias("purchases"),
    )


CUSTOMER_ACTIVITY_FEATURES_AS_WRITTEN_SQL = """
WITH a AS (SELECT max(event_datetime) - INTERVAL 30 DAY AS since FROM web_events),
p AS (
  SELECT e.customer_id, max(e.event_datetime) AS last_event_at, count(*) AS n,
         count(*) FILTER (WHERE e.event_datetime >= a.since AND e.session_id IS NOT NULL) AS s,
         count(*) FILTER (WHERE e.event_datetime >= a.since AND lower(trim(e.event_type)) = 'add_to_cart') AS c,
         count(*) FILTER (WHERE e.event_datetime >= a.since AND lower(trim(e.event_type)) = 'purchase') AS pu
  FROM web_events e, a WHERE e.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, p.last_event_at, CAST(coalesce(p.n * p.s, 0) AS BIGINT) AS sessions,
       CAST(coalesce(p.n * p.c, 0) AS BIGINT) AS cart_adds, CAST(coalesce(p.n * p.pu, 0) AS BIGINT) AS purchases
FROM customers c LEFT JOIN p ON c.customer_id = p.customer_id
"""


def lapsed_customers(
    events: DataFrame,
    start: str = "2025-01-01",
    as_of: str = "2025-09-01",
    quiet_days: int = 45,
    sessions_over: int = 5,
) -> DataFrame:
    """Known customers with more than ``sessions_over`` sessions in [start, as_of] and no event in the quiet period.

    The quiet period is [as_of - quiet_days, as_of], both ends included.
    Both conditions come from one aggregate per customer, which equals the
    anti-join formulation. Sorted by sessions, most first, then customer id.
    """
    ts = F.col("event_datetime")
    lo, hi = _ts(start), _ts(as_of)
    quiet_from = hi - F.make_dt_interval(days=F.lit(quiet_days))
    per = (
        events.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.when(ts.between(lo, hi), F.col("session_id"))).alias("sessions"),
            F.count_if(ts.between(quiet_from, hi)).alias("_quiet"),
        )
    )
    return (
        per.filter((F.col("sessions") > sessions_over) & (F.col("_quiet") == 0))
        .select("customer_id", "sessions")
        .orderBy(F.desc("sessions"), F.asc("customer_id"))
    )


LAPSED_CUSTOMERS_SQL = """
SELECT customer_id,
       count(DISTINCT CASE WHEN event_datetime BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-01' THEN session_id END) AS sessions
FROM web_events WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING sessions > 5
   AND count(*) FILTER (WHERE event_datetime BETWEEN TIMESTAMP '2025-07-18' AND TIMESTAMP '2025-09-01') = 0
ORDER BY sessions DESC, customer_id
"""


def events_to_first_purchase(events: DataFrame) -> DataFrame:
    """1-based position of each known customer's first purchase among all their events.

    Events are ordered by time (NULL first), then event id. The first
    purchase is a ``min`` per customer; its position is one plus the number
    of the customer's events ordered before it, counted after a join that
    adaptive execution splits for the busiest account.
    """
    known = events.filter(F.col("customer_id").isNotNull())
    # a repeated delivery cannot change the earliest purchase, so no de-duplication here
    first = (
        known.filter(event_type() == "purchase")
        .groupBy("customer_id")
        .agg(F.min(time_order_key("event_datetime", "web_event_id")).alias("_first"))
    )
    known = unique_events(known.select("web_event_id", "customer_id", "event_datetime")).select(
        "customer_id", "web_event_id", time_order_key("event_datetime", "web_event_id").alias("_key")
    )
    return (
        join_spreading_hot_keys(known, first, "customer_id", "web_event_id", keys_from=events)
        .groupBy("customer_id")
        .agg((F.count_if(F.col("_key") < F.col("_first")) + 1).alias("events_to_purchase"))
    )


EVENTS_TO_FIRST_PURCHASE_SQL = f"""
WITH r AS (
  SELECT customer_id, lower(trim(event_type)) AS t,
         row_number() OVER (PARTITION BY customer_id ORDER BY event_datetime ASC NULLS FIRST, web_event_id) AS rn
  FROM {UNIQUE_EVENTS} u WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(min(rn) AS BIGINT) AS events_to_purchase FROM r WHERE t = 'purchase' GROUP BY 1
"""


def purchase_effort_quartiles(efforts: DataFrame, buckets: int = 4) -> DataFrame:
    """Equal-sized groups of buyers by events needed to first purchase, fewest first.

    Ties go by customer id, so equal values can straddle a boundary. Sorted
    by bucket.
    """
    return with_equal_buckets(
        efforts, [F.asc("events_to_purchase"), F.asc("customer_id")], buckets
    ).orderBy("bucket", "events_to_purchase", "customer_id")


PURCHASE_EFFORT_QUARTILES_SQL = f"""
SELECT customer_id, events_to_purchase,
       CAST(ntile(4) OVER (ORDER BY events_to_purchase, customer_id) AS INTEGER) AS bucket
FROM ({EVENTS_TO_FIRST_PURCHASE_SQL})
"""
