"""What was known about a customer at the time of each order.

Everything counted here is a running total: an order adds to it when it is
placed, and an event adds when it happens and is taken off again when it leaves
the period looked back on. An order's features are the sums of all changes
strictly before it, so orders are never joined with earlier orders or events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.common import event_type, unique_events
from shelfwise.session import cut_lineage

COUNTS = ("orders", "spend", "sessions", "cart_adds", "purchases")


def _change(at: Column, **amounts: Column | int) -> Column:
    """One change at a time; what is not named stays as it is."""
    values = (F.lit(amounts.get(c, 0)) if isinstance(amounts.get(c, 0), int) else amounts[c] for c in COUNTS)
    return F.struct(at.alias("at"), *(v.cast("decimal(38,2)" if c == "spend" else "bigint").alias(c) for c, v in zip(COUNTS, values)))


def _session_changes(events: DataFrame, period: Column) -> DataFrame:
    """A session counts from its first event until ``period`` after its last, but not during a longer pause.

    Events of one session and day are known by the first and the last of them.
    """
    days = events.where("session_id IS NOT NULL").groupBy("customer_id", "session_id", F.to_date("event_datetime").alias("day")).agg(
        F.min("event_datetime").alias("first"), F.max("event_datetime").alias("last")
    )
    in_order = Window.partitionBy("customer_id", "session_id").orderBy("day")
    starts = F.coalesce(F.col("first") > F.col("before") + period, F.lit(True))
    ends = F.coalesce(F.col("after") > F.col("last") + period, F.lit(True))
    return days.withColumns({"before": F.lag("last").over(in_order), "after": F.lead("first").over(in_order)}).select(
        "customer_id",
        F.explode(F.array_compact(F.array(
            F.when(starts, _change(F.col("first"), sessions=1)), F.when(ends, _change(F.col("last") + period, sessions=-1))
        ))).alias("change"),
    )


def _totals(sums: dict[str, str], over: Window | None = None) -> list[Column]:
    """Sums of all counts, and the latest order, under the names given; per group, or over a window."""
    found = {c: F.max(c) if c == "ordered_at" else F.sum(c) for c in (*COUNTS, "ordered_at")}
    return [(f if over is None else f.over(over)).alias(sums.get(c, c)) for c, f in found.items()]


def order_time_features(items: DataFrame, orders: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Each dated order of a known customer with their orders and recent web activity strictly before it.

    Web activity is that of the ``days`` before, an event exactly so long ago
    included. Orders placed at the same time don't see each other.

    Changes are summed per customer and time, and then up within each day. Only
    orders and the totals of whole days go on from there, and the totals are
    summed up per customer. The events of one busy customer are thus spread over
    as many tasks as there are days.
    """
    period = F.make_dt_interval(F.lit(days))
    placed = orders.where("customer_id IS NOT NULL AND order_datetime IS NOT NULL").select("order_id", "customer_id", "order_datetime")
    value = items.groupBy("order_id").agg(F.sum("line_amount").alias("value"))
    bought = placed.join(value, "order_id", "left").select(
        "customer_id", _change(F.col("order_datetime"), orders=1, spend=F.coalesce("value", F.lit(0))).alias("change")
    )
    known = events.where("customer_id IS NOT NULL AND event_datetime IS NOT NULL")
    goals = unique_events(known.where(event_type().isin("add_to_cart", "purchase")))
    cart, purchase = ((event_type() == k).cast("int") for k in ("add_to_cart", "purchase"))
    at = F.col("event_datetime")
    acted = goals.select("customer_id", F.explode(F.array(
        _change(at, cart_adds=cart, purchases=purchase), _change(at + period, cart_adds=-cart, purchases=-purchase)
    )).alias("change"))
    changes = reduce(DataFrame.unionByName, [bought, _session_changes(known, period), acted]).select("customer_id", "change.*")
    changes = changes.withColumn("ordered_at", F.when(F.col("orders") > 0, F.col("at")))
    times = changes.groupBy("customer_id", "at").agg(*_totals({})).withColumn("day", F.to_date("at"))

    all_before = (Window.unboundedPreceding, -1)
    names = {c: f"{c}_earlier" for c in (*COUNTS, "ordered_at")}
    today = Window.partitionBy("customer_id", "day").orderBy("at")
    summed = times.select("*", *_totals(names, today.rowsBetween(*all_before)), F.lead("at").over(today).isNull().alias("ends_day"))
    summed = cut_lineage(summed.where("orders > 0 OR ends_day"))
    with_earlier = {c: F.col(c) + F.coalesce(names[c], F.lit(0)) for c in COUNTS} | {"ordered_at": F.greatest("ordered_at", names["ordered_at"])}
    per_day = summed.where("ends_day").select("customer_id", "day", *(t.alias(c) for c, t in with_earlier.items()))
    days_before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(*all_before)
    earlier = per_day.select("customer_id", "day", "orders", *_totals(names, days_before)).where("orders > 0").drop("orders")
    same_day = summed.where("orders > 0").select("customer_id", "day", "at", *(F.col(n).alias(c) for c, n in names.items()))
    total = {c: F.coalesce(c, F.lit(0)) + F.coalesce(names[c], F.lit(0)) for c in COUNTS}
    before = same_day.join(earlier, ["customer_id", "day"]).select(
        "customer_id", F.col("at").alias("order_datetime"), F.greatest("ordered_at", names["ordered_at"]).alias("latest"), *(t.alias(c) for c, t in total.items())
    )
    return placed.join(before, ["customer_id", "order_datetime"]).select(
        "order_id", "customer_id", F.col("orders").alias("prior_orders"), F.col("spend").cast("double").alias("prior_spend"),
        F.datediff(F.to_date("order_datetime"), F.to_date("latest")).alias("days_since_prior"), "sessions", "cart_adds", "purchases",
    )


ORDER_TIME_FEATURES_SQL = """
WITH o AS (SELECT order_id, customer_id, order_datetime AS t FROM shop_orders WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL),
v AS (SELECT order_id, sum(line_amount) AS value FROM order_items GROUP BY 1),
p AS (
  SELECT a.order_id, count(*) AS n, sum(value) AS spend, max(b.t) AS latest
  FROM o a JOIN o b ON a.customer_id = b.customer_id AND b.t < a.t LEFT JOIN v ON v.order_id = b.order_id GROUP BY 1),
e AS (SELECT DISTINCT web_event_id, customer_id, session_id, event_datetime AS at, lower(trim(event_type)) AS kind FROM web_events),
w AS (
  SELECT o.order_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE kind = 'add_to_cart') AS cart_adds,
         count(*) FILTER (WHERE kind = 'purchase') AS purchases
  FROM o JOIN e ON e.customer_id = o.customer_id AND e.at >= t - INTERVAL 30 DAY AND e.at < t GROUP BY 1)
SELECT o.order_id, o.customer_id, coalesce(n, 0) AS prior_orders, CAST(coalesce(spend, 0) AS DOUBLE) AS prior_spend,
       CAST(date_diff('day', CAST(latest AS DATE), CAST(t AS DATE)) AS INTEGER) AS days_since_prior,
       coalesce(sessions, 0) AS sessions, coalesce(cart_adds, 0) AS cart_adds, coalesce(purchases, 0) AS purchases
FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN w ON w.order_id = o.order_id
"""
