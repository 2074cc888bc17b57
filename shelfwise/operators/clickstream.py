"""Sessions, funnels and traffic reports over the clickstream.

The clickstream is the largest table and is skewed: one automated account
produces about a tenth of all events. Reports therefore group with
partial aggregation (each executor combines its rows per key before the
shuffle) and never sort one customer's or session's events in a single
window. Aggregates that are unchanged by repeated deliveries (min, max,
flags) skip the de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import percent_text
from shelfwise.session import cut_lineage
from shelfwise.functions.sqltext import UNIQUE_EVENTS, half_up_whole as sql_whole
from shelfwise.operators.common import (
    event_type,
    join_spreading_hot_keys,
    range_sorted,
    unique_events,
    with_prefix_max,
)

FUNNEL_STAGES = ("page_view", "add_to_cart", "checkout", "purchase")


def session_key() -> Column:
    """The session id; an event without one is its own session, ``null_session_<event id>``."""
    return F.coalesce(
        F.col("session_id"), F.concat(F.lit("null_session_"), F.col("web_event_id").cast("string"))
    )


def session_campaign() -> Column:
    """Aggregate: the session's smallest non-empty campaign (or ``unknown``), trimmed, up to the first comma."""
    utm = F.col("utm_campaign")
    smallest = F.min(F.when(utm.isNotNull() & (utm != ""), utm))
    return F.substring_index(F.trim(F.coalesce(smallest, F.lit("unknown"))), ",", 1)


def session_stage_flags(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """One row per session with its campaign and a 0/1 flag per funnel stage reached (order not checked)."""
    t = event_type()
    flags = [F.max(F.when(t == s, 1).otherwise(0)).alias(f"has_{s}") for s in stages]
    return events.groupBy(session_key().alias("session_id")).agg(
        session_campaign().alias("campaign"), *flags
    )


_FLAGS_SQL = """
SELECT coalesce(session_id, 'null_session_' || CAST(web_event_id AS VARCHAR)) AS session_id,
       split_part(trim(coalesce(min(CASE WHEN utm_campaign IS NOT NULL AND utm_campaign <> '' THEN utm_campaign END), 'unknown')), ',', 1) AS campaign,
       CAST(max(CASE WHEN lower(trim(event_type)) = 'page_view' THEN 1 ELSE 0 END) AS INTEGER) AS has_page_view,
       CAST(max(CASE WHEN lower(trim(event_type)) = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS has_add_to_cart,
       CAST(max(CASE WHEN lower(trim(event_type)) = 'checkout' THEN 1 ELSE 0 END) AS INTEGER) AS has_checkout,
       CAST(max(CASE WHEN lower(trim(event_type)) = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase
FROM web_events GROUP BY 1
"""
SESSION_STAGE_FLAGS_SQL = _FLAGS_SQL


def campaign_funnel(flags: DataFrame) -> DataFrame:
    """Sessions per funnel stage and campaign with stage-to-stage conversion as percent text.

    Rates can exceed 100% because stages are independent flags; a zero
    denominator gives NULL. Sorted by views, most first.
    """
    counts = flags.groupBy("campaign").agg(
        F.sum("has_page_view").cast("long").alias("views"),
        F.sum("has_add_to_cart").cast("long").alias("cart_adds"),
        F.sum("has_checkout").cast("long").alias("checkouts"),
        F.sum("has_purchase").cast("long").alias("purchases"),
    )
    v, c, k, p = (F.col(x) for x in ("views", "cart_adds", "checkouts", "purchases"))
    return counts.select(
        "campaign",
        "views",
        "cart_adds",
        "checkouts",
        "purchases",
        percent_text(c, v).alias("cart_of_view"),
        percent_text(k, c).alias("checkout_of_cart"),
        percent_text(p, k).alias("purchase_of_checkout"),
        percent_text(p, v).alias("purchase_of_view"),
    ).orderBy(F.desc("views"), F.asc("campaign"))


def _pct_sql(n: str, d: str) -> str:
    return f"CAST({sql_whole(f'{n} * 100', d)} AS VARCHAR) || '%'"


CAMPAIGN_FUNNEL_SQL = f"""
WITH f AS ({_FLAGS_SQL}),
c AS (SELECT campaign, sum(has_page_view) AS views, sum(has_add_to_cart) AS cart_adds,
             sum(has_checkout) AS checkouts, sum(has_purchase) AS purchases FROM f GROUP BY 1)
SELECT campaign, CAST(views AS BIGINT) AS views, CAST(cart_adds AS BIGINT) AS cart_adds,
       CAST(checkouts AS BIGINT) AS checkouts, CAST(purchases AS BIGINT) AS purchases,
       {_pct_sql("cart_adds", "views")} AS cart_of_view,
       {_pct_sql("checkouts", "cart_adds")} AS checkout_of_cart,
       {_pct_sql("purchases", "checkouts")} AS purchase_of_checkout,
       {_pct_sql("purchases", "views")} AS purchase_of_view
FROM c
"""


def ordered_session_funnel(events: DataFrame) -> DataFrame:
    """Sessions per campaign that pass view, cart add, checkout and purchase in time order.

    Each stage is the earliest event of its type at or after the previous
    stage. One aggregation over all events gives each session's campaign
    and first page view; the later stages re-read only the (much smaller)
    cart, checkout and purchase events, joined to the per-session time of
    the stage before. Repeated deliveries cannot change a minimum, so no
    de-duplication is needed.
    """
    keyed = events.select(
        session_key().alias("session"),
        "web_event_id",
        event_type().alias("_type"),
        F.col("event_datetime").alias("_ts"),
        "utm_campaign",
    )
    view_ts = F.when(F.col("_type") == FUNNEL_STAGES[0], F.col("_ts"))
    sessions = keyed.groupBy("session").agg(
        session_campaign().alias("campaign"), F.min(view_ts).alias("_reached")
    )
    viewed = sessions.filter(F.col("_reached").isNotNull()).select("session", "_reached")
    # later-stage events of sessions with a view, each with the session's first view time;
    # checkpointed so the stages below re-read this subset, not the clickstream
    later = keyed.filter(F.col("_ts").isNotNull() & F.col("_type").isin(*FUNNEL_STAGES[1:])).select(
        "session", "web_event_id", "_type", "_ts"
    )
    tail = cut_lineage(
        join_spreading_hot_keys(later, viewed.withColumnRenamed("_reached", "_t1"), "session", "web_event_id")
    )
    reached = viewed
    stages = [viewed.select("session", F.lit(1).alias("stage"))]
    for number, stage in enumerate(FUNNEL_STAGES[1:], start=2):
        of_stage = tail.filter(F.col("_type") == stage)
        if number == 2:
            candidates = of_stage.select("session", "_ts", F.col("_t1").alias("_reached"))
        else:
            candidates = join_spreading_hot_keys(of_stage.drop("_t1"), reached, "session", "web_event_id")
        reached = (
            candidates.filter(F.col("_ts") >= F.col("_reached"))
            .groupBy("session")
            .agg(F.min("_ts").alias("_reached"))
        )
        stages.append(reached.select("session", F.lit(number).alias("stage")))
    passed = stages[0]
    for more in stages[1:]:
        passed = passed.unionByName(more)
    counts = (
        sessions.select("session", "campaign")
        .join(passed, "session", "left")
        .groupBy("campaign")
        .agg(
            *[F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(("views", "carts", "checkouts", "purchases"), start=1)]
        )
    )
    return counts


ORDERED_SESSION_FUNNEL_SQL = """
WITH e AS (
  SELECT coalesce(session_id, 'null_session_' || CAST(web_event_id AS VARCHAR)) AS s,
         lower(trim(event_type)) AS t, event_datetime AS ts, utm_campaign FROM web_events),
c AS (SELECT s, split_part(trim(coalesce(min(CASE WHEN utm_campaign IS NOT NULL AND utm_campaign <> '' THEN utm_campaign END), 'unknown')), ',', 1) AS campaign FROM e GROUP BY 1),
t1 AS (SELECT s, min(ts) AS t1 FROM e WHERE t = 'page_view' AND ts IS NOT NULL GROUP BY 1),
t2 AS (SELECT e.s, min(e.ts) AS t2 FROM e JOIN t1 ON e.s = t1.s WHERE e.t = 'add_to_cart' AND e.ts >= t1.t1 GROUP BY 1),
t3 AS (SELECT e.s, min(e.ts) AS t3 FROM e JOIN t2 ON e.s = t2.s WHERE e.t = 'checkout' AND e.ts >= t2.t2 GROUP BY 1),
t4 AS (SELECT e.s, min(e.ts) AS t4 FROM e JOIN t3 ON e.s = t3.s WHERE e.t = 'purchase' AND e.ts >= t3.t3 GROUP BY 1)
SELECT c.campaign, count(t1.t1) AS views, count(t2.t2) AS carts, count(t3.t3) AS checkouts, count(t4.t4) AS purchases
FROM c LEFT JOIN t1 ON c.s = t1.s LEFT JOIN t2 ON c.s = t2.s LEFT JOIN t3 ON c.s = t3.s LEFT JOIN t4 ON c.s = t4.s
GROUP BY c.campaign
"""


def session_summary(events: DataFrame) -> DataFrame:
    """Per session id: owner (smallest customer id), event count, first and last time, duration, purchases."""
    u = unique_events(events.filter(F.col("session_id").isNotNull()))
    per = u.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_datetime").alias("first_event_at"),
        F.max("event_datetime").alias("last_event_at"),
        F.count_if(event_type() == "purchase").alias("purchases"),
    )
    return per.select(
        "session_id",
        "customer_id",
        "events",
        "first_event_at",
        "last_event_at",
        F.timestamp_diff("SECOND", "first_event_at", "last_event_at").cast("long").alias(
            "duration_seconds"
        ),
        "purchases",
    )


SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(customer_id) AS customer_id, count(*) AS events,
       min(event_datetime) AS first_event_at, max(event_datetime) AS last_event_at,
       CAST((epoch_us(max(event_datetime)) - epoch_us(min(event_datetime))) // 1000000 AS BIGINT) AS duration_seconds,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
FROM {UNIQUE_EVENTS} u WHERE session_id IS NOT NULL GROUP BY session_id
"""


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events, distinct known customers and distinct sessions per calendar day and event type."""
    u = unique_events(events.filter(F.col("event_datetime").isNotNull()))
    return u.groupBy(
        F.to_date("event_datetime").alias("event_date"), event_type().alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("session_id").alias("sessions"),
    )


DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(event_datetime AS DATE) AS event_date, lower(trim(event_type)) AS event_type,
       count(*) AS events, count(DISTINCT customer_id) AS customers, count(DISTINCT session_id) AS sessions
FROM {UNIQUE_EVENTS} u WHERE event_datetime IS NOT NULL GROUP BY 1, 2
"""


def stitched_web_events(events: DataFrame) -> DataFrame:
    """Attribute anonymous events to the one customer their session identifies.

    A session identifies a customer when all its non-NULL customer ids are
    equal, i.e. its ``min`` equals its ``max``; no distinct count is needed.
    A known customer id is never changed; NULL sessions are never stitched.
    """
    owners = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi"))
        .select("session_id", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_owner"))
    )
    u = unique_events(events.select("web_event_id", "session_id", "customer_id"))
    # events without a session keep their id and never enter the join, where
    # their NULL keys would all hash to one partition
    sessionless = u.filter(F.col("session_id").isNull()).select(
        "web_event_id", "session_id", "customer_id", F.col("customer_id").alias("resolved_customer_id")
    )
    stitched = join_spreading_hot_keys(
        u.filter(F.col("session_id").isNotNull()), owners, "session_id", "web_event_id", "left", keys_from=events
    ).select(
        "web_event_id",
        "session_id",
        "customer_id",
        F.coalesce("customer_id", "_owner").alias("resolved_customer_id"),
    )
    return stitched.unionByName(sessionless)


STITCHED_WEB_EVENTS_SQL = f"""
WITH o AS (SELECT session_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS owner
           FROM web_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT u.web_event_id, u.session_id, u.customer_id, coalesce(u.customer_id, o.owner) AS resolved_customer_id
FROM {UNIQUE_EVENTS} u LEFT JOIN o ON u.session_id = o.session_id
"""

LATENESS_BUCKETS = (
    ("up_to_1h", 3600),
    ("up_to_1d", 86400),
    ("up_to_7d", 7 * 86400),
)


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """How late events arrive: lateness against the latest event time seen among earlier ids.

    Arrival order is the event id. The running maximum of event time over
    all earlier ids is a prefix maximum over a range-partitioned sort, so
    no single task holds the stream.
    """
    u = unique_events(events.select("web_event_id", "event_datetime"))
    marked = with_prefix_max(u, [F.asc("web_event_id")], "event_datetime", "_mark").filter(
        F.col("event_datetime").isNotNull()
    )
    micros = F.greatest(
        F.coalesce(F.timestamp_diff("MICROSECOND", "event_datetime", "_mark"), F.lit(0)), F.lit(0)
    )
    bucket = F.when(micros == 0, F.lit("on_time"))
    for label, seconds in LATENESS_BUCKETS:
        bucket = bucket.when(micros <= seconds * 1_000_000, F.lit(label))
    bucket = bucket.otherwise(F.lit("over_7d"))
    return (
        marked.select(bucket.alias("lateness_bucket"), micros.alias("_us"))
        .groupBy("lateness_bucket")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.floor(F.max("_us") / 1_000_000).cast("long").alias("max_lateness_seconds"),
        )
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH m AS (
  SELECT event_datetime,
         max(event_datetime) OVER (ORDER BY web_event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM {UNIQUE_EVENTS} u),
l AS (SELECT greatest(coalesce(epoch_us(mark) - epoch_us(event_datetime), 0), 0) AS us
      FROM m WHERE event_datetime IS NOT NULL)
SELECT CASE WHEN us = 0 THEN 'on_time' WHEN us <= 3600000000 THEN 'up_to_1h'
            WHEN us <= 86400000000 THEN 'up_to_1d' WHEN us <= 604800000000 THEN 'up_to_7d'
            ELSE 'over_7d' END AS lateness_bucket,
       count(*) AS events, CAST(max(us) // 1000000 AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY 1
"""


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Re-split each known customer's events into sessions broken by more than ``gap_minutes`` of quiet.

    Events of one customer in the same time slot of ``gap_minutes`` are never
    further apart than that, so they share a session. They are summed into one
    row per customer and slot, and only these rows are sorted and scanned. A
    customer has as many as the time covered has slots, however many events
    they make, so the busiest account fits in one task.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    u = unique_events(
        events.filter(F.col("customer_id").isNotNull() & F.col("event_datetime").isNotNull()).select(
            "web_event_id",
            "customer_id",
            F.col("event_datetime").alias("_ts"),
            F.coalesce(event_type() == "purchase", F.lit(False)).cast("int").alias("_purchase"),
        )
    )
    # without a gap, only events of the same time share a slot
    slot = F.window("_ts", f"{gap_minutes} minutes" if gap_minutes else "1 microsecond")
    slots = (
        u.groupBy("customer_id", slot["start"].alias("_slot"))
        .agg(
            F.min("_ts").alias("_first"),
            F.max("_ts").alias("_last"),
            F.count(F.lit(1)).alias("_events"),
            F.sum("_purchase").alias("_purchases"),
        )
        .drop("_slot")
    )
    # the sorted slots are checkpointed: reading the sessions again starts from them, not from the events
    by_customer = range_sorted(slots, [F.asc("customer_id")])
    in_time = Window.partitionBy("customer_id").orderBy("_first")
    previous = F.lag("_last").over(in_time)
    starts = by_customer.withColumn("_start", (previous.isNull() | (F.col("_first") > previous + gap)).cast("int"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("session_number", F.sum("_start").over(so_far).cast("int"))
    return numbered.groupBy("customer_id", "session_number").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_purchases").alias("purchases"),
    )


INACTIVITY_SESSIONS_SQL = f"""
WITH e AS (
  SELECT customer_id, web_event_id, event_datetime AS ts,
         CASE WHEN lower(trim(event_type)) = 'purchase' THEN 1 ELSE 0 END AS p
  FROM {UNIQUE_EVENTS} u WHERE customer_id IS NOT NULL AND event_datetime IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, web_event_id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY ts, web_event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT customer_id, CAST(sn AS INTEGER) AS session_number, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, CAST(sum(p) AS BIGINT) AS purchases
FROM s GROUP BY 1, 2
"""
