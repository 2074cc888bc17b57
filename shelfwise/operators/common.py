"""Populations and patterns shared by the reports.

Order populations, as the reports define them:

- live: status (trimmed, lower-cased) is not ``cancelled``;
- fulfilled: status is neither ``cancelled`` nor ``created``;
- all: no status filter.

Reports take the statuses to leave out as ``exclude_statuses``; their default
is the population that the report is usually read for.

A NULL status is neither live nor fulfilled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import code
from shelfwise.session import cut_lineage

LIVE_EXCLUDED = ("cancelled",)
FULFILLED_EXCLUDED = ("cancelled", "created")


def in_population(excluded: Sequence[str]) -> Column:
    """Whether an order's status is known and none of ``excluded``; with none excluded, every order is in."""
    status = code("status")
    return status.isNotNull() & ~status.isin(*excluded) if excluded else F.lit(True)


def orders_excluding(orders: DataFrame, excluded: Sequence[str]) -> DataFrame:
    return orders.filter(in_population(excluded)) if excluded else orders


def live_orders(orders: DataFrame) -> DataFrame:
    return orders_excluding(orders, LIVE_EXCLUDED)


def fulfilled_orders(orders: DataFrame) -> DataFrame:
    return orders_excluding(orders, FULFILLED_EXCLUDED)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per ``web_event_id``; repeated deliveries are identical copies.

    The shuffle is on the event id, which is spread evenly whatever the
    skew of customers or sessions, and the map side already drops copies
    that share a partition.
    """
    return events.dropDuplicates(["web_event_id"])


#: Events that a task compares at a time when they are spread by their number.
EVENTS_PER_TASK = 500_000


def unique_events_in_small_tasks(events: DataFrame) -> DataFrame:
    """``unique_events`` with as many tasks as the events need, so that a task's memory does not grow with the table.

    Text columns make Spark sort the events to drop copies. They are counted
    first and shuffled before that sort, whatever the session's shuffle width.
    """
    tasks = max(_shuffle_width(events.sparkSession), -(-events.count() // EVENTS_PER_TASK))
    return unique_events(events.repartition(tasks, "web_event_id"))


def event_type() -> Column:
    return code("event_type")


def time_order_key(ts: str, tiebreak: str) -> Column:
    """A sortable key ordering rows by ``ts`` ascending with NULL first, then ``tiebreak``.

    Comparing these structs with ``<`` or taking their ``min`` never
    compares a NULL time with a real one: the leading flag separates them.
    """
    return F.struct(
        F.col(ts).isNotNull().cast("int").alias("has_time"),
        F.col(ts).alias("time"),
        F.col(tiebreak).alias("tiebreak"),
    )


def _shuffle_width(spark) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def hot_keys(df: DataFrame, key: str, pieces: int | None = None) -> DataFrame:
    """Keys holding more rows than an even share of ``pieces`` tasks, with the pieces each needs.

    ``pieces`` defaults to the session's shuffle width. A key is hot when it
    has more rows than ``total / pieces``; there can be at most ``pieces``
    such keys, so the result is safe to broadcast whatever the size of
    ``df``. ``_salts`` is the number of pieces of about that share the key
    is cut into. Only the key column is read and counted, with a partial
    aggregate. Which keys count as hot only decides how work is spread,
    never a result.
    """
    width = pieces or _shuffle_width(df.sparkSession)
    counts = df.select(key).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    share = F.greatest(F.ceil(total / F.lit(width)), F.lit(1))
    return counts.filter(F.col("_rows") > share).select(
        key, F.ceil(F.col("_rows") / share).cast("int").alias("_salts")
    )


def join_spreading_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    pieces: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large, skewed table to one holding few rows per ``key``, splitting hot keys.

    Rows of a hot key (see ``hot_keys``) on the large side get a salt from
    the hash of ``row_id`` among that key's ``_salts`` pieces, and the small
    side's rows of that key are repeated once per piece, so no joined piece
    is much larger than an even share of the shuffle. Other keys keep salt
    0 and are not repeated. Adaptive execution cannot split these joins
    itself when an aggregate on the same key follows them. ``keys_from`` is
    a cheaper table with the same key distribution (for example the raw
    table ``big`` was de-duplicated from) to find the hot keys in.
    """
    # at most `pieces` rows: a proven bound for the broadcast
    hot = F.broadcast(hot_keys(big if keys_from is None else keys_from, key, pieces))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_big = (
        big.join(hot, key, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(F.col(row_id)), salts).cast("int"))
        .drop("_salts")
    )
    salted_small = (
        small.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def bucket_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """Equal-sized bucket (1..buckets) of a 1-based rank among ``total`` rows.

    With ``q = total div buckets`` and ``m = total mod buckets`` the first
    ``m`` buckets hold ``q + 1`` rows and the rest ``q``, in rank order.
    """
    q = F.floor(total / F.lit(buckets)).cast("long")
    m = (total % F.lit(buckets)).cast("long")
    big = m * (q + 1)
    return (
        F.when(rank <= big, F.floor(F.try_divide(rank - 1, q + 1)) + 1)
        .otherwise(m + F.floor(F.try_divide(rank - 1 - big, q)) + 1)
        .cast("int")
    )


def range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with their partition and position.

    The result is checkpointed to the shared checkpoint folder, so every
    later read sees the same partition boundaries even if an executor is
    lost and a task reruns (range bounds come from sampling).
    ``_part`` numbers the partitions in sort order; ``_pos`` grows along
    each partition.
    """
    return cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )


def _ranked(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, Column]:
    """Rows numbered 1..N in ``order`` and N itself, both from one checkpointed sort."""
    tagged = range_sorted(df, order)
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    total = per_part.select(F.sum("_rows")).scalar()
    # one row per partition of the sorted data: a bound set by the shuffle width
    ranked = (
        tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_part", "_pos", "_offset", "_first")
    )
    return ranked, total


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..N in ``order``, which must break every tie.

    A plain ``row_number()`` over an unpartitioned window moves every row to
    one task. Here each range partition is counted and a running total over
    those counts (one row per partition) gives each partition's offset.
    """
    return _ranked(df, order, name)[0]


def with_prefix_max(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the largest ``value`` among all rows strictly before each row in ``order``.

    Within a range partition a running window gives the local maximum; the
    maximum of all earlier partitions comes from one row per partition.
    """
    tagged = range_sorted(df, order)
    part_max = tagged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_part", F.max("_pmax").over(earlier).alias("_before"))
    local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of the sorted data: a bound set by the shuffle width
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.greatest(F.max(value).over(local), F.col("_before")))
        .drop("_part", "_pos", "_before")
    )


def with_equal_buckets(
    df: DataFrame, order: list[Column], buckets: int, name: str = "bucket"
) -> DataFrame:
    """Split rows into ``buckets`` equal-sized groups by global rank, like ``ntile``."""
    ranked, total = _ranked(df, order, "_rank")
    return ranked.withColumn(name, bucket_of_rank(F.col("_rank"), total, buckets)).drop("_rank")
