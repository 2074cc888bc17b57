"""Keyed order table maintained by merging batches of orders and shipments.

The table holds, per ``order_id``, the order's attributes and the running
state of its shipments: how many rows, how many without a delivery time,
and the latest delivery time. That state merges associatively (sums and
maxima), so batches can arrive in any size and order, and shipments that
arrive before their order wait in the table until it comes.

A batch writes only its own orders' state (see ``shelfwise.sources.changes``);
readers merge it with that of earlier batches. Repeating a batch changes
nothing. Of an order that several batches bring, the latest batch decides the
attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import code
from shelfwise.sources.changes import add_change, compact, read_changes

STATE_SCHEMA = (
    "order_id bigint, _has_order boolean, _batch bigint, customer_id bigint, store_id bigint, "
    "order_datetime timestamp_ntz, status string, shipments bigint, _undelivered bigint, "
    "_last_delivered timestamp_ntz"
)


def order_batch_state(orders: DataFrame | None, shipments: DataFrame | None, batch_id: int) -> DataFrame:
    """Per-order state contributed by batch ``batch_id`` of order rows and shipment rows."""
    parts = []
    if orders is not None:
        parts.append(
            orders.select(
                "order_id",
                F.lit(True).alias("_has_order"),
                F.lit(batch_id).cast("long").alias("_batch"),
                "customer_id",
                "store_id",
                "order_datetime",
                code("status").alias("status"),
                F.lit(0).cast("long").alias("shipments"),
                F.lit(0).cast("long").alias("_undelivered"),
                F.lit(None).cast("timestamp_ntz").alias("_last_delivered"),
            )
        )
    if shipments is not None:
        parts.append(
            shipments.groupBy("order_id").agg(
                F.lit(False).alias("_has_order"),
                F.lit(None).cast("long").alias("_batch"),
                F.lit(None).cast("long").alias("customer_id"),
                F.lit(None).cast("long").alias("store_id"),
                F.lit(None).cast("timestamp_ntz").alias("order_datetime"),
                F.lit(None).cast("string").alias("status"),
                F.count(F.lit(1)).alias("shipments"),
                F.count_if(F.col("delivered_at").isNull()).alias("_undelivered"),
                F.max("delivered_at").alias("_last_delivered"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_order_state(state: DataFrame) -> DataFrame:
    """Combine state rows per order: order attributes from its latest batch, shipment measures summed."""
    attrs = F.struct("_batch", "customer_id", "store_id", "order_datetime", "status")
    merged = state.groupBy("order_id").agg(
        F.max("_has_order").alias("_has_order"),
        F.max(F.when(F.col("_has_order"), attrs)).alias("_attrs"),
        F.sum("shipments").alias("shipments"),
        F.sum("_undelivered").alias("_undelivered"),
        F.max("_last_delivered").alias("_last_delivered"),
    )
    return merged.select(
        "order_id",
        "_has_order",
        "_attrs._batch",
        "_attrs.customer_id",
        "_attrs.store_id",
        "_attrs.order_datetime",
        "_attrs.status",
        F.col("shipments").cast("long"),
        F.col("_undelivered").cast("long"),
        "_last_delivered",
    )


def apply_order_batch(
    spark: SparkSession,
    table_path: str,
    batch_id: int,
    orders: DataFrame | None = None,
    shipments: DataFrame | None = None,
) -> None:
    """Merge one batch into the table (ids must increase from batch to batch; a repeated id replaces the first)."""
    add_change(merge_order_state(order_batch_state(orders, shipments, batch_id)), table_path, batch_id)
    compact(spark, table_path, STATE_SCHEMA, merge_order_state)


def read_order_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: one row per known order."""
    current = merge_order_state(read_changes(spark, table_path, STATE_SCHEMA))
    return current.filter("_has_order").select(
        "order_id",
        "customer_id",
        "store_id",
        "order_datetime",
        "status",
        "shipments",
        F.when(
            (F.col("shipments") > 0) & (F.col("_undelivered") == 0), F.col("_last_delivered")
        ).alias("last_delivered_at"),
    )
