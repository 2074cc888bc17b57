"""Revenue per store and day, kept current while orders, order lines and returns stream in.

A row may come long before its counterpart: a line before its order, a return
before its line. No row is ever too late, so all are kept, in Parquet beside the
result. Every batch is joined to the kept rows it belongs to, by joins that spill
to disk, so memory does not grow with the tables. A batch reads all kept rows
once; fewer and larger batches cost less.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.operators.common import live_orders
from shelfwise.sources.changes import add_change, compact, read_changes
from shelfwise.sources.schema import RETAIL_SCHEMAS
from shelfwise.streaming.clickstream import keep_table

REVENUE_SCHEMA = "store_id bigint, order_date date, orders bigint, revenue decimal(38,2), refunds decimal(38,2)"
RECEIVED_SCHEMA = "kind string, order_id bigint, order_item_id bigint, store_id bigint, order_date date, amount decimal(12,2)"
TABLES = ("shop_orders", "order_items", "order_returns")


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "order_date").agg(*(F.sum(c).alias(c) for c in ("orders", "revenue", "refunds")))


def received_rows(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Live orders with a time, order lines and returns as rows of one table, without those that belong to nothing."""
    parts = [
        live_orders(orders).where("order_id IS NOT NULL AND order_datetime IS NOT NULL").select(
            F.lit("order").alias("kind"), "order_id", "store_id", F.to_date("order_datetime").alias("order_date")
        ),
        items.where("order_id IS NOT NULL").select(F.lit("line").alias("kind"), "order_id", "order_item_id", F.col("line_amount").alias("amount")),
        returns.where("order_item_id IS NOT NULL").select(F.lit("return").alias("kind"), "order_item_id", F.col("refund_amount").alias("amount")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("kind", "order_id", "order_item_id", "store_id", "order_date", "amount")


def revenue_changes(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """What the received rows ``new`` add to each store and day, after all ``earlier`` ones.

    An order counts when its first line arrives; a return counts on the order's day.
    """
    # Earlier lines matter if their order, another line of it or a return of theirs is new.
    back = earlier.where("kind = 'line'").join(new.where("kind = 'return'").select("order_item_id"), "order_item_id", "left_semi")
    touched = new.where("kind <> 'return'").select("order_id").union(back.select("order_id"))
    known = earlier.where("kind = 'line'").join(touched, "order_id", "left_semi").select(earlier.columns)

    def marked(old: DataFrame, kind: str) -> DataFrame:
        found = old.withColumn("is_new", F.lit(False)).union(new.withColumn("is_new", F.lit(True)))
        return found.where(F.col("kind") == kind)

    orders = marked(earlier, "order").select("order_id", "store_id", "order_date", F.col("is_new").alias("new_order"))
    lines = marked(known, "line").select("order_id", "order_item_id", "amount", F.col("is_new").alias("new_line"))
    sold = orders.join(lines, "order_id").withColumn("new_sale", F.expr("new_order OR new_line"))
    returned = marked(earlier, "return").select("order_item_id", F.col("amount").alias("refund"), F.col("is_new").alias("new_return"))
    nothing = F.lit(0).cast("decimal(38,2)")
    sales = sold.groupBy("order_id", "store_id", "order_date").agg(
        F.bool_and("new_sale").cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("new_sale"), F.col("amount"))), nothing).cast("decimal(38,2)").alias("revenue"),
    )
    refunds = returned.join(sold.select("order_item_id", "store_id", "order_date", "new_sale"), "order_item_id").where("new_return OR new_sale")
    return sales.select("store_id", "order_date", "orders", "revenue", nothing.alias("refunds")).union(
        refunds.select("store_id", "order_date", F.lit(0).cast("bigint"), nothing, F.coalesce("refund", nothing).cast("decimal(38,2)"))
    )


def streaming_store_revenue(
    spark: SparkSession,
    sources: dict[str, str],
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Add what every micro-batch changes to the table at ``table_path``; ``sources`` names the files of each table."""
    received = f"{table_path}/_received"

    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(RETAIL_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(sources[name])

    def changes_of(batch: DataFrame, epoch: int) -> DataFrame:
        compact(spark, received, RECEIVED_SCHEMA, lambda rows: rows, before=epoch)
        new = spark.read.schema(RECEIVED_SCHEMA).parquet(add_change(batch, received, epoch))
        return revenue_changes(read_changes(spark, received, RECEIVED_SCHEMA, before=epoch), new)

    rows = received_rows(*(stream(name) for name in TABLES))
    return keep_table(rows, table_path, checkpoint_path, REVENUE_SCHEMA, _merge, available_now, changes_of)


def read_store_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """Current orders, revenue, refunds and net revenue per store and day."""
    return _merge(read_changes(spark, table_path, REVENUE_SCHEMA)).select(
        "store_id", "order_date", "orders", money("revenue").alias("revenue"), money("refunds").alias("refunds"),
        money(F.col("revenue") - F.col("refunds")).alias("net"),
    )


STREAMING_STORE_REVENUE_SQL = """
WITH r AS (SELECT order_item_id, sum(refund_amount) AS refund FROM order_returns GROUP BY 1)
SELECT store_id, CAST(order_datetime AS DATE) AS order_date, count(DISTINCT o.order_id) AS orders,
       CAST(coalesce(sum(line_amount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(refund), 0) AS DOUBLE) AS refunds,
       CAST(coalesce(sum(line_amount), 0) - coalesce(sum(refund), 0) AS DOUBLE) AS net
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN r ON r.order_item_id = i.order_item_id
WHERE lower(trim(status)) <> 'cancelled' AND order_datetime IS NOT NULL GROUP BY 1, 2
"""
