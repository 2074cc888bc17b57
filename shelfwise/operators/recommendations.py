"""Products that a customer has not bought yet and is likely to buy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import local_time
from shelfwise.operators.common import LIVE_EXCLUDED, orders_excluding
from shelfwise.session import cut_lineage


def purchases(items: DataFrame, orders: DataFrame, products: DataFrame, exclude_statuses: Sequence[str] = LIVE_EXCLUDED) -> DataFrame:
    """First purchase of every known product by every known customer: ``customer_id, product_id, bought_at``."""
    known = orders_excluding(orders, exclude_statuses).where("customer_id IS NOT NULL AND order_datetime IS NOT NULL")
    return (
        items.select("order_id", "product_id").join(known.select("order_id", "customer_id", "order_datetime"), "order_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "product_id").agg(F.min("order_datetime").alias("bought_at"))
    )


def product_recommendations(
    items: DataFrame, orders: DataFrame, products: DataFrame, cutoff: str = "2025-07-01", n: int = 10, habit: int = 20
) -> DataFrame:
    """The ``n`` products each customer is likeliest to buy next, learned from purchases before ``cutoff``.

    The score is the chance that the customer's next new product is of a
    category, times the product's share of that category's buyers. A customer
    starts with the habits of all customers, which count like ``habit``
    purchases, and their own purchases shift them. Between equal scores the
    smaller ``product_id`` comes first.

    Within a category all customers see the same order, so the best ``n`` plus
    as many as the customer already has of it are enough to choose from. What
    is compared thus grows with the purchases, not with customers times products.
    """
    category = F.coalesce("category", F.lit(""))
    kind = products.select("product_id", category.alias("category"))
    bought = cut_lineage(purchases(items, orders, products).where(F.col("bought_at") < local_time(cutoff)).select("customer_id", "product_id"))
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    in_category = Window.partitionBy("category")
    ranked = cut_lineage(
        kind.join(counts, "product_id", "left").fillna(0, ["buyers"])
        .withColumn("place", F.row_number().over(in_category.orderBy(F.desc("buyers"), "product_id")))
        .withColumn("all_buyers", F.sum("buyers").over(in_category))
    )
    sizes = ranked.groupBy("category").agg(F.count(F.lit(1)).alias("size"), F.first("all_buyers").alias("sold"))
    everything = sizes.agg(F.collect_list(F.struct("category", "size", "sold")).alias("categories"), F.sum("sold").alias("total"))

    own = (
        bought.join(kind, "product_id").groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("own"))
        .groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "own"))).alias("owned"), F.sum("own").alias("own_total"))
    )
    chances = (
        own.withColumn("total", everything.select("total").scalar())
        .withColumn("at", F.explode(everything.select("categories").scalar()))
        .withColumn("own", F.coalesce(F.try_element_at("owned", F.col("at.category")), F.lit(0)))
        .withColumn("chance", (F.col("own") + habit * F.col("at.sold") / F.col("total")) / (F.col("own_total") + habit))
        .select("customer_id", "at.category", "chance", F.explode(F.sequence(F.lit(1), F.least(F.col("at.size"), F.col("own") + n).cast("int"))).alias("place"))
    )
    scored = (
        chances.join(ranked, ["category", "place"])
        .select("customer_id", "product_id", (F.col("chance") * F.col("buyers") / F.greatest("all_buyers", F.lit(1))).alias("score"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("customer_id", "rank", "product_id", "score")
