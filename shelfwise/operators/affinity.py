"""Co-purchase analytics: product pairs, frequent product sets, rules and clusters.

An order's item set is the distinct products on its lines, any status.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

#: Products of one order whose pairs are formed together.
PIECE = 250


def order_products(items: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs."""
    return items.select("order_id", "product_id").distinct()


def order_item_sets(items: DataFrame) -> DataFrame:
    """One row per order with its distinct products, ascending."""
    return items.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))


def _orders_per_product(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def _two_sides(held: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of a self-join on ``group`` and ``_piece`` that lets the products of each group meet.

    One side of a group is dealt into pieces of about ``PIECE`` products and the
    other side goes to each piece, so the pairs of a very large group are formed
    by many tasks; counts are combined there before they are shuffled.
    """
    pieces = F.floor(F.count(F.lit(1)).over(Window.partitionBy(group)) / PIECE).cast("int") + 1
    cut = held.withColumn("_pieces", pieces)
    dealt = cut.withColumn("_piece", F.pmod(F.hash("product_id"), F.col("_pieces")))
    repeated = cut.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    return dealt.drop("_pieces"), repeated.drop("_pieces")


def co_purchase_counts(pairs: DataFrame, min_orders: int = 3) -> DataFrame:
    """Orders holding both products, for every pair held together by at least ``min_orders`` orders.

    ``pairs`` are distinct (order, product) pairs. Products in fewer than
    ``min_orders`` orders cannot be in such a pair and are dropped first. The
    rest meet in a self-join on the order.
    """
    common = _orders_per_product(pairs).filter(F.col("n") >= min_orders).select("product_id")
    a, b = _two_sides(pairs.join(common, "product_id", "left_semi").select("order_id", "product_id"), "order_id")
    return (
        a.withColumnRenamed("product_id", "product_a")
        .join(b.withColumnRenamed("product_id", "product_b"), ["order_id", "_piece"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .filter(F.col("together") >= min_orders)
    )


def product_pair_affinity(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Support, confidence both ways and lift of every pair bought together in ``min_orders`` orders.

    The distinct (order, product) pairs are computed once and serve the order
    count, the counts per product and the pair counts.
    """
    pairs = cut_lineage(order_products(items))
    n_orders = pairs.select(F.count_distinct("order_id")).scalar()
    per_product = _orders_per_product(pairs)
    together = co_purchase_counts(pairs, min_orders)
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("_na"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("_nb"))
    t = F.col("together").cast("double")
    return (
        together.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("together").cast("long").alias("together"),
            (t / n_orders).alias("support"),
            (t / F.col("_na")).alias("confidence_a_b"),
            (t / F.col("_nb")).alias("confidence_b_a"),
            (t * n_orders / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"),
        )
    )


PRODUCT_PAIR_AFFINITY_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM op),
pp AS (SELECT product_id, count(*) AS c FROM op GROUP BY 1),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
      FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT t.product_a, t.product_b, t.together, CAST(t.together AS DOUBLE) / n.n AS support,
       CAST(t.together AS DOUBLE) / pa.c AS confidence_a_b, CAST(t.together AS DOUBLE) / pb.c AS confidence_b_a,
       CAST(t.together AS DOUBLE) * n.n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM t, n, pp pa, pp pb WHERE pa.product_id = t.product_a AND pb.product_id = t.product_b
"""


def next_purchase_affinity(items: DataFrame, orders: DataFrame, min_customers: int = 3, min_support_per_mille: int = 5) -> DataFrame:
    """Pairs of products of which customers buy the second in a later order than the first.

    A customer supports a pair if their first order of the one is earlier than
    their last order of the other, so two times per customer and product tell
    all. Both may be the same product. Kept are pairs that at least
    ``min_customers`` customers and ``min_support_per_mille`` / 1000 of all
    support; rarer products cannot be in one and are dropped before customers'
    products meet.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_datetime IS NOT NULL").select("order_id", "customer_id", "order_datetime")
    held = cut_lineage(
        items.select("order_id", "product_id").join(dated, "order_id").groupBy("customer_id", "product_id")
        .agg(F.min("order_datetime").alias("first_at"), F.max("order_datetime").alias("last_at"))
    )
    total = held.select(F.count_distinct("customer_id")).first()[0]
    need = max(min_customers, min_order_count(total, min_support_per_mille))
    buyers = _orders_per_product(held).where(F.col("n") >= need)
    first, later = _two_sides(held.join(buyers.select("product_id"), "product_id", "left_semi"), "customer_id")
    pairs = (
        first.select("customer_id", "_piece", F.col("product_id").alias("first_product"), "first_at")
        .join(later.select("customer_id", "_piece", F.col("product_id").alias("next_product"), F.col("last_at").alias("next_at")), ["customer_id", "_piece"])
        .where("first_at < next_at")
        .groupBy("first_product", "next_product").agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= need)
    )
    both = F.col("customers").cast("double")
    return (
        pairs.join(buyers.select(F.col("product_id").alias("first_product"), F.col("n").alias("_first")), "first_product")
        .join(buyers.select(F.col("product_id").alias("next_product"), F.col("n").alias("_next")), "next_product")
        .select(
            "first_product", "next_product", "customers", (both / F.lit(total)).alias("support"), (both / F.col("_first")).alias("confidence"),
            (both * F.lit(total) / (F.col("_first").cast("double") * F.col("_next"))).alias("lift"),
        )
    )


NEXT_PURCHASE_AFFINITY_SQL = """
WITH h AS (
  SELECT DISTINCT o.customer_id, i.product_id, o.order_datetime AS at FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL AND o.order_datetime IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM h),
p AS (SELECT product_id, count(DISTINCT customer_id) AS c FROM h GROUP BY 1),
t AS (
  SELECT a.product_id AS a, b.product_id AS b, count(DISTINCT a.customer_id) AS c
  FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.at < b.at GROUP BY 1, 2)
SELECT a AS first_product, b AS next_product, t.c AS customers, t.c / CAST(n.n AS DOUBLE) AS support, t.c / CAST(pa.c AS DOUBLE) AS confidence,
       CAST(t.c AS DOUBLE) * n.n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM t, n, p pa, p pb WHERE pa.product_id = a AND pb.product_id = b AND t.c >= 3 AND t.c * 1000 >= n.n * 5
"""


def min_order_count(n_orders: int, min_support_per_mille: int = 2) -> int:
    """Smallest whole count c with c >= (per_mille / 1000) x n, compared exactly."""
    return -(-n_orders * min_support_per_mille // 1000)


def frequent_itemsets(items: DataFrame, min_support_per_mille: int = 2) -> DataFrame:
    """Every product set held by at least ``min_support_per_mille`` / 1000 of the orders.

    Mined with Spark's parallel FP-growth, which splits the conditional
    pattern trees across tasks by item. The support threshold is passed so
    that FP-growth's ``ceil(minSupport x N)`` lands exactly on the whole
    count the exact comparison asks for.
    """
    sets = order_item_sets(items)
    n_orders = sets.count()
    if n_orders == 0:
        return sets.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
    need = min_order_count(n_orders, min_support_per_mille)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n_orders, minConfidence=1.0).fit(sets)
    return model.freqItemsets.select(
        F.sort_array("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
    ).filter(F.col("orders") >= need)


def association_rules(
    itemsets: DataFrame, n_orders: int | F.Column, min_confidence: float = 0.1
) -> DataFrame:
    """Rules X -> y from frequent sets Z = X + {y}, kept at confidence ``orders(Z) / orders(X)``.

    Every subset of a frequent set is frequent, so the antecedent and the
    consequent's own count are found by joining the itemsets back on their
    (sorted) arrays.
    """
    big = itemsets.filter(F.col("size") >= 2).select(
        F.col("items").alias("_z"), F.col("orders"), F.explode("items").alias("consequent")
    )
    rules = big.select(
        F.array_remove("_z", F.col("consequent")).alias("antecedent"), "consequent", "orders"
    )
    x = itemsets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_nx"))
    y = itemsets.filter(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("orders").alias("_ny")
    )
    conf = F.col("orders").cast("double") / F.col("_nx")
    # the threshold is compared exactly, as whole numbers: 0.1 as a double is above 1/10
    need = Fraction(str(min_confidence))
    return (
        rules.join(x, "antecedent")
        .join(y, "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders").cast("double") / n_orders).alias("support"),
            conf.alias("confidence"),
            (conf * n_orders / F.col("_ny")).alias("lift"),
        )
        .filter(F.col("orders") * F.lit(need.denominator) >= F.col("_nx") * F.lit(need.numerator))
    )


def product_copurchase_components(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Connected clusters of the co-purchase graph (two products linked when bought together in ``min_orders`` orders).

    Labels spread by repeated min-label propagation over the edge list; each
    round also replaces every label by that label's own label, so distances
    shrink by half or more and few rounds are needed. The labels are
    checkpointed to the shared folder every round, which keeps lineage short.
    """
    links = co_purchase_counts(cut_lineage(order_products(items)), min_orders).select("product_a", "product_b")
    edges = cut_lineage(
        links.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")).unionByName(
            links.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"))
        )
    )
    labels = cut_lineage(
        edges.groupBy(F.col("src").alias("product_id")).agg(
            F.least(F.col("src"), F.min("dst")).alias("component_id")
        )
    )
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("product_id", "dst"), "dst")
            .groupBy(F.col("src").alias("product_id"))
            .agg(F.min("component_id").alias("_seen"))
        )
        near = labels.join(spread, "product_id").select(
            "product_id", F.col("component_id").alias("_old"), F.least("component_id", "_seen").alias("_near")
        )
        own = labels.select(F.col("product_id").alias("_near"), "component_id")
        updated = cut_lineage(
            near.join(own, "_near").select(
                "product_id", "component_id", (F.col("component_id") < F.col("_old")).alias("_changed")
            )
        )
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")
