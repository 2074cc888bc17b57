"""Market-basket reports: hero products, their companion sets and bundle scores.

A hero is one of the top-revenue products. A combo is the whole set of
other products in an order holding the hero. All orders count, whatever
their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_up_ratio, money
from shelfwise.functions.sqltext import half_up
from shelfwise.session import cut_lineage


def hero_products(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalogue products with the highest charged revenue, ranked 1..n.

    Ties go to the lower product id; NULL revenue ranks last. The ranking
    window runs over the ``n`` rows kept by a top-k, not over all products.
    """
    revenue = items.groupBy("product_id").agg(F.sum("line_amount").alias("revenue"))
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    top = (
        revenue.join(products.select("product_id", "product_name"), "product_id")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.col("product_id").alias("hero_id"),
        F.col("product_name").alias("hero_name"),
        money("revenue").alias("revenue"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


HERO_PRODUCTS_SQL = """
WITH r AS (SELECT i.product_id, p.product_name, sum(i.line_amount) AS revenue
           FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2)
SELECT product_id AS hero_id, product_name AS hero_name, CAST(revenue AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM r ORDER BY revenue DESC NULLS LAST, product_id LIMIT 20
"""


def basket_amounts(items: DataFrame) -> DataFrame:
    """List-price value per order, exact decimal: sum of unit price times quantity."""
    return items.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("basket_value")
    )


def basket_values(items: DataFrame) -> DataFrame:
    """List-price value of every order basket (``line_amount`` is not used)."""
    return basket_amounts(items).select("order_id", money("basket_value").alias("basket_value"))


BASKET_VALUES_SQL = """
SELECT order_id, CAST(sum(unit_price * quantity) AS DOUBLE) AS basket_value FROM order_items GROUP BY 1
"""


def _hero_orders(items: DataFrame, heroes: DataFrame) -> DataFrame:
    """One row per (hero, order holding it) with the combo and the order's exact basket value.

    Heroes are a top-n list, so they are broadcast and tagged onto the
    lines. A single aggregation per order (one shuffle of the lines, on the
    evenly spread order id) collects the order's products, the heroes it
    holds and its list-price value; orders without a hero are dropped
    before the heroes are exploded. An order's product set is the result
    row itself, so it is bounded by what the row must carry.
    """
    h = F.broadcast(heroes.select("hero_id", "hero_name"))
    lines = items.select("order_id", "product_id", "unit_price", "quantity")
    tagged = lines.join(h, lines["product_id"] == h["hero_id"], "left")
    per_order = tagged.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("_set"),
        F.collect_set(F.when(F.col("hero_id").isNotNull(), F.struct("hero_id", "hero_name"))).alias("_heroes"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("basket_value"),
    )
    held = per_order.filter(F.size("_heroes") > 0).select(
        "order_id", "_set", "basket_value", F.explode("_heroes").alias("_hero")
    )
    others = F.array_remove("_set", F.col("_hero.hero_id"))
    return held.select(
        F.col("_hero.hero_id").alias("hero_id"),
        F.col("_hero.hero_name").alias("hero_name"),
        "order_id",
        F.when(F.size(others) > 0, others).alias("combo"),
        F.size(others).cast("int").alias("combo_size"),
        "basket_value",
    )


def hero_order_companions(items: DataFrame, heroes: DataFrame) -> DataFrame:
    """One row per hero and order holding it, with the order's other distinct products (NULL when none)."""
    return _hero_orders(items, heroes).drop("basket_value")


def _combo_stats(companions: DataFrame, baskets: DataFrame | None = None) -> DataFrame:
    """Combo stats keeping the exact average basket as a decimal in ``_avg``.

    ``baskets`` is joined on the order unless the companions already carry
    ``basket_value``.
    """
    valued = companions if baskets is None else companions.join(baskets, "order_id")
    stats = (
        valued.groupBy("hero_id", "hero_name", "combo")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("basket_value").alias("_sum"))
    )
    avg = half_up_ratio(F.col("_sum"), F.col("orders"), 2, scale=2)
    return stats.select(
        "hero_id",
        "hero_name",
        "combo",
        F.coalesce(F.size("combo"), F.lit(0)).cast("int").alias("combo_size"),
        "orders",
        avg.alias("avg_basket"),
        avg.cast("decimal(38,2)").alias("_avg"),
    )


def hero_combo_stats(companions: DataFrame, baskets: DataFrame) -> DataFrame:
    """Orders and mean basket value per hero and exact companion set (NULL set: hero alone)."""
    return _combo_stats(companions, baskets).drop("_avg")


def hero_combo_stats_of_items(items: DataFrame, heroes: DataFrame) -> DataFrame:
    """``hero_combo_stats`` straight from order lines, in the single per-order pass.

    Same rows as ``hero_combo_stats(hero_order_companions(items, heroes),
    basket_amounts(items))`` without aggregating the lines twice.
    """
    return _combo_stats(_hero_orders(items, heroes)).drop("_avg")


def hero_baselines(combo_stats: DataFrame) -> DataFrame:
    """Per hero: orders holding it, and count and mean basket of orders where it is alone."""
    solo = F.col("combo").isNull()
    return combo_stats.groupBy("hero_id", "hero_name").agg(
        F.sum("orders").cast("long").alias("hero_orders"),
        F.coalesce(F.sum(F.when(solo, F.col("orders"))), F.lit(0)).cast("long").alias("solo_orders"),
        F.max(F.when(solo, F.col("avg_basket"))).alias("solo_avg_basket"),
    )


def hero_bundle_scores(items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Score each companion set of each hero by popularity times basket uplift.

    share = 100 x orders / hero orders; uplift = 100 x (avg basket - S) / S
    from the 2-place averages, S being the hero-alone average (0 when
    absent); score = share x uplift, both unrounded, computed exactly as
    one ratio. A zero or missing S makes uplift and score NULL; the
    ``hero_alone`` row has no score. Sorted by hero, score (NULL last),
    then orders.
    """
    heroes = hero_products(items, products, n)
    # read twice below (per-hero totals and the scored rows): materialised once
    stats = cut_lineage(_combo_stats(_hero_orders(items, heroes)))
    solo = F.col("combo").isNull()
    # one row per hero (at most n): totals come from an aggregate, not a window,
    # so a hero with very many distinct combos is never gathered into one task
    per_hero = stats.groupBy("hero_id").agg(
        F.sum("orders").alias("hero_orders"),
        F.coalesce(F.max(F.when(solo, F.col("_avg"))), F.lit(0)).alias("_s"),
    )
    with_base = stats.join(F.broadcast(per_hero), "hero_id")
    s = F.col("_s")
    no_base = s == 0
    uplift = F.when(no_base, F.lit(None)).when(solo, F.lit(0.0)).otherwise(
        half_up_ratio((F.col("_avg") - s) * 100, s, 2, scale=2)
    )
    score = F.when(no_base | solo, F.lit(None)).otherwise(
        half_up_ratio(
            (F.col("_avg") - s) * F.col("orders") * 10000, s * F.col("hero_orders"), 2, scale=2
        )
    )
    return with_base.select(
        "hero_id",
        "hero_name",
        F.coalesce(F.array_join("combo", ","), F.lit("hero_alone")).alias("combo"),
        "combo_size",
        F.col("orders").cast("long"),
        F.col("hero_orders").cast("long"),
        half_up_ratio(F.col("orders") * 100, F.col("hero_orders"), 2).alias("order_share_pct"),
        "avg_basket",
        money(s).alias("solo_avg_basket"),
        uplift.cast("double").alias("uplift_pct"),
        score.cast("double").alias("score"),
    ).orderBy(F.asc("hero_id"), F.desc_nulls_last("score"), F.desc("orders"))


_HEROES_SQL = HERO_PRODUCTS_SQL
HERO_ORDER_COMPANIONS_SQL = f"""
WITH h AS ({_HEROES_SQL}),
ho AS (SELECT DISTINCT h.hero_id, h.hero_name, i.order_id FROM h JOIN order_items i ON i.product_id = h.hero_id),
d AS (SELECT ho.hero_id, ho.hero_name, ho.order_id,
             list_sort(list_distinct(list(i.product_id) FILTER (WHERE i.product_id <> ho.hero_id))) AS c
      FROM ho JOIN order_items i ON i.order_id = ho.order_id GROUP BY 1, 2, 3)
SELECT hero_id, hero_name, order_id, CASE WHEN len(c) > 0 THEN c END AS combo, CAST(coalesce(len(c), 0) AS INTEGER) AS combo_size FROM d
"""
_STATS_SQL = f"""
SELECT d.hero_id, d.hero_name, d.combo, d.combo_size, count(*) AS orders,
       {half_up("sum(b.basket_value)", "count(*)", 2, scale=2)} AS avg_basket
FROM ({HERO_ORDER_COMPANIONS_SQL}) d
JOIN (SELECT order_id, sum(unit_price * quantity) AS basket_value FROM order_items GROUP BY 1) b ON b.order_id = d.order_id
GROUP BY 1, 2, 3, 4
"""
HERO_COMBO_STATS_SQL = _STATS_SQL
HERO_BASELINES_SQL = f"""
SELECT hero_id, hero_name, CAST(sum(orders) AS BIGINT) AS hero_orders,
       CAST(coalesce(sum(orders) FILTER (WHERE combo IS NULL), 0) AS BIGINT) AS solo_orders,
       max(avg_basket) FILTER (WHERE combo IS NULL) AS solo_avg_basket
FROM ({_STATS_SQL}) GROUP BY 1, 2
"""
HERO_BUNDLE_SCORES_SQL = f"""
WITH s AS ({_STATS_SQL}),
b AS (SELECT hero_id, sum(orders) AS hero_orders,
             coalesce(max(avg_basket) FILTER (WHERE combo IS NULL), 0) AS solo FROM s GROUP BY 1)
SELECT s.hero_id, s.hero_name, coalesce(array_to_string(s.combo, ','), 'hero_alone') AS combo, s.combo_size,
       s.orders, CAST(b.hero_orders AS BIGINT) AS hero_orders,
       {half_up("s.orders * 100", "b.hero_orders", 2)} AS order_share_pct, s.avg_basket, b.solo AS solo_avg_basket,
       CASE WHEN b.solo = 0 THEN NULL WHEN s.combo IS NULL THEN 0.0
            ELSE {half_up("(s.avg_basket - b.solo) * 100", "b.solo", 2, scale=2)} END AS uplift_pct,
       CASE WHEN b.solo = 0 OR s.combo IS NULL THEN NULL
            ELSE {half_up("(s.avg_basket - b.solo) * s.orders * 10000", "b.solo * b.hero_orders", 2, scale=2)} END AS score
FROM s JOIN b ON s.hero_id = b.hero_id
ORDER BY s.hero_id, score DESC NULLS LAST, s.orders DESC
"""


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders by number of distinct products, with their share of all orders in ``order_items``."""
    sizes = items.groupBy("order_id").agg(F.count_distinct("product_id").alias("basket_size"))
    total = sizes.select(F.count(F.lit(1))).scalar()
    return (
        sizes.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("basket_size").cast("long"),
            "orders",
            half_up_ratio(F.col("orders") * 100, total, 2).alias("share_pct"),
        )
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT order_id, count(DISTINCT product_id) AS k FROM order_items GROUP BY 1)
SELECT CAST(k AS BIGINT) AS basket_size, count(*) AS orders,
       {half_up("count(*) * 100", "(SELECT count(*) FROM s)", 2)} AS share_pct
FROM s GROUP BY k
"""
