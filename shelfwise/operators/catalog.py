"""Catalogue, store and customer-geography reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import code


def active_product_share(products: DataFrame) -> DataFrame:
    """Percentage of catalogue rows whose ``active`` text is ``true`` in any case.

    NULL and any other text (``FALSE``, ``Y``) count as inactive. Unrounded;
    NULL for an empty catalogue.
    """
    active = code("active") == F.lit("true")
    return products.agg(
        F.try_divide(
            F.count_if(F.coalesce(active, F.lit(False))) * F.lit(100.0),
            F.count(F.lit(1)),
        ).alias("active_pct")
    )


ACTIVE_PRODUCT_SHARE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE lower(trim(active)) = 'true') / nullif(count(*), 0) AS active_pct
FROM products
"""


def store_class(opened_at: str = "opened_at", new_from_year: int = 2023):
    """``new`` for stores opened in or after ``new_from_year``, else ``old`` (NULL date is old)."""
    return F.when(F.year(opened_at) >= new_from_year, F.lit("new")).otherwise(F.lit("old"))


def store_age_counts(stores: DataFrame, new_from_year: int = 2023) -> DataFrame:
    """Number of stores per age class."""
    return (
        stores.groupBy(store_class(new_from_year=new_from_year).alias("store_class"))
        .agg(F.count(F.lit(1)).alias("stores"))
    )


STORE_AGE_COUNTS_SQL = """
SELECT CASE WHEN year(opened_at) >= 2023 THEN 'new' ELSE 'old' END AS store_class,
       count(*) AS stores
FROM stores GROUP BY 1
"""


def _city_class_pairs(stores: DataFrame, new_from_year: int) -> DataFrame:
    return stores.filter(F.col("city").isNotNull()).groupBy(
        "city", store_class(new_from_year=new_from_year).alias("store_class")
    ).agg(F.count(F.lit(1)).alias("class_stores"))


def top_cities_by_customers(
    customers: DataFrame,
    stores: DataFrame,
    n: int = 5,
    new_from_year: int = 2023,
    as_written: bool = False,
) -> DataFrame:
    """Top ``n`` (city, store class) pairs by customers living in the city.

    Both sides are aggregated to the city grain before joining, so the join
    never multiplies customers by stores. Cities match exactly (case and
    spaces matter). ``as_written=True`` gives the pair-counting form of the report,
    which counts (customer, store) pairs: customers times the stores of
    that class in the city.
    """
    pairs = _city_class_pairs(stores, new_from_year)
    people = customers.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("people")
    )
    joined = pairs.join(people, "city")
    measure = F.col("people") * F.col("class_stores") if as_written else F.col("people")
    return (
        joined.select("city", "store_class", measure.cast("long").alias("customers"))
        .filter(F.col("customers") > 0)
        .orderBy(F.desc("customers"), F.asc("city"), F.asc("store_class"))
        .limit(n)
    )


_TOP_CITIES_SQL = """
WITH pairs AS (
  SELECT city, CASE WHEN year(opened_at) >= 2023 THEN 'new' ELSE 'old' END AS store_class,
         count(*) AS class_stores
  FROM stores WHERE city IS NOT NULL GROUP BY 1, 2),
people AS (SELECT city, count(*) AS people FROM customers WHERE city IS NOT NULL GROUP BY 1)
SELECT p.city, p.store_class, CAST({measure} AS BIGINT) AS customers
FROM pairs p JOIN people c ON p.city = c.city
WHERE {measure} > 0
ORDER BY customers DESC, p.city, p.store_class
LIMIT 5
"""
TOP_CITIES_BY_CUSTOMERS_SQL = _TOP_CITIES_SQL.format(measure="c.people")
TOP_CITIES_BY_CUSTOMERS_AS_WRITTEN_SQL = _TOP_CITIES_SQL.format(measure="c.people * p.class_stores")


def avg_line_value(items: DataFrame) -> DataFrame:
    """Mean charged amount over all order lines with an amount, unrounded.

    The exact decimal sum is divided once as a double, which keeps the full
    precision that a decimal average (six places) would cut.
    """
    return items.agg(
        F.try_divide(F.sum("line_amount").cast("double"), F.count("line_amount")).alias(
            "avg_line_value"
        )
    )


AVG_LINE_VALUE_SQL = """
SELECT CAST(sum(line_amount) AS DOUBLE) / nullif(count(line_amount), 0) AS avg_line_value
FROM order_items
"""
