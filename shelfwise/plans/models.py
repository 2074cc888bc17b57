"""Runnable model jobs: train, save the fitted pipeline, write and return the scores.

Each run saves ``<output>/model/run=<id>`` and ``<output>/scores/run=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import models
from shelfwise.session import output_dir
from shelfwise.sources import read_table
from shelfwise.sources.runs import new_run_id, run_folder, write_run


def _save(spark: SparkSession, model, result: DataFrame, root: str) -> DataFrame:
    """Save the fitted pipeline and the scores in a new run folder; return the scores."""
    run_id = new_run_id()
    model.write().save(run_folder(f"{root}/model", run_id))
    return spark.read.parquet(write_run(result, f"{root}/scores", run_id))


def _root(spark: SparkSession, output: str | None, name: str) -> str:
    return output or f"{output_dir(spark)}/{name}"


def purchase_propensity_model(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Purchase propensity for every known customer active before 1 July 2025."""
    model, scores = models.purchase_propensity_model(read_table(spark, location, "web_events"))
    return _save(spark, model, scores, _root(spark, output, "purchase_propensity_model"))


def return_risk_model(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Return risk for every delivered or returned line of orders from 1 March 2025 on."""
    items, orders, products, rets = (
        read_table(spark, location, n) for n in ("order_items", "shop_orders", "products", "order_returns")
    )
    model, scores = models.return_risk_model(items, orders, products, rets)
    return _save(spark, model, scores, _root(spark, output, "return_risk_model"))


def customer_kmeans_segments(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Behavioural segments of buying customers."""
    orders, items, events = (read_table(spark, location, n) for n in ("shop_orders", "order_items", "web_events"))
    model, segments = models.customer_kmeans_segments(orders, items, events)
    return _save(spark, model, segments, _root(spark, output, "customer_kmeans_segments"))


def monthly_demand_forecast(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Next month's units per store and product."""
    orders, items, movements = (
        read_table(spark, location, n) for n in ("shop_orders", "order_items", "inventory_movements")
    )
    model, forecast = models.monthly_demand_forecast(orders, items, movements)
    return _save(spark, model, forecast, _root(spark, output, "monthly_demand_forecast"))


def store_stockout_risk(spark: SparkSession, location: str) -> DataFrame:
    """Store products that may run out in the next month, now and one month ago."""
    orders, items, movements = (read_table(spark, location, n) for n in ("shop_orders", "order_items", "inventory_movements"))
    return models.store_stockout_risk(orders, items, movements)
