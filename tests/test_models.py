"""Learned scores meet their quality bars; segment and forecast outputs are well formed."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwise.plans import models
from tests.conftest import data_dir


def _auc(scores) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scores.withColumn("label", F.col("label").cast("double")))


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_purchase_propensity_auc(spark, location, out):
    scores = models.purchase_propensity_model(spark, location, str(out / "p"))
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == scores.select("customer_id").distinct().count()
    assert _auc(scores) >= 0.65
    (folder,) = (out / "p" / "model").glob("run=*")
    PipelineModel.load(str(folder))


def test_return_risk_auc(spark, out):
    # quantity and category say little about one line, so the smaller tables are too noisy a measure
    scores = models.return_risk_model(spark, data_dir("sf0.1"), str(out / "r"))
    assert scores.count() == scores.select("order_item_id").distinct().count()
    assert _auc(scores) >= 0.6


def test_segments_cover_every_buying_customer_once(spark, location, duck, out):
    seg = models.customer_kmeans_segments(spark, location, str(out / "k"))
    buyers = duck.execute(
        "SELECT count(DISTINCT customer_id) FROM shop_orders WHERE lower(trim(status)) <> 'cancelled' "
        "AND customer_id IS NOT NULL AND order_datetime IS NOT NULL"
    ).fetchone()[0]
    assert seg.count() == buyers == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_forecast_is_next_month_and_non_negative(spark, location, out):
    fc = models.monthly_demand_forecast(spark, location, str(out / "f"))
    assert fc.count() > 0
    assert {r.forecast_month for r in fc.select("forecast_month").distinct().collect()} == {"2025-09"}
    assert fc.filter(F.col("forecast_units") < 0).count() == 0
    assert fc.count() == fc.select("store_id", "product_id").distinct().count()


def test_forecast_beats_last_month_on_a_held_out_month(spark, location):
    from shelfwise.operators import models as ops
    from shelfwise.sources import read_table

    orders, items, moves = (read_table(spark, location, n) for n in ("shop_orders", "order_items", "inventory_movements"))
    _, held_out = ops.monthly_demand_forecast(orders, items, moves, month="2025-08")
    history = ops.monthly_demand_history(orders, items, moves).filter(F.col("m") == 2025 * 12 + 7)
    scored = held_out.join(
        history.select("store_id", "product_id", F.col("units").alias("actual")), ["store_id", "product_id"], "left"
    ).fillna(0.0, ["actual"])
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_month_units") - F.col("actual"))).alias("naive"),
    ).first()
    assert errors.model < errors.naive


def test_segments_are_separated(spark, location):
    from pyspark.ml.evaluation import ClusteringEvaluator

    from shelfwise.operators import models as ops
    from shelfwise.sources import read_table

    orders, items, events = (read_table(spark, location, n) for n in ("shop_orders", "order_items", "web_events"))
    model, segments = ops.customer_kmeans_segments(orders, items, events)
    feats = ops.customer_segment_features(orders, items, events)
    logged = feats.select(
        "customer_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in ops.SEGMENT_FEATURES]
    )
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(
        model.transform(logged).withColumn("segment", F.col("segment").cast("double"))
    )
    assert silhouette > 0.2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stockout_forecast_beats_last_month(spark, scale):
    from shelfwise.sources import read_table

    rows = models.store_stockout_risk(spark, data_dir(scale)).toPandas()
    assert not rows.duplicated(["store_id", "product_id", "month"]).any() and (rows["forecast_units"] >= 0).all()
    assert (rows["at_risk"] == (rows["stock_on_hand"] < rows["forecast_units"])).all()
    assert ((rows["shortfall"] - (rows["forecast_units"] - rows["stock_on_hand"]).clip(lower=0)).abs() < 1e-9).all()
    moves, items, orders = (read_table(spark, data_dir(scale), n) for n in ("inventory_movements", "order_items", "shop_orders"))
    known = moves.where("product_id IS NOT NULL AND movement_datetime < '2025-09-01'").groupBy("store_id", "product_id").agg(F.sum("quantity_delta").alias("n"))
    stock = {(r[0], r[1]): r[2] for r in known.collect()}
    assert {(r.store_id, r.product_id): r.stock_on_hand for r in rows[rows["month"] == "2025-08"].itertuples()} == stock
    sold = items.join(orders, "order_id").groupBy("store_id", "product_id", F.date_format("order_datetime", "yyyy-MM").alias("m")).agg(F.sum("quantity").alias("n"))
    units = {tuple(r[:3]): r[3] for r in sold.where("m IN ('2025-07', '2025-08')").collect()}
    judged = rows[rows["month"] == "2025-07"]
    errors = [(f - units.get((s, p, "2025-08"), 0)) ** 2 for s, p, f in zip(judged["store_id"], judged["product_id"], judged["forecast_units"])]
    naive = [(units.get((s, p, "2025-07"), 0) - units.get((s, p, "2025-08"), 0)) ** 2 for s, p in zip(judged["store_id"], judged["product_id"])]
    assert sum(errors) <= sum(naive)


def test_equal_examples_are_learned_once(spark, monkeypatch):
    """Stores that sell the same add weight to a forecast's examples, not rows. All rows are made up for the test."""
    from shelfwise.operators import models as ops
    from tests.test_hand_cases import line, make, order

    kept = []
    monkeypatch.setattr(ops, "_training_set", lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    sales = [(store, month) for store in range(1, 9) for month in range(1, 6)]
    orders = make(spark, "shop_orders", [order(i, store=s, ts=f"2025-0{m}-05 10:00:00") for i, (s, m) in enumerate(sales)])
    items = make(spark, "order_items", [line(i, i, 1, qty=m) for i, (_, m) in enumerate(sales)])
    _, forecast = ops.monthly_demand_forecast(orders, items, make(spark, "inventory_movements", []))
    assert forecast.count() == 8 and forecast.select("forecast_units").distinct().count() == 1
    # four months follow one with sales
    assert (kept[-1].count(), kept[-1].agg(F.sum("weight")).first()[0]) == (4, 32.0)


def test_copies_of_events_are_dropped_in_small_tasks(spark, monkeypatch):
    """More events mean more tasks, not larger ones. All rows are made up for the test."""
    from shelfwise.operators import common, models as ops

    monkeypatch.setattr(common, "EVENTS_PER_TASK", 50)
    ids = spark.range(4_000).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    events = ids.select(
        F.col("id").alias("web_event_id"), (F.col("id") % 7).alias("customer_id"), F.concat(F.lit("s"), F.col("id") % 100).alias("session_id"),
        F.lit("page_view").alias("event_type"), F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("event_datetime"),
    )
    parts = common.unique_events_in_small_tasks(events).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert parts.sum() == 4_000 and parts.max() < 100
    seen = []
    monkeypatch.setattr(ops, "unique_events_in_small_tasks", lambda df: seen.append(df) or common.unique_events_in_small_tasks(df))
    features = ops.clickstream_features(events, "2025-05-01")
    assert seen and features.agg(F.sum("events")).first()[0] == 4_000
