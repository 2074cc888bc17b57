"""Learned scores and forecasts built with Spark ML.

Features are DataFrame aggregates (combined per executor before each
shuffle); models are Spark ML pipelines trained and applied on the
cluster. Every model learns only from data before its scoring period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import local_time

from shelfwise.operators.common import event_type, live_orders, unique_events_in_small_tasks
from shelfwise.operators.trends import order_totals
from shelfwise.session import cut_lineage


def _ts(value: str) -> Column:
    return local_time(value)


def _training_set(df: DataFrame) -> DataFrame:
    """Materialise a training set once in the shared checkpoint folder.

    Learners pass over their input many times; without this each pass
    would re-run the feature aggregation from the raw tables.
    """
    return cut_lineage(df)


# Purchase propensity

PROPENSITY_FEATURES = (
    "events", "sessions", "active_days", "page_views", "searches", "cart_adds", "checkouts",
    "purchases", "recent_events", "recent_cart_adds", "recency_days", "tenure_days",
)


def clickstream_features(events: DataFrame, cutoff: str, recent_days: int = 30) -> DataFrame:
    """Per known customer, activity features from de-duplicated events before ``cutoff``."""
    end = _ts(cutoff)
    t = event_type()
    ts = F.col("event_datetime")
    recent = ts >= end - F.make_dt_interval(days=F.lit(recent_days))
    before = unique_events_in_small_tasks(
        events.filter(F.col("customer_id").isNotNull() & (ts < end)).select(
            "web_event_id", "customer_id", "session_id", "event_type", "event_datetime"
        )
    )
    return before.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_distinct("session_id").cast("double").alias("sessions"),
        F.count_distinct(F.to_date(ts)).cast("double").alias("active_days"),
        F.count_if(t == "page_view").cast("double").alias("page_views"),
        F.count_if(t == "search").cast("double").alias("searches"),
        F.count_if(t == "add_to_cart").cast("double").alias("cart_adds"),
        F.count_if(t == "checkout").cast("double").alias("checkouts"),
        F.count_if(t == "purchase").cast("double").alias("purchases"),
        F.count_if(recent).cast("double").alias("recent_events"),
        F.count_if(recent & (t == "add_to_cart")).cast("double").alias("recent_cart_adds"),
        F.coalesce(F.datediff(F.to_date(end), F.to_date(F.max(ts))), F.lit(9999)).cast("double").alias(
            "recency_days"
        ),
        F.coalesce(F.datediff(F.to_date(end), F.to_date(F.min(ts))), F.lit(0)).cast("double").alias(
            "tenure_days"
        ),
    )


def purchase_labels(events: DataFrame, start: str, end: str) -> DataFrame:
    """Customers with a purchase event in [start, end)."""
    ts = F.col("event_datetime")
    return (
        events.filter(
            F.col("customer_id").isNotNull() & (event_type() == "purchase") & (ts >= _ts(start)) & (ts < _ts(end))
        )
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )


def _labelled(events: DataFrame, cutoff: str, horizon_end: str) -> DataFrame:
    feats = clickstream_features(events, cutoff)
    labels = purchase_labels(events, cutoff, horizon_end)
    return feats.join(labels, "customer_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("int")
    )


def _classifier(features: tuple[str, ...]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def _log_features(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in features],
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in features],
    )


def purchase_propensity_model(
    events: DataFrame,
    cutoff: str = "2025-07-01",
    horizon_end: str = "2025-09-01",
    train_cutoff: str = "2025-05-01",
) -> tuple[PipelineModel, DataFrame]:
    """Train on customers as of ``train_cutoff`` (label: a purchase in the next two months), score as of ``cutoff``.

    Returns the fitted pipeline and ``customer_id, label, score`` for every
    known customer with an event before ``cutoff``; ``label`` is whether
    they purchased in [cutoff, horizon_end).
    """
    train = _training_set(_log_features(_labelled(events, train_cutoff, cutoff), PROPENSITY_FEATURES))
    model = _classifier(PROPENSITY_FEATURES).fit(train)
    current = _log_features(_labelled(events, cutoff, horizon_end), PROPENSITY_FEATURES)
    scores = model.transform(current).select(
        "customer_id", "label", vector_to_array("probability")[1].alias("score")
    )
    return model, scores


# Return risk

#: Besides the category. Prices, order size and month add noise but no accuracy on later lines.
RETURN_NUMERIC = ("log_quantity",)


def return_risk_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Lines of delivered orders, returned since or not, with their features and the return label."""
    eligible = orders.filter(
        F.lower(F.trim("status")).isin("delivered", "returned") & F.col("order_datetime").isNotNull()
    ).select("order_id", "order_datetime")
    returned = returns.select("order_item_id").distinct().withColumn("label", F.lit(1))
    return (
        items.join(eligible, "order_id")
        .join(products.select("product_id", "category"), "product_id", "left")
        .join(returned, "order_item_id", "left")
        .select(
            "order_item_id",
            "order_datetime",
            F.coalesce("label", F.lit(0)).cast("int").alias("label"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
            F.log1p(F.greatest("quantity", F.lit(0)).cast("double")).alias("log_quantity"),
        )
    )


def return_risk_model(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    split: str = "2025-03-01",
) -> tuple[PipelineModel, DataFrame]:
    """Learn return risk from lines of orders before ``split``; score the lines from ``split`` on.

    Return rows only build the label. The features are the quantity and the
    product's category, both known when the order is delivered. The order's
    status is not one of them, as it turns to returned only afterwards.
    """
    lines = return_risk_lines(items, orders, products, returns)
    train = _training_set(lines.filter(F.col("order_datetime") < _ts(split)))
    later = lines.filter(F.col("order_datetime") >= _ts(split))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="_cat", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat"], outputCols=["_cat_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(RETURN_NUMERIC), outputCol="_num", handleInvalid="keep"),
            StandardScaler(inputCol="_num", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", "_cat_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scores = model.transform(later).select(
        "order_item_id", "label", vector_to_array("probability")[1].alias("score")
    )
    return model, scores


# Customer segments

SEGMENT_FEATURES = (
    "orders", "revenue", "avg_order_value", "recency_days", "events", "sessions", "purchase_events",
)


def customer_segment_features(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Per buying customer (a live order with a time): order value and clickstream activity."""
    live = live_orders(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull()
    ).select("order_id", "customer_id", "order_datetime")
    anchor = orders.select(F.max("order_datetime")).scalar()
    buying = (
        live.join(order_totals(items).select("order_id", "revenue"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
            F.datediff(F.to_date(anchor), F.to_date(F.max("order_datetime"))).cast("double").alias(
                "recency_days"
            ),
        )
        .withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
    )
    activity = (
        unique_events_in_small_tasks(
            events.filter(F.col("customer_id").isNotNull()).select(
                "web_event_id", "customer_id", "session_id", "event_type"
            )
        )
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("events"),
            F.count_distinct("session_id").cast("double").alias("sessions"),
            F.count_if(event_type() == "purchase").cast("double").alias("purchase_events"),
        )
    )
    return buying.join(activity, "customer_id", "left").fillna(0.0, ["events", "sessions", "purchase_events"])


def customer_kmeans_segments(
    orders: DataFrame, items: DataFrame, events: DataFrame, k: int = 4, seed: int = 7
) -> tuple[PipelineModel, DataFrame]:
    """Cluster buying customers with k-means on log-scaled, standardised features.

    Returns the model and one row per buying customer with its ``segment``
    (0..k-1), its distance to the segment centre and the raw features.
    """
    feats = customer_segment_features(orders, items, events)
    logged = feats.select(
        "customer_id",
        *[F.col(c).alias(f"_{c}") for c in SEGMENT_FEATURES],
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in SEGMENT_FEATURES],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    logged = _training_set(logged)
    model = pipeline.fit(logged)
    centers = model.stages[-1].clusterCenters()
    spark = feats.sparkSession
    # k centre vectors, fixed by the parameter k
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "segment int, _centre array<double>"
    )
    assigned = model.transform(logged).withColumn("segment", F.col("segment").cast("int"))
    diff = F.zip_with(vector_to_array("features"), F.col("_centre"), lambda a, b: (a - b) * (a - b))
    return model, assigned.join(F.broadcast(centre_df), "segment").select(
        "customer_id",
        "segment",
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
        *[F.col(f"_{c}").alias(c) for c in SEGMENT_FEATURES],
    )


# Demand forecast

FORECAST_FEATURES = ("units_lag1", "units_lag2", "units_lag3", "movement_lag1", "month_of_year")


def _month_index(ts: str | Column) -> Column:
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def _index_to_month(idx: Column) -> Column:
    return F.date_format(
        F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM"
    )


def monthly_demand_history(orders: DataFrame, items: DataFrame, movements: DataFrame) -> DataFrame:
    """Units sold (live orders) and net stock movement per store, product and month index."""
    sold = (
        items.join(
            live_orders(orders)
            .filter(F.col("order_datetime").isNotNull() & F.col("store_id").isNotNull())
            .select("order_id", "store_id", _month_index("order_datetime").alias("m")),
            "order_id",
        )
        .groupBy("store_id", "product_id", "m")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    moved = (
        movements.filter(F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id", _month_index("movement_datetime").alias("m"))
        .agg(F.sum("quantity_delta").cast("double").alias("movement"))
    )
    return sold.join(moved, ["store_id", "product_id", "m"], "full").fillna(0.0, ["units", "movement"])


def _lagged(history: DataFrame) -> DataFrame:
    """Features for each (store, product, target month) from the three months before it.

    Each monthly row is sent forward to the three months it is a lag of
    and summed there, so no window has to see a product's whole history.
    """
    ahead = history.withColumn("_k", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
    spread = ahead.select(
        "store_id",
        "product_id",
        (F.col("m") + F.col("_k")).alias("m"),
        F.when(F.col("_k") == 1, F.col("units")).otherwise(0.0).alias("units_lag1"),
        F.when(F.col("_k") == 2, F.col("units")).otherwise(0.0).alias("units_lag2"),
        F.when(F.col("_k") == 3, F.col("units")).otherwise(0.0).alias("units_lag3"),
        F.when(F.col("_k") == 1, F.col("movement")).otherwise(0.0).alias("movement_lag1"),
    )
    return spread.groupBy("store_id", "product_id", "m").agg(
        *[F.sum(c).alias(c) for c in FORECAST_FEATURES if c != "month_of_year"]
    ).withColumn("month_of_year", (F.col("m") % 12 + 1).cast("double"))


def monthly_demand_forecast(
    orders: DataFrame,
    items: DataFrame,
    movements: DataFrame,
    month: str | None = None,
    seed: int = 7,
    history: DataFrame | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Forecast a month's units per store and product from lagged sales and stock movement.

    ``month`` (``yyyy-MM``) defaults to the month after the last month with
    data. A gradient-boosted regression is trained on every (store,
    product, month) before it with activity in the three months before
    that month, and predicts ``month`` for every store and product active
    in the three months before it. Passing a month that has data holds it
    out, which is how the forecast is checked. ``history`` is the tables'
    ``monthly_demand_history``, for callers that have stored it.
    """
    if history is None:
        history = _training_set(monthly_demand_history(orders, items, movements))
    if month is None:
        last = history.select(F.max("m")).first()[0]
        if last is None:
            raise ValueError("no sales or stock movements to learn a forecast from")
        target = last + 1
    else:
        year, number = (int(x) for x in month.split("-"))
        target = year * 12 + number - 1
    actual = history.select("store_id", "product_id", "m", "units")
    examples = (
        _lagged(history).filter(F.col("m") < F.lit(target))
        .join(actual, ["store_id", "product_id", "m"], "left")
        .fillna(0.0, ["units"])
    )
    # A product's monthly units are small whole numbers, so many examples are equal: each is learned once, by its weight.
    train = _training_set(examples.groupBy(*FORECAST_FEATURES, "units").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="units", weightCol="weight", maxIter=30, maxDepth=4, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    upcoming = _lagged(history.filter(F.col("m").between(target - 3, target - 1))).filter(F.col("m") == F.lit(target))
    forecast = model.transform(upcoming).select(
        "store_id",
        "product_id",
        _index_to_month(F.col("m")).alias("forecast_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"),
        F.col("units_lag1").alias("last_month_units"),
    )
    return model, forecast


def store_stockout_risk(orders: DataFrame, items: DataFrame, movements: DataFrame, months: Sequence[str] = ("2025-07", "2025-08")) -> DataFrame:
    """Stock on hand at the end of each of ``months`` against the units forecast for the month after it.

    Both come from rows up to the end of the month, so a past month shows
    what was known then and the next month's sales can judge it. Covers every
    store and product with a stock movement up to then. One without sales or
    movements in the last three months has a forecast of 0, and so have all
    while there is less than two months of history to learn from.
    """
    history = _training_set(monthly_demand_history(orders, items, movements))
    risks = []
    for month in months:
        year, number = (int(x) for x in month.split("-"))
        following = f"{year + number // 12}-{number % 12 + 1:02d}"
        end = local_time(f"{following}-01")
        past = history.where(F.col("m") < year * 12 + number)
        stock = movements.where((F.col("movement_datetime") < end) & F.col("product_id").isNotNull()).groupBy("store_id", "product_id").agg(F.sum("quantity_delta").cast("long").alias("stock_on_hand"))
        if past.select("m").distinct().limit(2).count() == 2:
            _, forecast = monthly_demand_forecast(orders, items, movements, month=following, history=past)
            stock = stock.join(forecast.select("store_id", "product_id", "forecast_units"), ["store_id", "product_id"], "left").fillna(0.0, ["forecast_units"])
        else:
            stock = stock.withColumn("forecast_units", F.lit(0.0))
        risks.append(stock.withColumn("month", F.lit(month)))
    missing = F.col("forecast_units") - F.col("stock_on_hand")
    return reduce(DataFrame.unionByName, risks).select(
        "store_id", "product_id", "month", "stock_on_hand", "forecast_units", (missing > 0).alias("at_risk"), F.greatest(missing, F.lit(0.0)).alias("shortfall")
    )
