"""Ingest and the keyed order table: reruns, splits and replays."""

from __future__ import annotations

import itertools
import random
import types

import pytest
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.plans import ingest
from shelfwise.plans.upsert import apply_order_batch, read_order_table
from shelfwise.sources import read_table, register_views, write_report
from shelfwise.sources import changes
from shelfwise.sources.runs import latest_run, run_folder, write_run
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

ORDER_TABLE_SQL = """
WITH s AS (SELECT order_id, count(*) AS n,
                  CASE WHEN count(delivered_at) = count(*) THEN max(delivered_at) END AS last_delivered
           FROM shipments GROUP BY 1)
SELECT o.order_id, o.customer_id, o.store_id, o.order_datetime, lower(trim(o.status)) AS status,
       CAST(coalesce(s.n, 0) AS BIGINT) AS shipments, s.last_delivered AS last_delivered_at
FROM shop_orders o LEFT JOIN s ON o.order_id = s.order_id
"""


def test_ingest_rerun_replaces_and_normalises(spark, small_location, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(rows_of_spark(ingest.ingest_retail_tables(spark, small_location, out)))
    second = sorted(rows_of_spark(ingest.ingest_retail_tables(spark, small_location, out)))
    assert first == second
    products = latest_run(spark, out + "/clean/products")
    assert dict(products.dtypes)["active"] == "boolean"
    orders = latest_run(spark, out + "/clean/shop_orders")
    assert orders.filter(F.col("status") != F.lower(F.trim("status"))).count() == 0
    q = latest_run(spark, out + "/quarantine/shop_orders")
    assert q.filter(F.col("reason").isNull()).count() == 0
    runs = spark.read.parquet(out + "/clean/stores").select("run").distinct().count()
    assert runs == 2 and "run" not in orders.columns
    events = latest_run(spark, out + "/clean/web_events")
    assert events.count() == events.select("web_event_id").distinct().count()


def test_order_table_is_the_same_for_any_split_and_replay(spark, small_location, duck_small, tmp_path):
    orders = read_table(spark, small_location, "shop_orders")
    shipments = read_table(spark, small_location, "shipments")
    want = rows_of_duck(duck_small, ORDER_TABLE_SQL)
    rng = random.Random(9)
    for trial in range(2):
        o_cut = sorted(rng.sample(range(1, 520), 3))
        s_cut = sorted(rng.sample(range(1, 520), 2))

        def parts(df, cuts):
            ids = F.col("order_id")
            bounds = [None, *cuts, None]
            pieces = []
            for lo, hi in itertools.pairwise(bounds):
                cond = F.lit(True)
                key = F.xxhash64(ids) % 520
                key = F.when(key < 0, key + 520).otherwise(key)
                if lo is not None:
                    cond = cond & (key >= lo)
                if hi is not None:
                    cond = cond & (key < hi)
                pieces.append(df.filter(cond))
            return pieces

        batches = [("o", p) for p in parts(orders, o_cut)] + [("s", p) for p in parts(shipments, s_cut)]
        rng.shuffle(batches)
        table = str(tmp_path / f"orders{trial}")
        for i, (kind, piece) in enumerate(batches, start=1):
            kwargs = {"orders": piece} if kind == "o" else {"shipments": piece}
            apply_order_batch(spark, table, i, **kwargs)
            if i == 2:
                apply_order_batch(spark, table, i, **kwargs)
        assert_same_rows(rows_of_spark(read_order_table(spark, table)), want)


def test_newest_run_may_be_empty_and_must_be_complete(spark, tmp_path):
    target = str(tmp_path / "report")
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    write_run(rows, target)
    assert latest_run(spark, target).count() == 1
    write_run(rows.limit(0), target)
    assert latest_run(spark, target).count() == 0 and latest_run(spark, target).columns == ["id", "name"]
    # a run that stopped before it was entered in the manifest
    rows.write.parquet(run_folder(target))
    assert latest_run(spark, target).count() == 0
    for report in (rows, rows.limit(0)):
        write_report(report, str(tmp_path / "csv"))
        assert latest_run(spark, str(tmp_path / "csv"), "csv", header="true").count() == report.count()


def test_changes_count_once_and_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "UNFOLDED", 2)
    table, schema = str(tmp_path / "totals"), "key string, n bigint"

    def add(version, *rows):
        changes.add_change(spark.createDataFrame(rows, schema), table, version)

    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def totals():
        return sorted(rows_of_spark(merge(changes.read_changes(spark, table, schema))))

    assert totals() == []
    add(0, ("a", 1))
    add(1, ("a", 2), ("b", 5))
    add(1, ("a", 2), ("b", 5))  # repeated after a stop
    # a change that stopped before it was entered in the manifest
    spark.createDataFrame([("a", 100)], schema).write.parquet(run_folder(table))
    assert totals() == [("a", 3), ("b", 5)]
    add(2, ("b", 1))
    changes.compact(spark, table, schema, merge)
    assert changes.read_changes(spark, table, schema).count() == 2
    add(2, ("b", 1))  # repeated after it was folded in
    add(3, ("c", 1))
    assert totals() == [("a", 3), ("b", 6), ("c", 1)]


def test_tables_as_views_and_from_the_catalogue(spark, small_location, tmp_path):
    stores = read_table(spark, small_location, "stores")
    register_views({"stores": stores})
    assert spark.table("stores").count() == stores.count()
    spark.sql(f"CREATE DATABASE retail_under_test LOCATION '{tmp_path}'")
    stores.write.mode("overwrite").saveAsTable("retail_under_test.stores")
    assert read_table(spark, "catalog:retail_under_test", "stores").schema == stores.schema
    spark.sql("DROP DATABASE retail_under_test CASCADE")


def test_scratch_checkpoint_folder_only_for_local_sessions(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: (_ for _ in ()).throw(RuntimeError("spark.checkpoint.dir is not set")))
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        cluster = types.SimpleNamespace(sparkContext=types.SimpleNamespace(master=master))
        with pytest.raises(RuntimeError, match="not set"):
            session.ensure_checkpoint_dir(cluster)


def test_later_batch_decides_an_orders_status(spark, tmp_path):
    table, schema = str(tmp_path / "orders"), "order_id long, customer_id long, store_id long, order_datetime timestamp_ntz, status string"
    for batch, status in enumerate(["shipped", "Cancelled "], start=1):
        apply_order_batch(spark, table, batch, orders=spark.createDataFrame([(1, 5, 7, None, status)], schema))
    assert [tuple(r) for r in read_order_table(spark, table).select("order_id", "status", "shipments").collect()] == [(1, "cancelled", 0)]
