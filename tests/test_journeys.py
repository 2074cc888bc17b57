"""Worked examples of the cube, profit, attribution and search reports. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from shelfwise.operators import engagement, fulfilment, journeys, sales, sketches
from shelfwise.plans import ingest
from shelfwise.sources.runs import write_run
from shelfwise.sources import TABLE_NAMES
from tests.test_hand_cases import D, T, event, line, make, order, product


def test_cube_counts_an_order_once_where_categories_are_totalled(spark):
    products = make(spark, "products", [product(1, category="a"), product(2, category="b"), product(3, category=None)])
    stores = make(spark, "stores", [(1, "s", "Lyon", None), (2, "t", None, None)])
    orders = make(spark, "shop_orders", [order(1), order(2, status=None), order(3, store=2, ts=None, status="created"), order(4, store=9)])
    items = make(spark, "order_items", [line(1, 1, 1), line(2, 1, 2, amount="2.10"), line(3, 1, 2, amount="0.20"), line(4, 2, 1), line(5, 3, 3), line(6, 3, 99, amount="5.00"), line(7, 77, 1)])
    rows = {tuple(r[:6]): tuple(r[6:]) for r in sales.sales_cube(items, orders, stores, products).collect()}
    assert rows[None, None, None, 1, 1, 1] == (3, 2, 1, 10.3, 9.3, 3.3)
    assert rows["Lyon", None, None, 0, 1, 1] == (2, 1, 1, 4.3, 3.3, 3.3)
    assert rows[None, "b", None, 1, 0, 1] == (1, 1, 1, 2.3, 2.3, 2.3)
    # no city, no category and no month are groups of their own, beside the totals
    assert rows[None, None, None, 0, 0, 0] == (1, 1, 0, 6.0, 6.0, 0.0)


def test_profit_counts_each_amount_once(spark):
    products = make(spark, "products", [product(1, cost="2.00"), product(2, cost=None)])
    orders = make(spark, "shop_orders", [order(1), order(2), order(3, status="created"), order(4, store=None, ts=None)])
    items = make(spark, "order_items", [line(1, 1, 1, qty=3, amount="30.00"), line(2, 1, 2, qty=4, amount="10.00"), line(3, 1, 7, amount="5.00"), line(4, 3, 1, amount="99.00")])
    returns = make(spark, "order_returns", [(1, 1, D("4.00")), (1, 1, D("4.00")), (2, 1, None), (4, 1, D("9.00"))])
    parcel = (1, "c", D("1.50"), None, None)
    shipments = make(spark, "shipments", [parcel, parcel, (2, "c", None, None, None)])
    rows = {(r[0], r[1]): tuple(r[2:]) for r in fulfilment.store_profit_and_loss(items, orders, products, shipments, returns).collect()}
    assert rows == {(1, "2025-01"): (2, 45.0, 8.0, 6.0, 5, 3.0, 28.0), (None, None): (1, 0.0, 0.0, 0.0, 0, 0.0, 0.0)}


def test_attribution_keeps_to_the_interval(spark):
    orders = make(spark, "shop_orders", [order(i, customer=i, ts="2025-01-08 10:00:00") for i in range(1, 7)] + [order(9, customer=1, ts="2025-01-09 10:00:00")])
    items = make(spark, "order_items", [line(i, i, 1, amount="2.50") for i in (1, 1, 2, 3, 4, 5)])
    events = make(spark, "web_events", [
        event(1, 1, "a", "view", "2025-01-01 10:00:00", "spring"),  # exactly seven days before
        event(2, 2, "b", "view", "2025-01-01 09:59:59", "spring"),  # a second too early
        event(3, 3, "c", "view", "2025-01-08 10:00:00", "spring"),  # at the time of the order
        event(4, 4, "d", "view", "2025-01-08 09:59:59"), event(5, None, "d", "view", None, "late,spring"),  # the session has a campaign from another event
        event(6, 5, None, "view", "2025-01-04 00:00:00"),
        event(7, 6, "f", "view", "2025-01-01 09:00:00", "both"), event(8, 6, "f", "view", "2025-01-08 11:00:00", "both"),  # around the interval, not in it
    ])
    rows = {r[0]: tuple(r[1:]) for r in journeys.campaign_revenue_attribution(items, orders, events).collect()}
    assert rows == {"spring": (1, 1, 5.0), "late": (1, 1, 2.5), "unknown": (1, 1, 2.5)}


def test_search_terms_and_what_follows(spark):
    at = "2025-01-01 10:00:0{}".format
    q = '{{"query": "{}"}}'.format
    events = make(spark, "web_events", [
        event(1, 1, "a", " Search", at(1), payload=q(" Café ")), event(1, 1, "a", " Search", at(1), payload=q(" Café ")),
        event(2, 1, "a", "add_to_cart", at(1)), event(3, 1, "a", "purchase", at(0)),
        event(4, 1, "a", "search", at(5), payload=q("café")), event(5, 1, "b", "search", at(5), payload=q("CAFÉ")),
        event(6, 1, "b", "search", at(6), payload=q("cafe")), event(7, 1, "b", "purchase", at(7)),
        event(8, 1, "c", "search", at(1), payload='{"query": 5}'), event(9, 1, "c", "search", at(1), payload=q("x") + " more"), event(10, 1, "c", "search", at(1), payload=q("x")[:-1]),
        event(11, 1, "c", "search", at(1), payload=q("  ")), event(12, 1, None, "search", at(1), payload=q("x")), event(13, 1, "c", "search", None, payload=q("x")),
        event(14, 1, "c", "search", at(1), payload=q("x") + "," + q("x")),
    ])
    rows = {r[0]: tuple(r[1:]) for r in journeys.search_term_conversion(events).collect()}
    assert rows == {"café": (3, 2, 1, 1, 50.0, 50.0), "cafe": (1, 1, 0, 1, 0.0, 100.0)}


@pytest.mark.parametrize("text,want", [('{"product_id": 5, "quantity": "2"}', (5, 2)), ('{"product_id": 5} x', (None, None)), ('{"product_id": 5}{"quantity": 1}', (None, None)), ('{"product_id": 5', (None, None)), ("", (None, None)), ("null", (None, None)), ('{"product_id": 5},', (None, None)), (' {"product_id": 5} ', (5, None))])
def test_payload_must_be_one_whole_document(spark, text, want):
    assert tuple(spark.createDataFrame([(text,)], "event_json string").select(*engagement.payload_fields()).first()) == want


def test_profile_counts_empty_text_as_a_value(spark):
    table = spark.createDataFrame([("", 1), (" ", 1), (None, 1), ("a", None), ("A", 2)], "`a.b` string, n int")
    rows = [tuple(r) for r in sketches.column_profile(table, "t").collect()]
    assert [r[:6] for r in rows] == [("t", "a.b", 1, "string", 5, 1), ("t", "n", 2, "int", 5, 1)]
    assert [round(r[6]) for r in rows] == [4, 2]
    nothing = sketches.column_profile(table.limit(0), "t").collect()
    assert [tuple(r[4:]) for r in nothing] == [(0, 0, 0.0)] * 2


def test_published_tables_are_replaced(spark, small_location, tmp_path):
    first = ingest.retail_catalog_profile(spark, small_location, output=str(tmp_path / "raw"), database="raw_test").collect()
    assert {r["table_name"] for r in first} == set(TABLE_NAMES)
    for r in first:
        column = spark.read.parquet(f"{small_location}/{r['table_name']}.parquet").select(r["column_name"])
        exact = column.distinct().dropna().count()
        assert abs(r["distinct_est"] - exact) <= 0.05 * exact
        assert (r["row_count"], r["null_count"]) == (column.count(), column.where(f"{r['column_name']} IS NULL").count())
    again = ingest.retail_catalog_profile(spark, small_location, output=str(tmp_path / "raw"), database="raw_test").collect()
    assert again == first
    for _ in range(2):
        counts = {r["table_name"]: r["rows_written"] for r in ingest.ingest_retail_tables(spark, small_location, output=str(tmp_path / "clean"), database="clean_test").collect()}
    assert {n: spark.table(f"clean_test.{n}").count() for n in TABLE_NAMES} == counts


def test_tables_with_their_own_files_are_not_replaced(spark, tmp_path):
    from shelfwise.sources.catalogue import publish_folder

    spark.sql(f"CREATE DATABASE own_test LOCATION '{tmp_path / 'own'}'")
    spark.range(3).write.mode("overwrite").saveAsTable("own_test.kept")
    folder = write_run(spark.range(1), str(tmp_path / "kept"))
    with pytest.raises(ValueError, match="not published"):
        publish_folder(spark, folder, spark.range(1), "own_test", "kept")
    assert spark.table("own_test.kept").count() == 3
