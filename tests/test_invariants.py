"""Invariants across reports, determinism under repartitioning, and source/sink round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.__main__ import main
from shelfwise.operators import baskets, cohorts, engagement, inventory
from shelfwise.plans import jobs
from shelfwise.sources import load_tables, publish_view, read_table, write_report
from shelfwise.sources.runs import latest_run
from shelfwise.sources.schema import RETAIL_SCHEMAS
from tests.conftest import assert_same_rows, rows_of_spark


def test_cohort_sizes_sum_to_cohort_rows(spark, location):
    c = cohorts.repeat_purchase_cohorts(read_table(spark, location, "shop_orders"))
    dist = cohorts.cohort_distribution(c)
    assert dist.agg(F.sum("customers")).first()[0] == c.count()


def test_reconciliation_preserves_both_totals(spark, location):
    t = load_tables(spark, location, ["inventory_movements", "order_items", "shop_orders"])
    inv = inventory.monthly_inventory(t["inventory_movements"])
    sold = inventory.monthly_store_sales(t["order_items"], t["shop_orders"])
    rec = inventory.inventory_sales_reconciliation(inv, sold)
    totals = rec.agg(F.sum("net_movement"), F.sum("units_sold")).first()
    assert totals[0] == inv.agg(F.sum("net_movement")).first()[0]
    assert totals[1] == sold.agg(F.sum("units_sold")).first()[0]


def test_quartile_sizes_differ_by_at_most_one(spark, location):
    efforts = engagement.events_to_first_purchase(read_table(spark, location, "web_events"))
    sizes = [r[1] for r in engagement.purchase_effort_quartiles(efforts).groupBy("bucket").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_combo_orders_sum_to_hero_orders(spark, location):
    items, products = read_table(spark, location, "order_items"), read_table(spark, location, "products")
    scores = baskets.hero_bundle_scores(items, products)
    per_hero = scores.groupBy("hero_id").agg(F.sum("orders").alias("s"), F.max("hero_orders").alias("h"))
    assert per_hero.filter(F.col("s") != F.col("h")).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, location):
    names = ["order_items", "products", "shop_orders", "web_events"]
    t = load_tables(spark, location, names)
    shuffled = {n: df.repartition(13, F.rand(7)) for n, df in t.items()}
    for build in (
        lambda d: baskets.hero_bundle_scores(d["order_items"], d["products"]),
        lambda d: cohorts.rfm_segments(d["shop_orders"], d["order_items"]),
        lambda d: engagement.purchase_effort_quartiles(engagement.events_to_first_purchase(d["web_events"])),
    ):
        assert_same_rows(rows_of_spark(build(shuffled)), rows_of_spark(build(t)))


def test_tables_round_trip_through_csv(spark, small_location, tmp_path):
    for name in ("shop_orders", "order_items", "web_events"):
        df = read_table(spark, small_location, name)
        folder = write_report(df, str(tmp_path / "reports" / name), null_text="\\N")
        back = spark.read.schema(RETAIL_SCHEMAS[name]).option("header", True).option("nullValue", "\\N").csv(folder)
        assert_same_rows(rows_of_spark(back), rows_of_spark(df))
        # a table location holding <name>.csv reads back with the declared schema
        df.write.option("header", True).option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(str(tmp_path / "tables" / f"{name}.csv"))
    tables = load_tables(spark, str(tmp_path / "tables"), ["shop_orders", "order_items", "web_events"], fmt="csv", null_text="\\N")
    for name, df in tables.items():
        assert df.schema == RETAIL_SCHEMAS[name]
        assert_same_rows(rows_of_spark(df), rows_of_spark(read_table(spark, small_location, name)))


def test_views_and_reports_round_trip(spark, small_location, tmp_path):
    orders = read_table(spark, small_location, "shop_orders")
    c = publish_view(cohorts.repeat_purchase_cohorts(orders), "cohorts_under_test")
    assert_same_rows(rows_of_spark(spark.sql("SELECT * FROM cohorts_under_test")), rows_of_spark(c))
    report = cohorts.cohort_distribution(c)
    folder = write_report(report, str(tmp_path / "dist"), ["cohort"])
    back = spark.read.option("header", True).csv(folder)
    assert_same_rows(rows_of_spark(latest_run(spark, str(tmp_path / "dist"), "csv", header="true")), rows_of_spark(back))
    assert back.columns == report.columns
    assert [tuple(r) for r in back.collect()] == [tuple(str(v) for v in r) for r in report.collect()]


def test_command_line_runs_a_job(small_location, tmp_path, capsys):
    assert "hero_bundle_scores" in jobs()
    out = str(tmp_path / "growth")
    assert main(["run", "monthly_growth", small_location, "--out", out, "--format", "csv"]) == 0
    assert main(["list"]) == 0
    assert "monthly_growth" in capsys.readouterr().out


def test_fused_combo_stats_equal_the_composed_ones(spark, location):
    items, products = read_table(spark, location, "order_items"), read_table(spark, location, "products")
    heroes = baskets.hero_products(items, products)
    composed = baskets.hero_combo_stats(baskets.hero_order_companions(items, heroes), baskets.basket_amounts(items))
    assert_same_rows(rows_of_spark(baskets.hero_combo_stats_of_items(items, heroes)), rows_of_spark(composed))
