"""The published reports are read by name from other sessions, stay current, and are replaced by the next run."""

from __future__ import annotations

from shelfwise.plans import report_set, reports
from shelfwise.sources import load_tables
from tests.conftest import assert_same_rows, rows_of_spark

DATABASE = "report_set_test"


def test_views_equal_their_reports_and_follow_the_tables(spark, small_location, tmp_path):
    location = str(tmp_path)
    for name, table in load_tables(spark, small_location, report_set.RAW).items():
        table.write.parquet(f"{location}/{name}.parquet")
    report_set.publish_views(spark, DATABASE, location)
    other = spark.newSession()
    for name in report_set.VIEWS:
        view, report = other.table(f"{DATABASE}.{name}"), getattr(reports, name)(spark, location)
        assert view.dtypes == report.dtypes
        assert_same_rows(rows_of_spark(view), rows_of_spark(report))
    movements = f"{location}/inventory_movements.parquet"
    # a made-up movement of a store that the tables don't have
    spark.read.parquet(movements).limit(1).selectExpr("-1L AS store_id", "product_id", "movement_datetime", "7L AS quantity_delta").write.mode("append").parquet(movements)
    for name in ("monthly_inventory", "inventory_sales_reconciliation", "inventory_demand_alignment"):
        assert [r["net_movement"] for r in other.table(f"{DATABASE}.{name}").where("store_id = -1").collect()] == [7]


def test_running_again_replaces_everything(spark, small_location, tmp_path):
    first = report_set.publish_report_set(spark, small_location, str(tmp_path), DATABASE).collect()
    assert report_set.publish_report_set(spark, small_location, str(tmp_path), DATABASE).collect() == first
    assert len(first) == 10
    for job in report_set.EXPORTS:
        read = spark.newSession().table(f"{DATABASE}.{job.__name__}")
        assert_same_rows(rows_of_spark(read), rows_of_spark(job(spark, small_location, str(tmp_path / "plain" / job.__name__))))
