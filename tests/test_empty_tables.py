"""Every job runs on empty tables and returns no rows (or its fixed rows), rather than failing."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs
from shelfwise.sources.csv_tables import write_csv
from shelfwise.sources.schema import RETAIL_SCHEMAS

MODEL_JOBS = {"purchase_propensity_model", "return_risk_model", "customer_kmeans_segments", "monthly_demand_forecast"}
FIXED_ROWS = {"shipment_anomalies": 6, "ingest_retail_tables": 9, "retail_catalog_profile": 42, "load_csv_exports": 42, "publish_report_set": 10, "active_product_share": 1, "avg_line_value": 1}


@pytest.fixture(scope="module")
def empty_location(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in RETAIL_SCHEMAS.items():
        table = spark.createDataFrame([], schema)
        table.write.parquet(str(folder / f"{name}.parquet"))
        write_csv(table, str(folder / f"{name}.csv"))
    return str(folder)


RUNNABLE = sorted(name for name in jobs() if name not in MODEL_JOBS)


@pytest.mark.parametrize("name", RUNNABLE)
def test_job_on_empty_tables(spark, empty_location, name):
    rows = jobs()[name](spark, empty_location).collect()
    assert len(rows) == FIXED_ROWS.get(name, 0)
    if name in ("active_product_share", "avg_line_value"):
        assert rows[0][0] is None
    if name == "shipment_anomalies":
        assert {r.shipment_rows for r in rows} == {0}
