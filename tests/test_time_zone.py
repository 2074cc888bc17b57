"""Reports over zone-less timestamps do not move with the session time zone."""

from __future__ import annotations

import pytest

from shelfwise.plans import reports
from tests.conftest import assert_same_rows, rows_of_spark

JOBS = [
    reports.monthly_category_units,
    reports.monthly_growth,
    reports.lapsed_customers,
    reports.customer_activity_features_as_written,
    reports.daily_event_counts,
    reports.inactivity_sessions,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_time_zone(spark, small_location, job):
    before = rows_of_spark(job(spark, small_location))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows_of_spark(job(spark, small_location))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(after, before)
