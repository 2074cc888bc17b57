"""Physical plans: no Python in the reports, no cartesian products, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from shelfwise.operators import engagement, returns, sales
from shelfwise.plans import reports
from shelfwise.sources import read_table


def _over(operator, *names):
    """A job that applies an operator to tables, without writing its result as the report job does."""
    def job(spark, location):
        return operator(*(read_table(spark, location, n) for n in names))

    job.__name__ = operator.__name__
    return job


monthly_category_units = _over(sales.monthly_category_units, "order_items", "shop_orders", "products")
high_demand_high_return = _over(returns.high_demand_high_return, "order_items", "shop_orders", "products", "stores", "order_returns")
lapsed_customers = _over(engagement.lapsed_customers, "web_events")

REPORTS = [
    reports.category_sales, reports.top_products_per_category, monthly_category_units,
    reports.costliest_orders, reports.carrier_lead_time_split, reports.order_fulfilment_status,
    reports.monthly_growth, reports.category_return_impact, high_demand_high_return,
    reports.repeat_purchase_cohorts, reports.customer_order_summary, reports.inventory_demand_alignment,
    reports.stock_on_hand, reports.campaign_funnel, reports.ordered_session_funnel,
    reports.session_summary, reports.inactivity_sessions, reports.cart_adds_by_brand,
    reports.customer_activity_features_as_written, lapsed_customers,
    reports.events_to_first_purchase, reports.hero_bundle_scores, reports.product_pair_affinity,
    reports.rolling_7day_revenue, reports.cohort_retention_matrix,
    reports.sales_cube, reports.store_profit_and_loss, reports.campaign_revenue_attribution, reports.search_term_conversion,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_and_no_cartesian(spark, location, job):
    plan = _plan(job(spark, location))
    assert len(plan.strip().splitlines()) > 1, "the plan of a stored result says nothing"
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_year_filter_reaches_parquet(spark, location):
    items, orders, products = (read_table(spark, location, n) for n in ("order_items", "shop_orders", "products"))
    plan = _plan(sales.monthly_category_units(items, orders, products))
    assert "PushedFilters: [IsNotNull(order_datetime), GreaterThanOrEqual(order_datetime" in plan


def test_clickstream_scan_reads_only_needed_columns(spark, location):
    plan = _plan(reports.session_stage_flags(spark, location))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("event_json" not in line for line in scan)


GRAIN_JOBS = [
    reports.inactivity_sessions, reports.stock_on_hand, reports.store_demand_share,
    reports.events_to_first_purchase, reports.repeat_purchase_cohorts, reports.session_summary,
    reports.ordered_session_funnel, reports.customer_order_summary, reports.cohort_retention_matrix,
    reports.rolling_7day_revenue, reports.category_product_revenue_ranks,
    reports.top_products_per_category, high_demand_high_return, reports.store_monthly_revenue,
    reports.hero_bundle_scores,
]


@pytest.mark.parametrize("job", GRAIN_JOBS, ids=[j.__name__ for j in GRAIN_JOBS])
def test_no_unpartitioned_window_over_rows(spark, location, job):
    """Every window over customers, sessions, events, orders or products has a partition key.

    An unpartitioned window prints an empty partition list, ``], [], [``.
    The only unpartitioned windows allowed run over a top-n list or over one
    row per slice of a range-partitioned sort (ordered by ``_part``).
    """
    plan = _plan(job(spark, location))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    unpartitioned = [
        w for w in windows if "], [], [" in w and "row_number()" not in w and "[_part#" not in w
    ]
    assert not unpartitioned, unpartitioned
