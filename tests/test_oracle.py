"""Every report job against its SQL statement in DuckDB, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from shelfwise.operators import (
    affinity,
    baskets,
    catalog,
    clickstream,
    cohorts,
    engagement,
    fulfilment,
    history,
    inventory,
    journeys,
    returns,
    sales,
    trends,
)
from shelfwise.plans import ingest, report_set, reports, streams
from shelfwise.streaming import clickstream as streaming
from shelfwise.streaming import store_revenue
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

CASES = [
    (reports.active_product_share, catalog.ACTIVE_PRODUCT_SHARE_SQL),
    (reports.store_age_counts, catalog.STORE_AGE_COUNTS_SQL),
    (reports.top_cities_by_customers, catalog.TOP_CITIES_BY_CUSTOMERS_SQL),
    (reports.top_cities_by_customers_as_written, catalog.TOP_CITIES_BY_CUSTOMERS_AS_WRITTEN_SQL),
    (reports.avg_line_value, catalog.AVG_LINE_VALUE_SQL),
    (reports.category_sales, sales.CATEGORY_SALES_SQL),
    (reports.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.monthly_category_units, sales.MONTHLY_CATEGORY_UNITS_SQL),
    (reports.category_product_revenue_ranks, sales.CATEGORY_PRODUCT_REVENUE_RANKS_SQL),
    (reports.year_over_year_category_units, sales.YEAR_OVER_YEAR_CATEGORY_UNITS_SQL),
    (reports.carrier_summary, fulfilment.CARRIER_SUMMARY_SQL),
    (reports.carrier_lead_time_split, fulfilment.CARRIER_LEAD_TIME_SPLIT_SQL),
    (reports.carrier_monthly_lead_time, fulfilment.CARRIER_MONTHLY_LEAD_TIME_SQL),
    (reports.costliest_orders, fulfilment.COSTLIEST_ORDERS_SQL),
    (reports.shipment_anomalies, fulfilment.SHIPMENT_ANOMALIES_SQL),
    (reports.order_fulfilment_status, fulfilment.ORDER_FULFILMENT_STATUS_SQL),
    (reports.monthly_growth, trends.MONTHLY_GROWTH_SQL),
    (reports.monthly_aov, trends.MONTHLY_AOV_SQL),
    (reports.net_revenue_by_month, trends.NET_REVENUE_BY_MONTH_SQL),
    (reports.rolling_7day_revenue, trends.ROLLING_7DAY_REVENUE_SQL),
    (reports.store_monthly_revenue, trends.STORE_MONTHLY_REVENUE_SQL),
    (reports.category_return_impact, returns.CATEGORY_RETURN_IMPACT_SQL),
    (reports.store_demand_share, returns.STORE_DEMAND_SHARE_SQL),
    (reports.store_return_share, returns.STORE_RETURN_SHARE_SQL),
    (reports.high_demand_high_return, returns.HIGH_DEMAND_HIGH_RETURN_SQL),
    (reports.monthly_category_return_rate, returns.MONTHLY_CATEGORY_RETURN_RATE_SQL),
    (reports.repeat_purchase_cohorts, cohorts.REPEAT_PURCHASE_COHORTS_SQL),
    (reports.repeat_purchase_cohorts_include_single, cohorts.REPEAT_PURCHASE_COHORTS_INCLUDE_SINGLE_SQL),
    (reports.cohort_distribution, cohorts.COHORT_DISTRIBUTION_SQL),
    (reports.cohort_avg_gap, cohorts.COHORT_AVG_GAP_SQL),
    (reports.cohort_retention_matrix, cohorts.COHORT_RETENTION_MATRIX_SQL),
    (reports.new_vs_returning_customers, cohorts.NEW_VS_RETURNING_CUSTOMERS_SQL),
    (reports.customer_order_summary, cohorts.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.rfm_segments, cohorts.RFM_SEGMENTS_SQL),
    (reports.monthly_inventory, inventory.MONTHLY_INVENTORY_SQL),
    (reports.monthly_store_sales, inventory.MONTHLY_STORE_SALES_SQL),
    (reports.inventory_sales_reconciliation, inventory.INVENTORY_SALES_RECONCILIATION_SQL),
    (reports.inventory_demand_alignment, inventory.INVENTORY_DEMAND_ALIGNMENT_SQL),
    (reports.stock_on_hand, inventory.STOCK_ON_HAND_SQL),
    (reports.session_stage_flags, clickstream.SESSION_STAGE_FLAGS_SQL),
    (reports.campaign_funnel, clickstream.CAMPAIGN_FUNNEL_SQL),
    (reports.ordered_session_funnel, clickstream.ORDERED_SESSION_FUNNEL_SQL),
    (reports.session_summary, clickstream.SESSION_SUMMARY_SQL),
    (reports.daily_event_counts, clickstream.DAILY_EVENT_COUNTS_SQL),
    (reports.stitched_web_events, clickstream.STITCHED_WEB_EVENTS_SQL),
    (reports.late_arrival_profile, clickstream.LATE_ARRIVAL_PROFILE_SQL),
    (reports.inactivity_sessions, clickstream.INACTIVITY_SESSIONS_SQL),
    (reports.cart_adds_by_brand, engagement.CART_ADDS_BY_BRAND_SQL),
    (reports.customer_activity_features, engagement.CUSTOMER_ACTIVITY_FEATURES_SQL),
    (reports.customer_activity_features_as_written, engagement.CUSTOMER_ACTIVITY_FEATURES_AS_WRITTEN_SQL),
    (reports.lapsed_customers, engagement.LAPSED_CUSTOMERS_SQL),
    (reports.events_to_first_purchase, engagement.EVENTS_TO_FIRST_PURCHASE_SQL),
    (reports.purchase_effort_quartiles, engagement.PURCHASE_EFFORT_QUARTILES_SQL),
    (reports.hero_products, baskets.HERO_PRODUCTS_SQL),
    (reports.basket_values, baskets.BASKET_VALUES_SQL),
    (reports.hero_order_companions, baskets.HERO_ORDER_COMPANIONS_SQL),
    (reports.hero_combo_stats, baskets.HERO_COMBO_STATS_SQL),
    (reports.hero_baselines, baskets.HERO_BASELINES_SQL),
    (reports.hero_bundle_scores, baskets.HERO_BUNDLE_SCORES_SQL),
    (reports.basket_size_distribution, baskets.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.product_pair_affinity, affinity.PRODUCT_PAIR_AFFINITY_SQL),
    (reports.sales_cube, sales.SALES_CUBE_SQL),
    (reports.store_profit_and_loss, fulfilment.STORE_PROFIT_AND_LOSS_SQL),
    (reports.carrier_delivery_sla, fulfilment.CARRIER_DELIVERY_SLA_SQL),
    (reports.campaign_revenue_attribution, journeys.CAMPAIGN_REVENUE_ATTRIBUTION_SQL),
    (reports.search_term_conversion, journeys.SEARCH_TERM_CONVERSION_SQL),
    (reports.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
    (reports.next_purchase_affinity, affinity.NEXT_PURCHASE_AFFINITY_SQL),
    (reports.order_time_features, history.ORDER_TIME_FEATURES_SQL),
    (report_set.publish_report_set, report_set.PUBLISH_REPORT_SET_SQL),
    (streams.streaming_store_revenue, store_revenue.STREAMING_STORE_REVENUE_SQL),
    (ingest.ingest_retail_tables, ingest.INGEST_RETAIL_TABLES_SQL),
    (streams.web_events_stream_ingest, streaming.WEB_EVENTS_STREAM_INGEST_SQL),
    (streams.streaming_campaign_funnel, streaming.STREAMING_CAMPAIGN_FUNNEL_SQL),
    (streams.streaming_hourly_event_counts, streaming.STREAMING_HOURLY_EVENT_COUNTS_SQL),
    (streams.streaming_customer_last_seen, streaming.STREAMING_CUSTOMER_LAST_SEEN_SQL),
]

ORDERED = {"monthly_growth", "monthly_aov", "carrier_lead_time_split", "lapsed_customers", "inventory_demand_alignment"}


def _ids():
    return [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=_ids())
def test_matches_sql_statement(spark, location, duck, job, sql):
    got = rows_of_spark(job(spark, location))
    want = rows_of_duck(duck, sql)
    assert_same_rows(got, want, ordered=job.__name__ in ORDERED)


ODD_CASES = CASES


@pytest.fixture(scope="module")
def odd_location():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_odd_tables_match_sql_statement(spark, odd_location, job, sql):
    """Nulls, repeated rows and repeated keys: the same reports on the odd copy of the tables."""
    con = duck_over(odd_location)
    got = rows_of_spark(job(spark, odd_location))
    want = rows_of_duck(con, sql)
    assert_same_rows(got, want, ordered=job.__name__ in ORDERED)
