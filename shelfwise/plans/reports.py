"""Runnable report jobs.

Every job takes a Spark session and the location of the raw tables, reads
what it needs with declared schemas, and returns the report as a lazy
DataFrame. Jobs whose output is a published artefact also write it: CSV
reports (with a header row, in report order) and named views. Written
reports go to ``output`` when given, else under the session's output
folder (see ``shelfwise.session.output_dir``), each run in a new run
folder (see ``shelfwise.sources.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    recommendations,
    returns,
    sales,
    sketches,
    trends,
)
from shelfwise.session import cut_lineage, output_dir
from shelfwise.sources import publish_view, read_table, write_report
from shelfwise.sources.runs import write_run


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def _target(spark: SparkSession, output: str | None, name: str) -> str:
    return output or f"{output_dir(spark)}/{name}"


# Catalogue and stores


def active_product_share(spark: SparkSession, location: str) -> DataFrame:
    (products,) = _read(spark, location, "products")
    return catalog.active_product_share(products)


def store_age_counts(spark: SparkSession, location: str) -> DataFrame:
    (stores,) = _read(spark, location, "stores")
    return catalog.store_age_counts(stores)


def top_cities_by_customers(spark: SparkSession, location: str) -> DataFrame:
    customers, stores = _read(spark, location, "customers", "stores")
    return catalog.top_cities_by_customers(customers, stores)


def top_cities_by_customers_as_written(spark: SparkSession, location: str) -> DataFrame:
    customers, stores = _read(spark, location, "customers", "stores")
    return catalog.top_cities_by_customers(customers, stores, as_written=True)


def avg_line_value(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return catalog.avg_line_value(items)


# Sales


def category_sales(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products = _read(spark, location, "order_items", "shop_orders", "products")
    return sales.category_sales(items, orders, products)


def top_products_per_category(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products = _read(spark, location, "order_items", "shop_orders", "products")
    return sales.top_products_per_category(items, orders, products)


def monthly_category_units(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Units per category and month of 2025, also written as a CSV report."""
    items, orders, products = _read(spark, location, "order_items", "shop_orders", "products")
    report = sales.monthly_category_units(items, orders, products)
    report = cut_lineage(report)
    write_report(report, _target(spark, output, "monthly_category_units"), ["category", "month_number"])
    return report


def category_product_revenue_ranks(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products = _read(spark, location, "order_items", "shop_orders", "products")
    return sales.category_product_revenue_ranks(items, orders, products)


def year_over_year_category_units(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products = _read(spark, location, "order_items", "shop_orders", "products")
    return sales.year_over_year_category_units(items, orders, products)


# Fulfilment


def carrier_summary(spark: SparkSession, location: str) -> DataFrame:
    shipments, orders = _read(spark, location, "shipments", "shop_orders")
    return fulfilment.carrier_summary(shipments, orders)


def carrier_lead_time_split(spark: SparkSession, location: str) -> DataFrame:
    shipments, orders = _read(spark, location, "shipments", "shop_orders")
    return fulfilment.carrier_lead_time_split(shipments, orders)


def carrier_monthly_lead_time(spark: SparkSession, location: str) -> DataFrame:
    shipments, orders = _read(spark, location, "shipments", "shop_orders")
    return fulfilment.carrier_monthly_lead_time(shipments, orders)


def costliest_orders(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products, shipments = _read(
        spark, location, "order_items", "shop_orders", "products", "shipments"
    )
    return fulfilment.costliest_orders(items, orders, products, shipments)


def shipment_anomalies(spark: SparkSession, location: str) -> DataFrame:
    shipments, orders = _read(spark, location, "shipments", "shop_orders")
    return fulfilment.shipment_anomalies(shipments, orders)


def order_fulfilment_status(spark: SparkSession, location: str) -> DataFrame:
    orders, items, shipments, rets = _read(
        spark, location, "shop_orders", "order_items", "shipments", "order_returns"
    )
    return fulfilment.order_fulfilment_status(orders, items, shipments, rets)


# Trends


def monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    items, orders = _read(spark, location, "order_items", "shop_orders")
    return trends.monthly_growth(items, orders)


def monthly_aov(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Average order value per month, also written as a CSV report in month order."""
    items, orders = _read(spark, location, "order_items", "shop_orders")
    report = trends.monthly_aov(items, orders)
    # the report is already range-sorted by month; the part files keep that order
    report = cut_lineage(report)
    write_report(report, _target(spark, output, "monthly_aov"))
    return report


def net_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    orders, items, rets = _read(spark, location, "shop_orders", "order_items", "order_returns")
    return trends.net_revenue_by_month(orders, items, rets)


def rolling_7day_revenue(spark: SparkSession, location: str) -> DataFrame:
    orders, items = _read(spark, location, "shop_orders", "order_items")
    return trends.rolling_7day_revenue(orders, items)


def store_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    orders, items, stores = _read(spark, location, "shop_orders", "order_items", "stores")
    return trends.store_monthly_revenue(orders, items, stores)


# Returns and store demand


def category_return_impact(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products, rets = _read(
        spark, location, "order_items", "shop_orders", "products", "order_returns"
    )
    return returns.category_return_impact(items, orders, products, rets)


def store_demand_share(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products, stores = _read(
        spark, location, "order_items", "shop_orders", "products", "stores"
    )
    return returns.store_demand_share(items, orders, products, stores)


def store_return_share(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products, stores, rets = _read(
        spark, location, "order_items", "shop_orders", "products", "stores", "order_returns"
    )
    return returns.store_return_share(items, orders, products, stores, rets)


def high_demand_high_return(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store products high on both sales and returns, also written as a CSV report."""
    items, orders, products, stores, rets = _read(
        spark, location, "order_items", "shop_orders", "products", "stores", "order_returns"
    )
    report = returns.high_demand_high_return(items, orders, products, stores, rets)
    report = cut_lineage(report)
    write_report(
        report,
        _target(spark, output, "high_demand_high_return"),
        [F.asc("store_id"), F.desc_nulls_last("return_rate_pct"), F.asc("product_id")],
    )
    return report


def monthly_category_return_rate(spark: SparkSession, location: str) -> DataFrame:
    items, orders, products, rets = _read(
        spark, location, "order_items", "shop_orders", "products", "order_returns"
    )
    return returns.monthly_category_return_rate(items, orders, products, rets)


# Cohorts and customer value


def repeat_purchase_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Repeat-purchase cohorts, published as the view ``repeat_purchase_cohorts``."""
    (orders,) = _read(spark, location, "shop_orders")
    return publish_view(cohorts.repeat_purchase_cohorts(orders), "repeat_purchase_cohorts")


def repeat_purchase_cohorts_include_single(spark: SparkSession, location: str) -> DataFrame:
    (orders,) = _read(spark, location, "shop_orders")
    return cohorts.repeat_purchase_cohorts(orders, include_single=True)


def cohort_distribution(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_distribution(repeat_purchase_cohorts(spark, location))


def cohort_avg_gap(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_avg_gap(repeat_purchase_cohorts(spark, location))


def cohort_retention_matrix(spark: SparkSession, location: str) -> DataFrame:
    (orders,) = _read(spark, location, "shop_orders")
    return cohorts.cohort_retention_matrix(orders)


def new_vs_returning_customers(spark: SparkSession, location: str) -> DataFrame:
    (orders,) = _read(spark, location, "shop_orders")
    return cohorts.new_vs_returning_customers(orders)


def customer_order_summary(spark: SparkSession, location: str) -> DataFrame:
    customers, orders, items, rets = _read(
        spark, location, "customers", "shop_orders", "order_items", "order_returns"
    )
    return cohorts.customer_order_summary(customers, orders, items, rets)


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    orders, items = _read(spark, location, "shop_orders", "order_items")
    return cohorts.rfm_segments(orders, items)


# Inventory against demand


def monthly_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Monthly stock flow, published as the view ``monthly_inventory``."""
    (movements,) = _read(spark, location, "inventory_movements")
    return publish_view(inventory.monthly_inventory(movements), "monthly_inventory")


def monthly_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Monthly units sold, published as the view ``monthly_store_sales``."""
    items, orders = _read(spark, location, "order_items", "shop_orders")
    return publish_view(inventory.monthly_store_sales(items, orders), "monthly_store_sales")


def inventory_sales_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Both monthly views side by side, published as ``inventory_sales_reconciliation``."""
    reconciled = inventory.inventory_sales_reconciliation(
        monthly_inventory(spark, location), monthly_store_sales(spark, location)
    )
    return publish_view(reconciled, "inventory_sales_reconciliation")


def inventory_demand_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Alignment labels, published with its three input views as ``inventory_demand_alignment``."""
    aligned = inventory.inventory_demand_alignment(inventory_sales_reconciliation(spark, location))
    return publish_view(aligned, "inventory_demand_alignment")


def stock_on_hand(spark: SparkSession, location: str) -> DataFrame:
    (movements,) = _read(spark, location, "inventory_movements")
    return inventory.stock_on_hand(movements)


# Clickstream


def session_stage_flags(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.session_stage_flags(events)


def campaign_funnel(spark: SparkSession, location: str) -> DataFrame:
    return clickstream.campaign_funnel(session_stage_flags(spark, location))


def ordered_session_funnel(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.ordered_session_funnel(events)


def session_summary(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.session_summary(events)


def daily_event_counts(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.daily_event_counts(events)


def stitched_web_events(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Events with a resolved customer, also written as a Parquet table."""
    (events,) = _read(spark, location, "web_events")
    folder = write_run(clickstream.stitched_web_events(events), _target(spark, output, "stitched_web_events"))
    return spark.read.parquet(folder)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.late_arrival_profile(events)


def inactivity_sessions(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return clickstream.inactivity_sessions(events)


# Engagement


def cart_adds_by_brand(spark: SparkSession, location: str) -> DataFrame:
    events, products = _read(spark, location, "web_events", "products")
    return engagement.cart_adds_by_brand(events, products)


def customer_activity_features(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The customer feature table, also written as Parquet."""
    customers, events = _read(spark, location, "customers", "web_events")
    folder = write_run(engagement.customer_activity_features(customers, events), _target(spark, output, "customer_activity_features"))
    return spark.read.parquet(folder)


def customer_activity_features_as_written(spark: SparkSession, location: str) -> DataFrame:
    customers, events = _read(spark, location, "customers", "web_events")
    return engagement.customer_activity_features_as_written(customers, events)


def lapsed_customers(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Lapsed customers, also written as a CSV report, most sessions first."""
    (events,) = _read(spark, location, "web_events")
    report = engagement.lapsed_customers(events)
    report = cut_lineage(report)
    write_report(report, _target(spark, output, "lapsed_customers"), [F.desc("sessions"), F.asc("customer_id")])
    return report


def events_to_first_purchase(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return engagement.events_to_first_purchase(events)


def purchase_effort_quartiles(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Buyers in four equal groups by effort to first purchase, also written as a CSV report."""
    report = engagement.purchase_effort_quartiles(events_to_first_purchase(spark, location))
    report = cut_lineage(report)
    write_report(report, _target(spark, output, "purchase_effort_quartiles"), ["bucket", "events_to_purchase", "customer_id"])
    return report


# Market basket


def hero_products(spark: SparkSession, location: str) -> DataFrame:
    items, products = _read(spark, location, "order_items", "products")
    return baskets.hero_products(items, products)


def basket_values(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return baskets.basket_values(items)


def hero_order_companions(spark: SparkSession, location: str) -> DataFrame:
    items, products = _read(spark, location, "order_items", "products")
    return baskets.hero_order_companions(items, baskets.hero_products(items, products))


def hero_combo_stats(spark: SparkSession, location: str) -> DataFrame:
    items, products = _read(spark, location, "order_items", "products")
    return baskets.hero_combo_stats_of_items(items, baskets.hero_products(items, products))


def hero_baselines(spark: SparkSession, location: str) -> DataFrame:
    return baskets.hero_baselines(hero_combo_stats(spark, location))


def hero_bundle_scores(spark: SparkSession, location: str) -> DataFrame:
    items, products = _read(spark, location, "order_items", "products")
    return baskets.hero_bundle_scores(items, products)


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return baskets.basket_size_distribution(items)


# Co-purchase


def product_pair_affinity(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return affinity.product_pair_affinity(items)


def frequent_itemsets(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return affinity.frequent_itemsets(items)


def association_rules(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    orders = items.select(F.count_distinct("order_id")).scalar()
    # the sets are read three times, so they are mined once and stored
    return affinity.association_rules(cut_lineage(affinity.frequent_itemsets(items)), orders)


def product_copurchase_components(spark: SparkSession, location: str) -> DataFrame:
    (items,) = _read(spark, location, "order_items")
    return affinity.product_copurchase_components(items)


def next_purchase_affinity(spark: SparkSession, location: str) -> DataFrame:
    return affinity.next_purchase_affinity(*_read(spark, location, "order_items", "shop_orders"))


# Sketches


def approx_daily_uniques(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return sketches.approx_daily_uniques(events)


def approx_events_to_purchase_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return sketches.approx_quantiles(events_to_first_purchase(spark, location), "events_to_purchase")


def approx_top_viewed_products(spark: SparkSession, location: str) -> DataFrame:
    (events,) = _read(spark, location, "web_events")
    return sketches.approx_top_viewed_products(events)


# Across subjects


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    items, orders, stores, products = _read(spark, location, "order_items", "shop_orders", "stores", "products")
    return sales.sales_cube(items, orders, stores, products)


def store_profit_and_loss(spark: SparkSession, location: str) -> DataFrame:
    return fulfilment.store_profit_and_loss(*_read(spark, location, "order_items", "shop_orders", "products", "shipments", "order_returns"))


def carrier_delivery_sla(spark: SparkSession, location: str) -> DataFrame:
    return fulfilment.carrier_delivery_sla(*_read(spark, location, "shipments", "shop_orders"))


def campaign_revenue_attribution(spark: SparkSession, location: str) -> DataFrame:
    return journeys.campaign_revenue_attribution(*_read(spark, location, "order_items", "shop_orders", "web_events"))


def search_term_conversion(spark: SparkSession, location: str) -> DataFrame:
    return journeys.search_term_conversion(*_read(spark, location, "web_events"))


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    return recommendations.product_recommendations(*_read(spark, location, "order_items", "shop_orders", "products"))


def abandoned_carts(spark: SparkSession, location: str) -> DataFrame:
    return journeys.abandoned_carts(*_read(spark, location, "web_events"))


def order_time_features(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The training table of orders and what was known before them, also written as Parquet."""
    features = history.order_time_features(*_read(spark, location, "order_items", "shop_orders", "web_events"))
    return spark.read.parquet(write_run(features, _target(spark, output, "order_time_features")))
