"""The recurring reports, published together in a database that every session can read.

Five reports are views. A view is kept as its SQL text and reads the raw tables
anew each time, so it is always current and holds no rows of its own. Five more
are CSV files, each found under its name as a table that shows the newest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cohorts, engagement, inventory, returns, sales, trends
from shelfwise.plans import reports
from shelfwise.session import output_dir
from shelfwise.sources.catalogue import publish_folder
from shelfwise.sources.runs import newest_run
from shelfwise.sources.tables import CATALOG, table_path

#: View texts by name, in the order in which they build on each other. Names in braces are raw tables and earlier views.
VIEWS = {
    # Spark keeps only the first two orders of a customer in each task before it gathers them.
    "repeat_purchase_cohorts": """
        WITH ranked AS (
          SELECT customer_id, order_datetime,
                 row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime ASC NULLS FIRST, order_id) AS place
          FROM {shop_orders} WHERE customer_id IS NOT NULL),
        pairs AS (
          SELECT customer_id, max(order_datetime) FILTER (WHERE place = 1) AS first_order_at, max(order_datetime) FILTER (WHERE place = 2) AS second_order_at
          FROM ranked WHERE place <= 2 GROUP BY customer_id HAVING count(*) = 2),
        gaps AS (SELECT *, datediff(to_date(second_order_at), to_date(first_order_at)) AS days_between FROM pairs)
        SELECT *, CASE WHEN days_between <= 30 THEN 'Cohort 1' WHEN days_between <= 60 THEN 'Cohort 2' WHEN days_between <= 90 THEN 'Cohort 3'
                       WHEN days_between > 90 THEN 'Cohort 4' ELSE 'No Second Order' END AS cohort
        FROM gaps""",
    "monthly_inventory": """
        SELECT store_id, product_id, date_format(movement_datetime, 'yyyy-MM') AS month, sum(quantity_delta) AS net_movement
        FROM {inventory_movements} GROUP BY ALL""",
    "monthly_store_sales": """
        SELECT store_id, product_id, date_format(order_datetime, 'yyyy-MM') AS month, sum(quantity) AS units_sold
        FROM {order_items} JOIN {shop_orders} USING (order_id) GROUP BY ALL""",
    "inventory_sales_reconciliation": """
        SELECT store_id, product_id, month, coalesce(net_movement, 0) AS net_movement, coalesce(units_sold, 0) AS units_sold
        FROM {monthly_inventory} FULL JOIN {monthly_store_sales} USING (store_id, product_id, month)""",
    "inventory_demand_alignment": """
        SELECT *, CASE WHEN abs(net_movement - units_sold) <= 5 THEN 'Within Demand' ELSE 'Inventory Issue' END AS alignment
        FROM {inventory_sales_reconciliation}""",
}

EXPORTS = (
    reports.monthly_category_units,
    reports.monthly_aov,
    reports.high_demand_high_return,
    reports.lapsed_customers,
    reports.purchase_effort_quartiles,
)
RAW = ("shop_orders", "order_items", "inventory_movements")


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_views(spark: SparkSession, database: str, location: str) -> None:
    """Define the five views in ``database`` over the raw tables of ``location``, in place of earlier definitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if location.startswith(CATALOG):
        names = {t: f"{_quoted(location.removeprefix(CATALOG))}.{t}" for t in RAW}
    else:
        names = {t: f"parquet.{_quoted(table_path(location, t))}" for t in RAW}
    for name, text in VIEWS.items():
        names[name] = f"{_quoted(database)}.{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS {text.format(**names)}")


def publish_report_set(spark: SparkSession, location: str, output: str | None = None, database: str = "retail_reports") -> DataFrame:
    """Publish all ten reports and return the rows found when each is read back by name from another session.

    CSV files have a header row and go to ``<output>/<report>/run=<id>``.
    Running the job again replaces every view and points every export's table
    at its new files; nothing is appended.
    """
    publish_views(spark, database, location)
    root = output or f"{output_dir(spark)}/{database}"
    kinds = dict.fromkeys(VIEWS, "view")
    for job in EXPORTS:
        name = job.__name__
        report = job(spark, location, f"{root}/{name}")
        folder, _ = newest_run(spark, f"{root}/{name}")
        publish_folder(spark, folder, report, database, name, fmt="csv", header="true", multiLine="true")
        kinds[name] = "export"
    reader = spark.newSession()
    counts = [(name, kind, reader.table(f"{_quoted(database)}.{name}").count()) for name, kind in kinds.items()]
    return spark.createDataFrame(counts, "report_name string, kind string, row_count bigint")


PUBLISH_REPORT_SET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, '{kind}' AS kind, count(*) AS row_count FROM ({sql})"
    for name, kind, sql in (
        ("repeat_purchase_cohorts", "view", cohorts.REPEAT_PURCHASE_COHORTS_SQL),
        ("monthly_inventory", "view", inventory.MONTHLY_INVENTORY_SQL),
        ("monthly_store_sales", "view", inventory.MONTHLY_STORE_SALES_SQL),
        ("inventory_sales_reconciliation", "view", inventory.INVENTORY_SALES_RECONCILIATION_SQL),
        ("inventory_demand_alignment", "view", inventory.INVENTORY_DEMAND_ALIGNMENT_SQL),
        ("monthly_category_units", "export", sales.MONTHLY_CATEGORY_UNITS_SQL),
        ("monthly_aov", "export", trends.MONTHLY_AOV_SQL),
        ("high_demand_high_return", "export", returns.HIGH_DEMAND_HIGH_RETURN_SQL),
        ("lapsed_customers", "export", engagement.LAPSED_CUSTOMERS_SQL),
        ("purchase_effort_quartiles", "export", engagement.PURCHASE_EFFORT_QUARTILES_SQL),
    )
)
