"""Ingest of the nine raw retail tables into clean tables.

Each table is read with its declared schema, coded text is normalised,
repeated clickstream deliveries are dropped, unusable rows are set aside
in a quarantine table with a reason, and the clean tables are written.
Each run writes new run folders (``<output>/clean/<table>/run=<id>`` and
``<output>/quarantine/<table>/run=<id>``, one id per run); readers take the
newest (``sources.runs.latest_run``), so a rerun after a stop replaces the
result without deleting anything.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shelfwise.functions import code
from shelfwise.operators.common import unique_events
from shelfwise.operators.sketches import column_profile
from shelfwise.session import cut_lineage, output_dir
from shelfwise.sources.catalogue import publish_folder, publish_table
from shelfwise.sources.csv_tables import mark_unreadable, quarantined_rows, read_csv_text, readable_rows
from shelfwise.sources.runs import new_run_id, write_run
from shelfwise.sources import RETAIL_SCHEMAS, TABLE_NAMES, load_tables
from shelfwise.sources.tables import table_path


# tables whose marking shuffles: event de-duplication, the returns-to-lines anti-join
SHUFFLED_MARKING = ("web_events", "order_returns")


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Coded text trimmed and lower-cased; ``active`` as a boolean true only for the text 'true'."""
    if name == "shop_orders":
        return df.withColumn("status", code("status"))
    if name == "web_events":
        return df.withColumn("event_type", code("event_type"))
    if name == "products":
        return df.withColumn("active", F.coalesce(code("active") == "true", F.lit(False)))
    return df


def quarantine_reason(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The table with a ``_reason`` column: NULL for a usable row, else why it is set aside."""
    reason = F.lit(None).cast("string")
    if name == "shop_orders":
        reason = F.when(F.col("order_datetime").isNull(), F.lit("missing order_datetime"))
    elif name == "web_events":
        reason = F.when(F.col("event_datetime").isNull(), F.lit("missing event_datetime")).when(
            F.col("event_type").isNull(), F.lit("missing event_type")
        )
    elif name == "inventory_movements":
        reason = F.when(F.col("product_id").isNull(), F.lit("missing product_id"))
    elif name == "order_returns":
        lines = tables["order_items"].select(
            F.col("order_item_id").alias("_line"), F.lit(True).alias("_known")
        ).distinct()
        df = df.join(lines, df["order_item_id"] == lines["_line"], "left").drop("_line")
        reason = F.when(F.col("_known").isNull(), F.lit("unknown order_item_id"))
        return df.withColumn("_reason", reason).drop("_known")
    return df.withColumn("_reason", reason)


def ingest_retail_tables(
    spark: SparkSession, location: str, output: str | None = None, database: str = "retail_clean"
) -> DataFrame:
    """Write clean and quarantined tables under ``output`` and return row counts per table.

    Layout: ``<output>/clean/<table>/run=<id>`` and
    ``<output>/quarantine/<table>/run=<id>`` (Parquet; quarantined rows keep
    their columns plus ``reason``). The clean tables are published as
    ``<database>.<table>``, where any reader finds the newest run only. A
    repeated clickstream delivery is counted only as a repeat, never as
    quarantined.
    """
    root = output or f"{output_dir(spark)}/ingest"
    run_id = new_run_id()
    raw = load_tables(spark, location)
    counts = []
    for name in TABLE_NAMES:
        table = normalise(name, raw[name])
        if name == "web_events":
            table = unique_events(table)
        marked = quarantine_reason(name, table, raw)
        if name in SHUFFLED_MARKING:
            # both outputs come from the same marked rows, so the shuffle that marks them runs once
            marked = cut_lineage(marked)
        clean_path = write_run(marked.filter(F.col("_reason").isNull()).drop("_reason"), f"{root}/clean/{name}", run_id)
        quarantine_path = write_run(
            marked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
            f"{root}/quarantine/{name}",
            run_id,
        )
        publish_folder(spark, clean_path, spark.read.parquet(clean_path), database, name)
        read = raw[name].select(F.count(F.lit(1))).scalar()
        written = spark.read.parquet(clean_path).select(F.count(F.lit(1))).scalar()
        quarantined = spark.read.parquet(quarantine_path).select(F.count(F.lit(1))).scalar()
        counts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                read.alias("rows_read"),
                (read - written - quarantined).alias("rows_repeated"),
                quarantined.alias("rows_quarantined"),
                written.alias("rows_written"),
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def retail_catalog_profile(spark: SparkSession, location: str, output: str | None = None, database: str = "retail_raw") -> DataFrame:
    """Publish the nine raw tables in a database, then profile every column as read back by name."""
    root = output or f"{output_dir(spark)}/{database}"
    for name, table in load_tables(spark, location).items():
        publish_table(table, database, name, f"{root}/{name}")
    profiles = [column_profile(spark.table(f"{database}.{name}"), name) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)


def _per_column(rows: DataFrame, name: str, measures: dict[str, Callable[[StructField], Column]]) -> DataFrame:
    """One row per column of the table ``name`` with sums over ``rows``, which are read once."""
    sums = [
        F.struct(F.lit(f.name).alias("column_name"), *(F.coalesce(F.sum(of(f)), F.lit(0)).alias(m) for m, of in measures.items()))
        for f in RETAIL_SCHEMAS[name]
    ]
    return rows.agg(F.array(*sums).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def load_csv_exports(spark: SparkSession, location: str, output: str | None = None, database: str = "retail_imported") -> DataFrame:
    """Load CSV exports ``<location>/<table>.csv`` of the nine raw tables; returns what was read, per column.

    A row with a field that is no value of its column's type, or with the wrong
    number of fields, goes to ``<output>/quarantine/<table>`` as it was written,
    with the reason. All others are loaded unchanged and published as
    ``<database>.<table>``. ``unreadable`` counts a column's faulty fields;
    NULLs, empty texts and characters are those of the loaded rows.
    """
    root = output or f"{output_dir(spark)}/csv_exports"
    run_id = new_run_id()
    one, none = F.lit(1), F.lit(0)
    measures = {
        "rows_loaded": lambda f: one,
        "null_count": lambda f: F.col(f.name).isNull().cast("int"),
        "empty_count": lambda f: (F.col(f.name) == "").cast("int") if f.dataType == StringType() else none,
        "characters": lambda f: F.length(f.name) if f.dataType == StringType() else none,
    }
    faults = {"rows_set_aside": lambda f: one, "unreadable": lambda f: F.array_contains("unreadable", f.name).cast("int")}
    parts = []
    for name, schema in RETAIL_SCHEMAS.items():
        marked = mark_unreadable(read_csv_text(spark, table_path(location, name, "csv"), schema), schema)
        loaded = write_run(readable_rows(marked, schema), f"{root}/loaded/{name}", run_id)
        aside = write_run(quarantined_rows(marked), f"{root}/quarantine/{name}", run_id)
        table = publish_folder(spark, loaded, spark.read.parquet(loaded), database, name)
        parts += [_per_column(table, name, measures), _per_column(spark.read.parquet(aside), name, faults)]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = both.groupBy("table_name", "column_name").agg(*(F.sum(m).alias(m) for m in [*measures, *faults]))
    return totals.select(
        "table_name", "column_name", (F.col("rows_loaded") + F.col("rows_set_aside")).alias("rows_read"),
        "rows_loaded", "unreadable", "null_count", "empty_count", "characters",
    )


def _plain(name: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS rows_read, 0 AS rows_repeated, 0 AS rows_quarantined, count(*) AS rows_written FROM {name}"


def _quarantining(name: str, condition: str) -> str:
    return (
        f"SELECT '{name}', count(*), 0, count(*) FILTER (WHERE {condition}), "
        f"count(*) FILTER (WHERE NOT ({condition})) FROM {name}"
    )


INGEST_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _plain("stores"),
        _plain("products"),
        _plain("customers"),
        _quarantining("shop_orders", "order_datetime IS NULL"),
        _plain("order_items"),
        _plain("shipments"),
        "SELECT 'order_returns', count(*), 0, "
        "count(*) FILTER (WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)), "
        "count(*) FILTER (WHERE order_item_id IN (SELECT order_item_id FROM order_items)) FROM order_returns",
        _quarantining("inventory_movements", "product_id IS NULL"),
        "SELECT 'web_events', (SELECT count(*) FROM web_events), "
        "(SELECT count(*) FROM web_events) - count(*), "
        "count(*) FILTER (WHERE event_datetime IS NULL OR lower(trim(event_type)) IS NULL), "
        "count(*) FILTER (WHERE event_datetime IS NOT NULL AND lower(trim(event_type)) IS NOT NULL) "
        "FROM (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY web_event_id) = 1)",
    ]
)
