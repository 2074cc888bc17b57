"""Lasting tables in a database of the session's catalogue.

Each publication writes the rows to a new folder and then points the table at
it. Readers of the table's name see the old rows or the new ones, never both
and never a part, and no job deletes what an earlier one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.runs import run_folder


def publish_folder(
    spark: SparkSession, folder: str, columns: DataFrame, database: str, name: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Let the table ``database.name`` show the files of ``folder``, which have the columns of ``columns``.

    A table of that name that keeps its own files, and was thus not published
    this way, is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and was not published from a folder")
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in columns.schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        # This forgets the definition only; the files of an external table stay.
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(f"{database}.{name}", path=folder, source=fmt, schema=columns.schema, **options)
    return spark.table(table)


def publish_table(df: DataFrame, database: str, name: str, target: str) -> DataFrame:
    """Write ``df`` to a new folder under ``target`` and publish it as ``database.name``, in place of earlier rows."""
    folder = run_folder(target)
    df.write.mode("errorifexists").parquet(folder)
    return publish_folder(df.sparkSession, folder, df, database, name)
