"""Publishing results: named views and CSV/Parquet report files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shelfwise.sources.runs import write_run


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL users and later reports can read it."""
    df.createOrReplaceTempView(name)
    return df


def write_report(
    df: DataFrame,
    path: str,
    order_by: list[str | Column] | None = None,
    fmt: str = "csv",
    null_text: str = "",
) -> str:
    """Write a report as a new run under ``path`` and return the run's folder.

    Earlier runs are left in place; ``sources.runs.latest_run`` reads the
    newest (see ``shelfwise.sources.runs``).

    CSV reports carry a header row; text is written exactly (no trimming)
    and NULL as ``null_text`` (empty by default; pass a marker such as
    ``\\N`` to keep NULL apart from empty text). When ``order_by`` is given
    the rows are range-partitioned and sorted, so the part files read back
    in order; no single task has to hold the whole report.
    """
    out = df.orderBy(*order_by) if order_by else df
    if fmt != "csv":
        return write_run(out, path, fmt=fmt)
    # keep text exactly as computed: Spark trims CSV fields on write by default
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return write_run(out, path, fmt="csv", header="true", nullValue=null_text, **exact)
