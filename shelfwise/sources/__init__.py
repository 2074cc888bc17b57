"""Declared schemas, table loading, ingest and report export."""

from shelfwise.sources.schema import RETAIL_SCHEMAS, TABLE_NAMES
from shelfwise.sources.tables import load_tables, read_table, register_views
from shelfwise.sources.export import publish_view, write_report

__all__ = [
    "RETAIL_SCHEMAS",
    "TABLE_NAMES",
    "load_tables",
    "publish_view",
    "read_table",
    "register_views",
    "write_report",
]
