"""Declared schemas of the nine raw retail tables.

Money is ``decimal(12,2)``; times are timestamps without time zone. The
schemas are declared rather than inferred so that a reader never scans
data to learn types and a drifting file fails loudly.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


RETAIL_SCHEMAS: dict[str, StructType] = {
    "stores": _schema(
        ("store_id", LongType()),
        ("store_name", StringType()),
        ("city", StringType()),
        ("opened_at", DateType()),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("brand", StringType()),
        ("category", StringType()),
        ("unit_cost", MONEY),
        ("active", StringType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("city", StringType()),
    ),
    "shop_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("store_id", LongType()),
        ("order_datetime", TimestampNTZType()),
        ("status", StringType()),
    ),
    "order_items": _schema(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("unit_price", MONEY),
        ("line_amount", MONEY),
    ),
    "shipments": _schema(
        ("order_id", LongType()),
        ("carrier", StringType()),
        ("shipping_cost", MONEY),
        ("shipped_at", TimestampNTZType()),
        ("delivered_at", TimestampNTZType()),
    ),
    "order_returns": _schema(
        ("order_item_id", LongType()),
        ("quantity_returned", LongType()),
        ("refund_amount", MONEY),
    ),
    "inventory_movements": _schema(
        ("store_id", LongType()),
        ("product_id", LongType()),
        ("movement_datetime", TimestampNTZType()),
        ("quantity_delta", LongType()),
    ),
    "web_events": _schema(
        ("web_event_id", LongType()),
        ("customer_id", LongType()),
        ("session_id", StringType()),
        ("event_type", StringType()),
        ("event_datetime", TimestampNTZType()),
        ("utm_campaign", StringType()),
        ("event_json", StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(RETAIL_SCHEMAS)
