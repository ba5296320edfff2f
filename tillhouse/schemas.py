"""Schemas of the shop's tables.

The source database enforces no constraints, so every job handles nulls in any column, duplicate rows,
conflicting rows with the same ID, and orphaned foreign keys.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
AMOUNT = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

SESSION_ID = "website_session_id"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The six source tables in load order. The first column of each is its (unenforced) primary key.
SOURCE_SCHEMAS = {
    "order_item_refunds": _build_schema(
        order_item_refund_id=INTEGER,
        created_at=TIME,
        order_item_id=INTEGER,
        order_id=INTEGER,
        refund_amount_usd=AMOUNT,
    ),
    "order_items": _build_schema(
        order_item_id=INTEGER,
        created_at=TIME,
        order_id=INTEGER,
        product_id=INTEGER,
        is_primary_item=INTEGER,
        price_usd=AMOUNT,
        cogs_usd=AMOUNT,
    ),
    "shop_orders": _build_schema(
        order_id=INTEGER,
        created_at=TEXT,
        website_session_id=INTEGER,
        user_id=INTEGER,
        primary_product_id=INTEGER,
        items_purchased=INTEGER,
        price_usd=AMOUNT,
        cogs_usd=AMOUNT,
    ),
    "products": _build_schema(product_id=INTEGER, created_at=TEXT, product_name=TEXT),
    "website_pageviews": _build_schema(
        website_pageview_id=INTEGER,
        created_at=TIME,
        website_session_id=INTEGER,
        pageview_url=TEXT,
    ),
    "website_sessions": _build_schema(
        website_session_id=INTEGER,
        created_at=TEXT,
        user_id=INTEGER,
        is_repeat_session=INTEGER,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_content=TEXT,
        device_type=TEXT,
        http_referer=TEXT,
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
INCREMENTAL_TABLES = tuple(table for table in SOURCE_TABLES if table != "products")

# The source tables plus historical full snapshots of the order table, the raw lines of a CSV delivery, and ad
# platform billing records.
SCHEMAS = {
    **SOURCE_SCHEMAS,
    "order_snapshots": StructType(
        [StructField("snapshot_id", TEXT), *SOURCE_SCHEMAS["shop_orders"]]
    ),
    "export_lines": _build_schema(
        file_name=TEXT, line_no=INTEGER, source_table=TEXT, line_text=TEXT
    ),
    "ad_spend": _build_schema(
        ad_spend_id=INTEGER,
        reported_at=TIME,
        spend_day=TIME,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_content=TEXT,
        clicks=INTEGER,
        spend_usd=AMOUNT,
    ),
}
