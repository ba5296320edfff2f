"""Staging models that cast raw columns and add derived ones. No rows are filtered or deduplicated.

Input columns may be typed or strings. Malformed ids always become null. So do malformed timestamps and amounts
in orders, sessions and products, which are edited manually. In the machine-generated item, refund and pageview
logs, a malformed timestamp or amount indicates a corrupt export and fails the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import labels
from tillhouse.functions.casts import safe_cast, strict_cast
from tillhouse.functions.times import month_start
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import AMOUNT, SESSION_ID, SOURCE_SCHEMAS, TIME

# Optional passthrough column that lets a single scan read both a staged row and its raw source row.
RAW_ROW = "_raw_row"

# Default values for null session attributes.
SESSION_DEFAULTS = {
    "utm_source": "direct",
    "utm_campaign": "none",
    "utm_content": "none",
    "device_type": "unknown",
    "http_referer": "direct",
}


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage orders with calendar fields, profit, margin and a multi-item flag."""
    profit = F.col("price_usd") - F.col("cogs_usd")
    return _cast_to_schema(raw, "shop_orders").select(
        "order_id",
        *_calendar_columns("order"),
        F.year("created_at").cast("long").alias("order_year"),
        F.dayofweek("created_at").cast("long").alias("day_of_week"),
        SESSION_ID,
        "user_id",
        "primary_product_id",
        "items_purchased",
        F.col("price_usd").alias("gross_revenue"),
        F.col("cogs_usd").alias("cogs"),
        profit.alias("gross_profit"),
        F.try_divide(profit, "price_usd").alias("gross_margin"),
        labels.flag(F.col("items_purchased") > 1).alias("is_multi_item"),
        *_passthrough_columns(raw),
    )


def stage_items(raw: DataFrame) -> DataFrame:
    """Stage order items with their sale date, profit and a cross-sell flag for non-primary items."""
    return _cast_to_schema(raw, "order_items", strict=True).select(
        "order_item_id",
        *_calendar_columns("item"),
        "order_id",
        "product_id",
        "is_primary_item",
        labels.flag(F.col("is_primary_item") == 0).alias("is_cross_sell_item"),
        F.col("price_usd").alias("item_revenue"),
        F.col("cogs_usd").alias("item_cogs"),
        (F.col("price_usd") - F.col("cogs_usd")).alias("item_gross_profit"),
        *_passthrough_columns(raw),
    )


def stage_refunds(raw: DataFrame) -> DataFrame:
    """Stage refunds with their issue date."""
    return _cast_to_schema(raw, "order_item_refunds", strict=True).select(
        "order_item_refund_id",
        *_calendar_columns("refund"),
        "order_item_id",
        "order_id",
        F.col("refund_amount_usd").alias("refund_amount"),
        *_passthrough_columns(raw),
    )


def stage_products(raw: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Stage products with their short name. ``launch_date`` keeps the time of day."""
    return _cast_to_schema(raw, "products").select(
        "product_id",
        F.col("created_at").alias("launch_date"),
        "product_name",
        labels.product_label(F.col("product_id"), rules).alias("product_short_name"),
        *_passthrough_columns(raw),
    )


def stage_sessions(raw: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Stage sessions with visitor type, defaults for null attributes and a channel derived from the raw values."""
    tracking_columns = map(F.col, ("utm_source", "utm_campaign", "http_referer"))
    return _cast_to_schema(raw, "website_sessions").select(
        SESSION_ID,
        *_calendar_columns("session"),
        F.year("created_at").cast("long").alias("session_year"),
        "user_id",
        "is_repeat_session",
        labels.visitor_type(F.col("is_repeat_session")).alias("visitor_type"),
        *[
            F.coalesce(name, F.lit(default)).alias(name)
            for name, default in SESSION_DEFAULTS.items()
        ],
        labels.channel(*tracking_columns, rules).alias("channel"),
        *_passthrough_columns(raw),
    )


def stage_pageviews(raw: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Stage pageviews with their date and funnel step."""
    return _cast_to_schema(raw, "website_pageviews", strict=True).select(
        "website_pageview_id",
        *_calendar_columns("pageview"),
        SESSION_ID,
        "pageview_url",
        labels.funnel_step(F.col("pageview_url"), rules).alias("funnel_step"),
        *_passthrough_columns(raw),
    )


def _cast_to_schema(raw: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Cast the table's columns to their declared types and ``created_at`` to a timestamp."""
    target_types = {field.name: field.dataType for field in SOURCE_SCHEMAS[table]} | {
        "created_at": TIME
    }
    casts = {
        name: (strict_cast if strict and target_type in (TIME, AMOUNT) else safe_cast)(
            raw.schema[name], target_type
        )
        for name, target_type in target_types.items()
        if raw.schema[name].dataType != target_type
    }
    return raw.withColumns(casts) if casts else raw


def _passthrough_columns(raw: DataFrame) -> list[str]:
    return [RAW_ROW] if RAW_ROW in raw.columns else []


def _calendar_columns(prefix: str) -> list[Column]:
    ts = F.col("created_at")
    return [
        ts,
        ts.cast("date").alias(f"{prefix}_date"),
        month_start(ts).alias(f"{prefix}_month"),
    ]
