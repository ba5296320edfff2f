"""Diagnostic queries that run individual model steps on the raw tables at ``location`` to debug unexpected metrics.

A rule trace lists each distinct input, the rule's output and the row count: for example, which tracking values
map to the ``other`` channel, or which pages are classified as billing. A join or aggregation trace returns the
intermediate result that the mart is built from.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import labels
from tillhouse.functions.casts import safe_cast
from tillhouse.models import marts
from tillhouse.models.shop import Shop
from tillhouse.models.staging import SESSION_DEFAULTS, stage_items
from tillhouse.models.traffic import session_sales, join_sessions_to_sales
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.reports import aggregate_report_rows
from tillhouse.schemas import TIME
from tillhouse.sources.csv_lines import check_lines, text_rows
from tillhouse.sources.locations import open_delivery

_SALES_KEY = ("order_date", "primary_product_id", "product_name")


def unreadable_times(spark: SparkSession, location: str) -> DataFrame:
    """Count the raw timestamp values that staging casts to null, by table and value."""
    shop = Shop.open(spark, location)
    tables = {
        table: shop.raw(table)
        for table in ("shop_orders", "website_sessions", "products")
    }
    invalid_rows = union_by_name(
        df.where(safe_cast(df.schema["created_at"], TIME).isNull()).withColumn(
            "table_name", F.lit(table)
        )
        for table, df in tables.items()
    )
    return _count_rows_by(invalid_rows, "table_name", "created_at")


def delivered_items(spark: SparkSession, location: str) -> DataFrame:
    """Stage the CSV delivery's accepted item lines from strings. A malformed timestamp or amount raises an error."""
    valid_lines = check_lines(open_delivery(spark, location)).where(
        F.col("reason").isNull()
    )
    return stage_items(text_rows(valid_lines, "order_items"))


def default_tags(spark: SparkSession, location: str) -> DataFrame:
    """Count the staged sessions that have the default value for each attribute."""
    records = [
        {
            "column_name": name,
            "default_value": default,
            "row_count": F.count_if(F.col(name) == default),
        }
        for name, default in SESSION_DEFAULTS.items()
    ]
    return aggregate_report_rows(Shop.open(spark, location).sessions, records)


def pageviews_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Count pageviews by derived date."""
    return _count_rows_by(Shop.open(spark, location).pageviews, "pageview_date")


def items_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Count items by sale date and derived month."""
    return _count_rows_by(Shop.open(spark, location).items, "item_date", "item_month")


def sessions_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Count sessions by month and derived year."""
    return _count_rows_by(
        Shop.open(spark, location).sessions, "session_month", "session_year"
    )


def orders_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by date and day-of-week number."""
    return _count_rows_by(
        Shop.open(spark, location).orders, "order_date", "day_of_week"
    )


def order_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged order row's revenue and cost, with the derived profit and margin."""
    return Shop.open(spark, location).orders.select(
        "order_id", "gross_revenue", "cogs", "gross_profit", "gross_margin"
    )


def item_profits(spark: SparkSession, location: str) -> DataFrame:
    """Count items by product, price, cost and derived profit."""
    items = Shop.open(spark, location).items
    return _count_rows_by(
        items, "product_id", "item_revenue", "item_cogs", "item_gross_profit"
    )


def order_margins(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by revenue, profit and derived margin. The margin is null when revenue is zero."""
    return _count_rows_by(
        Shop.open(spark, location).orders,
        "gross_revenue",
        "gross_profit",
        "gross_margin",
    )


def multi_item_flags(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by basket size and derived multi-item flag."""
    return _count_rows_by(
        Shop.open(spark, location).orders, "items_purchased", "is_multi_item"
    )


def cross_sell_flags(spark: SparkSession, location: str) -> DataFrame:
    """Count items by primary-item flag and derived cross-sell flag."""
    return _count_rows_by(
        Shop.open(spark, location).items, "is_primary_item", "is_cross_sell_item"
    )


def visitor_types(spark: SparkSession, location: str) -> DataFrame:
    """Count sessions by repeat flag and derived visitor type (new or returning)."""
    return _count_rows_by(
        Shop.open(spark, location).sessions, "is_repeat_session", "visitor_type"
    )


def sold_product_labels(spark: SparkSession, location: str) -> DataFrame:
    """Count items by product and assigned short name."""
    return _count_rows_by(
        items_with_products(spark, location),
        "product_id",
        "product_name",
        "product_short_name",
    )


def channel_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Count sessions by raw tracking values and assigned channel."""
    shop = Shop.open(spark, location)
    source, campaign, referer = map(
        F.col, ("utm_source", "utm_campaign", "http_referer")
    )
    channel = labels.channel(source, campaign, referer, shop.rules).alias("channel")
    return _count_rows_by(
        shop.raw("website_sessions"),
        source,
        campaign,
        referer.isNotNull().alias("has_referer"),
        channel,
    )


def page_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Count pageviews by URL and assigned funnel step."""
    return _count_rows_by(
        Shop.open(spark, location).pageviews, "pageview_url", "funnel_step"
    )


def billing_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the URLs classified as billing. The rule is a substring match, so it can include help pages."""
    return page_assignments(spark, location).where(F.col("funnel_step") == "billing")


def orders_with_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each order row with its product names and the number of matching product rows (join fan-out)."""
    shop = Shop.open(spark, location)
    orders = shop.orders.select(
        "primary_product_id", "order_id", "order_date", "gross_revenue"
    )
    return marts.with_product_names(orders, shop.products, "primary_product_id")


def items_with_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each item row with its product names and the number of matching product rows (join fan-out)."""
    shop = Shop.open(spark, location)
    items = shop.items.select(
        "product_id", "order_item_id", "item_month", "item_revenue"
    )
    return marts.with_product_names(items, shop.products)


def refunds_with_items(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's monthly refunds with the product they are attributed to."""
    shop = Shop.open(spark, location)
    return marts.join_refunds_to_products(shop.refunds, shop.items)


def sales_beside_refunds(spark: SparkSession, location: str) -> DataFrame:
    """Return the product mart before months without refunds are zero-filled."""
    shop = Shop.open(spark, location)
    sales = marts.monthly_item_sales(shop.items, shop.products)
    return marts.join_sales_to_refunds(
        sales, marts.monthly_refunds(shop.refunds, shop.items)
    )


def sessions_with_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return each session id with its row count and the sales that the traffic mart attributes to it."""
    shop = Shop.open(spark, location)
    return join_sessions_to_sales(shop.sessions, session_sales(shop.orders), [])


def sales_groups(spark: SparkSession, location: str) -> DataFrame:
    """Count the order rows aggregated into each row of the sales mart."""
    return _count_rows_by(orders_with_products(spark, location), *_SALES_KEY)


def sales_sums(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales mart's additive metrics."""
    return _select_sales_metrics(
        spark, location, "multi_item_orders", "gross_revenue", "cogs", "gross_profit"
    )


def sales_distinct_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales mart's distinct counts, which are non-additive."""
    return _select_sales_metrics(spark, location, "total_orders", "unique_buyers")


def sales_ratios(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales mart's ratio metrics, each computed as a ratio of sums."""
    return _select_sales_metrics(spark, location, "gross_margin_pct", "aov")


def item_sales_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly item sales that feed the product mart."""
    shop = Shop.open(spark, location)
    return marts.monthly_item_sales(shop.items, shop.products)


def units_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the product mart's units sold, counted as item rows with a non-null id."""
    return item_sales_by_month(spark, location).select(
        "item_month", "product_id", "product_name", "items_sold"
    )


def refunds_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly refunds that feed the product mart, including those the mart excludes."""
    shop = Shop.open(spark, location)
    return marts.monthly_refunds(shop.refunds, shop.items)


def _count_rows_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _select_sales_metrics(
    spark: SparkSession, location: str, *figures: str
) -> DataFrame:
    shop = Shop.open(spark, location)
    return marts.daily_orders(shop.orders, shop.products).select(*_SALES_KEY, *figures)
