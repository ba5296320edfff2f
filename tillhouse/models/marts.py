"""The three dashboard marts, built from the staging models.

Marts do not deduplicate, so duplicate source rows inflate sums but not distinct counts. This also applies
to duplicates on the other side of a join, where the fan-out multiplies row counts and sums.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, round_amount, money_sum
from tillhouse.functions.times import month_start
from tillhouse.models.shop import Shop
from tillhouse.models.traffic import aggregate_audience
from tillhouse.operators.distinct import distinct_counts
from tillhouse.operators.joins import join_lookup

TRAFFIC_SEGMENT = (
    "utm_source",
    "utm_campaign",
    "channel",
    "device_type",
    "visitor_type",
)


def with_product_names(
    df: DataFrame, products: DataFrame, join_key: str = "product_id"
) -> DataFrame:
    """Join each row to its product's distinct names, with ``product_rows`` counting the source rows per name.

    Rows with no matching product are kept once, with null names.
    """
    by_name = products.groupBy(
        F.col("product_id").alias(join_key), "product_name", "product_short_name"
    )
    name_counts = by_name.agg(F.count("*").alias("product_rows"))
    return join_lookup(df, name_counts, [join_key], "left").fillna(1, ["product_rows"])


def daily_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by day and primary product. Each order is attributed in full to the product chosen first."""
    amount_cols = ("gross_revenue", "cogs", "gross_profit")
    daily_totals = distinct_counts(
        orders,
        ["order_date", "primary_product_id"],
        ids={"total_orders": "order_id", "unique_buyers": "user_id"},
        sums={
            "multi_item_orders": F.col("is_multi_item"),
            **{name: cents(name) for name in amount_cols},
        },
    ).withColumns({name: F.col(name) / 100 for name in amount_cols})
    enriched = with_product_names(daily_totals, products, "primary_product_id").select(
        "order_date",
        month_start("order_date").alias("order_month"),
        F.year("order_date").cast("long").alias("order_year"),
        "primary_product_id",
        "product_name",
        "product_short_name",
        "total_orders",
        (F.col("multi_item_orders") * F.col("product_rows")).alias("multi_item_orders"),
        "unique_buyers",
        *map(_scale_by_product_rows, amount_cols),
    )
    return enriched.withColumns(
        {
            "gross_margin_pct": F.try_divide("gross_profit", "gross_revenue"),
            "aov": F.try_divide("gross_revenue", "total_orders"),
        }
    )


def monthly_item_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and profit by sale month and product."""
    monthly_totals = items.groupBy("item_month", "product_id").agg(
        F.count("order_item_id").alias("items_sold"),
        money_sum("item_revenue").alias("item_gross_revenue"),
        money_sum("item_gross_profit").alias("item_gross_profit"),
    )
    return with_product_names(monthly_totals, products).select(
        "item_month",
        "product_id",
        "product_name",
        "product_short_name",
        (F.col("items_sold") * F.col("product_rows")).alias("items_sold"),
        _scale_by_product_rows("item_gross_revenue"),
        _scale_by_product_rows("item_gross_profit"),
    )


def join_refunds_to_products(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Join each item's refunds per issue month to its distinct products, with ``item_rows`` as the source row count."""
    item_refunds = refunds.groupBy("order_item_id", "refund_month").agg(
        F.count("order_item_refund_id").alias("refunds"),
        money_sum("refund_amount").alias("refund_amount"),
    )
    item_products = items.groupBy("order_item_id", "product_id").agg(
        F.count("*").alias("item_rows")
    )
    return item_refunds.join(item_products, "order_item_id", "left")


def monthly_refunds(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate refunds by issue month and product. The product is null for refunds with no matching item."""
    weight = F.coalesce("item_rows", F.lit(1))
    return (
        join_refunds_to_products(refunds, items)
        .groupBy("refund_month", "product_id")
        .agg(
            F.sum(F.col("refunds") * weight).alias("refund_count"),
            money_sum(F.col("refund_amount") * weight).alias("refund_amount"),
        )
    )


def join_sales_to_refunds(sales: DataFrame, refund_totals: DataFrame) -> DataFrame:
    """Left join :func:`monthly_item_sales` to :func:`monthly_refunds` on month and product, leaving nulls if unmatched."""
    joined = sales.join(
        refund_totals.withColumnRenamed("refund_month", "item_month"),
        ["item_month", "product_id"],
        "left",
    )
    return joined.select(*sales.columns, "refund_count", "refund_amount")


def product_items(
    items: DataFrame,
    refunds: DataFrame,
    products: DataFrame,
    refunded_items: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sales and refunds by month and product. Refunds are excluded if the product had no sales that month.

    If ``items`` covers only some months, pass ``refunded_items``: the items the refunds reference, from any month.
    """
    refund_totals = monthly_refunds(
        refunds, items if refunded_items is None else refunded_items
    )
    return join_sales_to_refunds(
        monthly_item_sales(items, products), refund_totals
    ).fillna(0, ["refund_count", "refund_amount"])


def traffic_summary(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate traffic and conversion by month and segment. Orders are attributed to the month of their session."""
    return aggregate_audience(
        sessions, orders, ["session_month", *TRAFFIC_SEGMENT]
    ).select(
        "session_month",
        F.year("session_month").cast("long").alias("session_year"),
        *TRAFFIC_SEGMENT,
        "sessions",
        "unique_users",
        "orders",
        "gross_revenue",
        "conversion_rate",
    )


def _scale_by_product_rows(amount: str) -> Column:
    return round_amount(F.col(amount) * F.col("product_rows")).alias(amount)


MARTS: dict[str, Callable[[Shop], DataFrame]] = {
    "mart_daily_orders": lambda shop: daily_orders(shop.orders, shop.products),
    "mart_product_items": lambda shop: product_items(
        shop.items, shop.refunds, shop.products
    ),
    "mart_traffic_summary": lambda shop: traffic_summary(shop.sessions, shop.orders),
}


def build_marts(shop: Shop) -> dict[str, DataFrame]:
    """Build the three marts, keyed by table name."""
    return {name: build(shop) for name, build in MARTS.items()}
