"""Entry points for running individual models on the raw tables at ``location``.

Staging models are registered as views. Marts overwrite their table in the warehouse at ``output`` without running
data tests; use :mod:`tillhouse.plans.build` to test the marts before publishing them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.shop import Shop, register_view
from tillhouse.models.staging import stage_orders
from tillhouse.sources.locations import open_delivery
from tillhouse.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    """Stage orders with a parsed timestamp, calendar fields, profit and margin."""
    return register_view("stg_orders", Shop.open(spark, location).orders)


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Stage order items with their sale date, profit and cross-sell flag."""
    return register_view("stg_order_items", Shop.open(spark, location).items)


def stg_order_item_refunds(spark: SparkSession, location: str) -> DataFrame:
    """Stage refunds with their issue date."""
    return register_view("stg_order_item_refunds", Shop.open(spark, location).refunds)


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    """Stage products with their launch timestamp and short name."""
    return register_view("stg_products", Shop.open(spark, location).products)


def stg_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Stage sessions with a parsed timestamp, visitor type and marketing channel."""
    return register_view("stg_sessions", Shop.open(spark, location).sessions)


def stg_pageviews(spark: SparkSession, location: str) -> DataFrame:
    """Stage pageviews with their date and funnel step."""
    return register_view("stg_pageviews", Shop.open(spark, location).pageviews)


def mart_daily_orders(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the mart of orders, buyers, revenue and margin per day and primary product."""
    shop = Shop.open(spark, location)
    return Warehouse(spark, output).store(
        "mart_daily_orders", marts.daily_orders(shop.orders, shop.products)
    )


def mart_product_items(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the mart of units, revenue, profit and refunds per month and product."""
    shop = Shop.open(spark, location)
    mart = marts.product_items(shop.items, shop.refunds, shop.products)
    return Warehouse(spark, output).store("mart_product_items", mart)


def mart_traffic_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the mart of sessions, users, orders and conversion rate per month and traffic segment."""
    shop = Shop.open(spark, location)
    mart = marts.traffic_summary(shop.sessions, shop.orders)
    return Warehouse(spark, output).store("mart_traffic_summary", mart)
