"""Streaming job entry points that read the Parquet folder at ``location`` and write to the warehouse at ``output``.

Each call processes any new files and returns the job's output table. With a trigger ``interval``, it keeps
polling for new files instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.shop import Shop
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.carts import AbandonedCarts
from tillhouse.streaming.landing import CsvLanding
from tillhouse.streaming.orders import DailyOrders, SessionOrders
from tillhouse.streaming.pageviews import CleanPageviews, HourlyFunnel
from tillhouse.streaming.refunds import RefundAlerts
from tillhouse.streaming.visits import Visits


def stream_pageview_dedupe(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and stage the pageview stream."""
    pageviews = ParquetFolder(spark, location).stream("website_pageviews")
    return CleanPageviews(Warehouse(spark, output)).run(pageviews, interval)


def stream_hourly_funnel(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count pageviews and sessions per hour and funnel step."""
    pageviews = ParquetFolder(spark, location).stream("website_pageviews")
    return HourlyFunnel(Warehouse(spark, output)).run(pageviews, interval)


def stream_visits(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Split each session into visits at inactivity gaps longer than 30 minutes."""
    pageviews = ParquetFolder(spark, location).stream("website_pageviews")
    return Visits(Warehouse(spark, output)).run(pageviews, interval)


def stream_cart_abandonment(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track abandoned carts, their furthest checkout step and whether the session later converted."""
    pageviews = ParquetFolder(spark, location).stream("website_pageviews")
    return AbandonedCarts(Warehouse(spark, output)).run(pageviews, interval)


def stream_daily_orders(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily sales mart from the order stream."""
    source = ParquetFolder(spark, location)
    job = DailyOrders(Warehouse(spark, output), Shop(source).products)
    return job.run(source.stream("shop_orders"), interval)


def stream_session_orders(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the order and session streams to add the session start time and channel to each order."""
    source = ParquetFolder(spark, location)
    job = SessionOrders(Warehouse(spark, output))
    return job.run(
        job.feed(source.stream("shop_orders"), source.stream("website_sessions")),
        interval,
    )


def stream_refund_alerts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag seven-day windows in which a product has a high refund rate."""
    source = ParquetFolder(spark, location)
    job = RefundAlerts(Warehouse(spark, output), Shop(source).items)
    return job.run(source.stream("order_item_refunds"), interval)
