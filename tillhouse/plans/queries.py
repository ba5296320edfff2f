"""Batch job entry points. Each reads the source at ``location``, writes to the warehouse at ``output`` and returns a report.

If ``output`` is omitted, the job does a trial run in a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.shop import Shop
from tillhouse.models.staging import stage_orders
from tillhouse.plans.build import build_all, create_views
from tillhouse.plans.incremental import (
    PERIOD_COLUMNS,
    MART_SOURCES,
    get_partitioned_table,
    ingest_delivery,
    update_daily_orders,
)
from tillhouse.plans.refresh import DailyRefresh
from tillhouse.plans.screening import build_from_valid_rows
from tillhouse.schemas import INCREMENTAL_TABLES, SOURCE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.dated import date_filter
from tillhouse.sources.locations import open_delivery, open_source, read_order_snapshots
from tillhouse.sources.snapshots import select_latest_snapshot
from tillhouse.sources.warehouse import Warehouse

DEFAULT_SNAPSHOT_ID = "20250301_0800"


def full_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Run the daily refresh and return one report row per snapshot, raw table, view and mart."""
    source = open_source(spark, location, infer_schema=True)
    return (
        DailyRefresh(source, Warehouse(spark, output), snapshot_id)
        .run()
        .drop("attempt")
    )


def build_models(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the views and marts, publishing the marts that pass their tests."""
    return build_all(Shop.open(spark, location), Warehouse(spark, output))


def refresh_with_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid source rows and publish all three marts from the valid rows."""
    return build_from_valid_rows(Shop.open(spark, location), Warehouse(spark, output))


def mart_daily_orders_incremental(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply order changes since the latest snapshot to the sales mart, flagging the rebuilt rows.

    If the mart doesn't exist, it is first built from that snapshot.
    """
    shop = Shop.open(spark, location)
    warehouse = Warehouse(spark, output)
    previous_orders = select_latest_snapshot(read_order_snapshots(shop.source))
    mart = get_partitioned_table(warehouse, "mart_daily_orders")
    if not mart.exists():
        mart.replace(marts.daily_orders(stage_orders(previous_orders), shop.products))
    changed_days = update_daily_orders(warehouse, previous_orders, shop)
    return mart.read().withColumn("refreshed", date_filter("order_date", changed_days))


def mart_traffic_incremental(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the CSV delivery's sessions and orders and update the traffic mart, flagging the rebuilt rows."""
    return _ingest_and_read_mart(spark, location, output, "mart_traffic_summary")


def mart_product_items_incremental(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the CSV delivery's items and refunds and update the product mart, flagging the rebuilt rows."""
    return _ingest_and_read_mart(spark, location, output, "mart_product_items")


def _ingest_and_read_mart(
    spark: SparkSession, location: str, output: str | None, mart: str
) -> DataFrame:
    """Ingest the delivery and return the mart, first bootstrapping it and its raw tables from the source if missing."""
    shop = Shop.open(spark, location)
    warehouse = Warehouse(spark, output)

    def create_table_if_missing(name: str) -> None:
        table = (
            warehouse.table(name)
            if name == "products"
            else get_partitioned_table(warehouse, name)
        )
        if not table.exists():
            table.replace(marts.MARTS[name](shop) if name == mart else shop.raw(name))

    run_concurrently(spark, create_table_if_missing, [mart, *MART_SOURCES[mart]])
    incremental_sources = [
        table for table in MART_SOURCES[mart] if table in INCREMENTAL_TABLES
    ]
    periods = ingest_delivery(
        warehouse, open_delivery(spark, location), incremental_sources
    )[mart]
    return warehouse.read(mart).withColumn(
        "refreshed", date_filter(PERIOD_COLUMNS[mart], periods)
    )
