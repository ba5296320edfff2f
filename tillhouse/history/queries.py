"""Order history queries over the ``order_snapshots`` at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history.upsert import load_full_extract, merge_extract
from tillhouse.history.versions import (
    build_change_feed,
    detect_snapshot_anomalies,
    build_scd2_history,
)
from tillhouse.sources.locations import open_source, read_order_snapshots
from tillhouse.sources.snapshots import select_latest_snapshot
from tillhouse.sources.warehouse import Warehouse


def snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders added, removed or changed in each snapshot, with their old and new prices."""
    changes = build_change_feed(
        read_order_snapshots(open_source(spark, location)), "order_id", "price_usd"
    )
    return changes.withColumnsRenamed(
        {"old_value": "old_price", "new_value": "new_price"}
    )


def snapshot_health(spark: SparkSession, location: str) -> DataFrame:
    """Check each snapshot for missing orders or values that are present in both adjacent snapshots."""
    return detect_snapshot_anomalies(
        read_order_snapshots(open_source(spark, location)), "order_id"
    ).withColumnRenamed("keys", "orders")


def order_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 order history, with each version's validity range as snapshot IDs."""
    history = build_scd2_history(
        read_order_snapshots(open_source(spark, location)), "order_id"
    )
    return Warehouse(spark, output).store("order_history", history)


def orders_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the current orders into ``keyed_orders``, initialising it from the latest snapshot if needed."""
    source = open_source(spark, location)
    table = Warehouse(spark, output).table("keyed_orders")
    if not table.exists():
        load_full_extract(
            table, select_latest_snapshot(read_order_snapshots(source)), "order_id"
        )
    merge_extract(table, source.read("shop_orders"), "order_id")
    return table.read()
