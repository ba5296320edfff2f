"""Recovery drills that exercise job reruns, interruptions and rollbacks on real tables in a scratch warehouse.

Run them to validate a new cluster or storage system. Each drill reports the state it reads back afterwards.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.plans.ingest import ingest, ingestion_report, restore
from tillhouse.plans.queries import DEFAULT_SNAPSHOT_ID
from tillhouse.plans.refresh import DailyRefresh
from tillhouse.plans.run_record import RunOutput
from tillhouse.sources.locations import open_source, read_order_snapshots
from tillhouse.sources.warehouse import Warehouse


class _InjectedFailureError(Exception):
    """Raised to abort an attempt at the drill's chosen failure point."""


def ingest_all(
    spark: SparkSession, location: str, snapshot_id: str = DEFAULT_SNAPSHOT_ID
) -> DataFrame:
    """Ingest the six tables twice to exercise idempotency. The second run must add no rows."""
    source = open_source(spark, location, infer_schema=True)
    warehouse = Warehouse(spark)
    for _ in range(2):
        ingest(source, warehouse, snapshot_id)
    return ingestion_report(warehouse, snapshot_id)


def full_refresh_restart(
    spark: SparkSession,
    location: str,
    stop_after: tuple[str, str] = ("snapshot", "products"),
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Interrupt the daily run after the given layer and table, resume it, and report each output's attempt number."""

    def inject_failure(output: RunOutput) -> None:
        if (output.layer, output.table_name) == stop_after:
            raise _InjectedFailureError

    source = open_source(spark, location, infer_schema=True)
    warehouse = Warehouse(spark)
    with suppress(_InjectedFailureError):
        DailyRefresh(
            source, warehouse, snapshot_id, workers=1, on_output=inject_failure
        ).run()
    return DailyRefresh(source, warehouse, snapshot_id).run()


def parquet_snapshot(
    spark: SparkSession, location: str, snapshot_id: str = DEFAULT_SNAPSHOT_ID
) -> DataFrame:
    """Import earlier order snapshots, write the current one twice under the same id, and return totals per snapshot."""
    source = open_source(spark, location)
    snapshots = Warehouse(spark).snapshots("shop_orders")
    snapshots.import_copies(read_order_snapshots(source))
    for _ in range(2):
        snapshots.write(snapshot_id, source.read("shop_orders"))
    return (
        snapshots.read_all()
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("price_usd").alias("revenue"),
        )
    )


def snapshot_restore(
    spark: SparkSession, location: str, moment: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Restore a copy of the orders table to the given point in time and return its rows."""
    source = open_source(spark, location)
    warehouse = Warehouse(spark)
    warehouse.snapshots("shop_orders").import_copies(read_order_snapshots(source))
    warehouse.table("shop_orders").replace(source.read("shop_orders"))
    restore(warehouse, "shop_orders", moment)
    return warehouse.read("shop_orders")
