"""Incremental mart updates that rebuild only the days or months affected by new data.

Distinct counts are not additive, so each affected period is recomputed from raw rows with the same code as
a full build. Raw tables that receive deliveries are partitioned by date, so only that period's rows are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.history.versions import diff_rows
from tillhouse.models import marts
from tillhouse.models.shop import Shop
from tillhouse.models.staging import stage_orders
from tillhouse.operators.joins import join_lookup, filter_by_ids
from tillhouse.operators.reports import create_literal_df
from tillhouse.operators.reuse import stored
from tillhouse.schemas import SESSION_ID, SOURCE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_lines
from tillhouse.sources.dated import (
    DatePartitionedTable,
    Days,
    collect_days,
    date_filter,
    expand_months_to_days,
)
from tillhouse.sources.tables import Batch, StoredTable
from tillhouse.sources.warehouse import Warehouse, WarehouseConflictError

# The column in each mart that identifies a row's day or month.
PERIOD_COLUMNS = {
    "mart_daily_orders": "order_date",
    "mart_product_items": "item_month",
    "mart_traffic_summary": "session_month",
}
MART_SOURCES = {
    "mart_daily_orders": ("shop_orders", "products"),
    "mart_product_items": ("order_items", "order_item_refunds", "products"),
    "mart_traffic_summary": ("website_sessions", "shop_orders"),
}
QUARANTINE_TABLE = "quarantine_delivered_lines"

_DELIVERIES = "deliveries"
_LEDGER_TABLE = "delivered_files"
_FILE_KEY = ["source_table", "file_name"]


def get_partitioned_table(warehouse: Warehouse, table: str) -> DatePartitionedTable:
    """Return a mart partitioned by its period column, or a raw table partitioned by ``created_at``."""
    if table in PERIOD_COLUMNS:
        return warehouse.summary_table(table, PERIOD_COLUMNS[table])
    return warehouse.dated_table(table, "created_at")


def update_daily_orders(
    warehouse: Warehouse, previous_orders: DataFrame, shop: Shop
) -> Days:
    """Update a sales mart built from ``previous_orders`` to match the current orders. Return the changed days.

    Days changed by the previous update are also rebuilt, since those changes may have been reverted.
    """
    changed_days = collect_days(
        stage_orders(diff_rows(previous_orders, shop.raw("shop_orders"))), "order_date"
    )
    state_table = warehouse.table("changed_order_days")
    days_to_rebuild = changed_days | (
        collect_days(state_table.read(), "order_date")
        if state_table.exists()
        else set()
    )

    def save_pending_days(days: Days) -> None:
        state_table.replace(
            create_literal_df(
                warehouse.spark, [(day,) for day in days], "order_date date"
            ).coalesce(1)
        )

    save_pending_days(days_to_rebuild)
    rebuilt_df = marts.daily_orders(
        shop.orders.where(date_filter("order_date", days_to_rebuild)), shop.products
    )
    get_partitioned_table(warehouse, "mart_daily_orders").replace_days(
        rebuilt_df, days_to_rebuild
    )
    if days_to_rebuild != changed_days:
        save_pending_days(changed_days)
    return changed_days


def ingest_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Sequence[str] = SOURCE_TABLES,
    streamed: bool = False,
) -> dict[str, Days]:
    """Append new files to the given tables and update existing marts. Return the rebuilt periods for each mart.

    A single ledger tracks both batch and ``streamed`` files by name and content. New lines are first staged as a
    numbered batch. If the job is interrupted, the next call completes that batch before processing its own input,
    so every file is loaded exactly once. Appended rows include their ``file_name``.

    Each delivery lists all products, and a duplicate product doubles its revenue, so only new product ids are inserted.
    The exception is a warehouse with no marts and only streamed products, which mirrors the files as delivered.
    """
    require_mart_sources(warehouse)
    landing_table = warehouse.table("delivered_lines")
    ledger = warehouse.table(_LEDGER_TABLE)
    last_batch_id = landing_table.last_batch(_DELIVERIES)
    recovered_periods = {}
    if last_batch_id > ledger.last_batch(_DELIVERIES):
        recovered_periods = _load_batch(
            warehouse, landing_table.read(), Batch(_DELIVERIES, last_batch_id)
        )

    checked_lines = csv_lines.slimmed(
        csv_lines.check_lines(
            _filter_new_files(csv_lines.of_tables(lines, tables), ledger)
        )
    )
    checked_lines = checked_lines.select(
        *csv_lines.QUARANTINE_COLUMNS,
        "fields",
        "digest",
        F.lit(streamed).alias("streamed"),
    )
    if "products" in tables and not (streamed and _mirrors_stream(warehouse)):
        checked_lines = _drop_known_products(checked_lines, warehouse)
    batch = Batch(_DELIVERIES, last_batch_id + 1)
    landing_table.replace(checked_lines, batch)
    rebuilt_periods = _load_batch(warehouse, landing_table.read(), batch)
    return {
        mart: {*periods, *recovered_periods.get(mart, ())}
        for mart, periods in rebuilt_periods.items()
    }


def require_mart_sources(warehouse: Warehouse) -> None:
    """Raise if a mart's raw tables are missing, as rebuilding a period from new rows alone would lose earlier sales."""
    for mart in _list_existing_marts(warehouse):
        missing = [
            table for table in MART_SOURCES[mart] if not warehouse.table(table).exists()
        ]
        if missing:
            raise WarehouseConflictError(
                f"{mart} wasn't built from this warehouse, which lacks {', '.join(missing)}"
            )


def _list_existing_marts(warehouse: Warehouse) -> list[str]:
    return [mart for mart in PERIOD_COLUMNS if warehouse.table(mart).exists()]


def _filter_new_files(lines: DataFrame, ledger: StoredTable) -> DataFrame:
    """Return lines from files not in the ledger, deduplicating files by an added ``digest`` of name and content."""
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.concat_ws("/", *_FILE_KEY))
    digest = F.bit_xor(F.xxhash64(*_FILE_KEY, "line_no", "line_text")).alias("digest")
    files = (
        lines.groupBy("file_path")
        .agg(digest)
        .groupBy("digest")
        .agg(F.min("file_path").alias("file_path"))
    )
    if ledger.exists():
        files = files.join(ledger.read(), "digest", "left_anti")
    return join_lookup(lines, stored(files), ["file_path"])


def _mirrors_stream(warehouse: Warehouse) -> bool:
    if _list_existing_marts(warehouse):
        return False
    if not warehouse.table("products").exists():
        return True
    products = warehouse.read("products")
    all_from_files = (
        "file_name" in products.columns
        and products.where("file_name IS NULL").isEmpty()
    )
    return (
        all_from_files
        and warehouse.read(_LEDGER_TABLE)
        .where("source_table = 'products' AND NOT streamed")
        .isEmpty()
    )


def _drop_known_products(checked_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    is_valid_product = (F.col("source_table") == "products") & F.col("reason").isNull()
    product_lines = checked_lines.where(is_valid_product).withColumn(
        "product_id", F.get("fields", 0).try_cast("long")
    )
    new_products = product_lines.where(F.col("product_id").isNotNull())
    if warehouse.table("products").exists():
        new_products = new_products.join(
            Shop(warehouse).products, "product_id", "left_anti"
        )
    return checked_lines.where(~is_valid_product).unionByName(
        new_products.drop("product_id")
    )


def _load_batch(
    warehouse: Warehouse, checked_lines: DataFrame, batch: Batch
) -> dict[str, Days]:
    delivered_tables = csv_lines.tables_of(checked_lines)
    valid_dfs = {
        table: csv_lines.accepted_rows(checked_lines, table, "file_name")
        for table in SOURCE_TABLES
    }
    # limit(0) tells Spark that a table has no new rows, so it runs no job to find the affected periods.
    new = Shop(
        warehouse,
        tables={
            table: df if table in delivered_tables else df.limit(0)
            for table, df in valid_dfs.items()
        },
    )

    def update_mart(mart: str) -> tuple[str, Days]:
        rebuilt_df, periods = _MART_REBUILDERS[mart](warehouse, new)
        get_partitioned_table(warehouse, mart).replace_days(rebuilt_df, periods, batch)
        return mart, periods

    warehouse.table(QUARANTINE_TABLE).append(
        csv_lines.rejected_lines(checked_lines), batch
    )
    warehouse.append_raw({table: valid_dfs[table] for table in delivered_tables}, batch)
    rebuilt_periods = run_concurrently(
        warehouse.spark, update_mart, _list_existing_marts(warehouse)
    )
    warehouse.table(_LEDGER_TABLE).append(
        checked_lines.select(*_FILE_KEY, "digest", "streamed").distinct(), batch
    )
    return dict(rebuilt_periods)


def _rebuild_sales_days(warehouse: Warehouse, new: Shop) -> tuple[DataFrame, Days]:
    """Recompute days with new orders, or with orders that get their product name from a late-arriving product."""
    new_products = new.products.withColumnRenamed("product_id", "primary_product_id")
    affected_orders = filter_by_ids(
        Shop(warehouse).orders, new_products, "primary_product_id"
    )
    days = collect_days(new.orders, "order_date") | collect_days(
        affected_orders, "order_date"
    )
    shop = _prune_shop_to_days(warehouse, "shop_orders", days)
    return (
        marts.daily_orders(
            shop.orders.where(date_filter("order_date", days)), shop.products
        ),
        days,
    )


def _rebuild_product_months(warehouse: Warehouse, new: Shop) -> tuple[DataFrame, Days]:
    """Recompute months with new items or refunds, refunds of late-arriving items, or items of late-arriving products."""
    full_shop = Shop(warehouse)
    affected_items = new.items.unionByName(
        filter_by_ids(full_shop.items, new.products, "product_id")
    )
    affected_refunds = new.refunds.unionByName(
        filter_by_ids(full_shop.refunds, new.items, "order_item_id")
    )
    months = collect_days(affected_items, "item_month") | collect_days(
        affected_refunds, "refund_month"
    )
    items = _prune_shop_to_days(
        warehouse, "order_items", expand_months_to_days(months)
    ).items.where(date_filter("item_month", months))
    refunds = _prune_shop_to_days(
        warehouse, "order_item_refunds", expand_months_to_days(months)
    ).refunds
    refunds = refunds.where(date_filter("refund_month", months))
    return (
        marts.product_items(
            items,
            refunds,
            full_shop.products,
            filter_by_ids(full_shop.items, refunds, "order_item_id"),
        ),
        months,
    )


def _rebuild_traffic_months(warehouse: Warehouse, new: Shop) -> tuple[DataFrame, Days]:
    """Recompute months affected by new sessions or orders. An order is attributed to its session's month, however old."""
    full_shop = Shop(warehouse)
    months = collect_days(
        new.sessions.unionByName(
            filter_by_ids(full_shop.sessions, new.orders, SESSION_ID)
        ),
        "session_month",
    )
    sessions = _prune_shop_to_days(
        warehouse, "website_sessions", expand_months_to_days(months)
    ).sessions
    # Materialize the sessions: they are read four times, and filtering them may parse every timestamp in the table.
    required_cols = [SESSION_ID, "user_id", "session_month", *marts.TRAFFIC_SEGMENT]
    sessions = (
        stored(
            sessions.where(date_filter("session_month", months)).select(*required_cols)
        )
        if months
        else sessions.limit(0)
    )
    return (
        marts.traffic_summary(
            sessions, filter_by_ids(full_shop.orders, sessions, SESSION_ID)
        ),
        months,
    )


_MART_REBUILDERS = {
    "mart_daily_orders": _rebuild_sales_days,
    "mart_product_items": _rebuild_product_months,
    "mart_traffic_summary": _rebuild_traffic_months,
}


def _prune_shop_to_days(warehouse: Warehouse, table: str, days: Days) -> Shop:
    """Return a ``Shop`` over the warehouse with one raw table pruned to the partitions containing ``days``."""
    return Shop(
        warehouse,
        tables={table: get_partitioned_table(warehouse, table).read_around(days)},
    )
