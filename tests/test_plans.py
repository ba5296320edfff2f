from datetime import date, datetime
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_definition,
    assert_matches_sql,
    assert_rows_equal,
    parse_datetime,
    crash_before_publishing,
    make_df,
    collect_sorted_rows,
    write_files,
    write_shop,
)
from tillhouse.models.marts import MARTS
from tillhouse.models.shop import Shop
from tillhouse.plans import drills, incremental, queries
from tillhouse.plans.incremental import ingest_delivery
from tillhouse.plans.refresh import DailyRefresh
from tillhouse.quality.checks import QualityError
from tillhouse.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.streaming.queries import stream_daily_orders


def write_valid_shop(folder, price=10.0, **overrides):
    """Write a shop with one row per table that passes all quality checks unless the order price is negative."""
    created_at = "2024-01-05 10:00:00"
    tables = {
        "products": [(1, created_at, "Hare")],
        "website_sessions": [(1, created_at, 1, 0, None, None, None, "mobile", None)],
        "website_pageviews": [(1, parse_datetime(created_at), 1, "/home")],
        "shop_orders": [(1, created_at, 1, 1, 1, 1, price, 4.0)],
        "order_items": [(1, parse_datetime(created_at), 1, 1, 1, abs(price), 4.0)],
        "order_item_refunds": [(1, parse_datetime(created_at), 1, 1, 2.0)],
    }
    return write_shop(folder, **tables | overrides)


def write_delivery(folder, **lines_by_table):
    """Write one ``<table>.csv`` per table, containing a header and the given lines."""
    csv_files = {
        f"{table}.csv": "\n".join([",".join(SOURCE_SCHEMAS[table].names), *lines])
        for table, lines in lines_by_table.items()
    }
    return write_files(folder, csv_files)


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.location).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "job", [queries.full_refresh, drills.ingest_all, drills.full_refresh_restart]
)
def test_load_job_matches_sql_definition(spark, filled_shop, job):
    assert_matches_definition(spark, job, filled_shop)


@pytest.mark.parametrize(
    "job",
    [
        queries.build_models,
        queries.refresh_with_quarantine,
        queries.mart_daily_orders_incremental,
        queries.mart_traffic_incremental,
        queries.mart_product_items_incremental,
        drills.parquet_snapshot,
        drills.snapshot_restore,
    ],
)
def test_job_matches_sql_definition(spark, any_shop, job):
    assert_matches_definition(spark, job, any_shop)


def test_full_refresh_is_idempotent(spark, messy_shop, warehouse):
    first_run = collect_sorted_rows(
        queries.full_refresh(spark, messy_shop, warehouse.location)
    )
    assert (
        collect_sorted_rows(queries.full_refresh(spark, messy_shop, warehouse.location))
        == first_run
    )
    for table in SOURCE_TABLES:
        assert_matches_sql(warehouse.read(table), f"FROM {table}", messy_shop)
        assert_matches_sql(
            warehouse.snapshots(table).read_all().drop("snapshot_id"),
            f"FROM {table}",
            messy_shop,
        )
    assert warehouse.read("catalog").select("table_name").distinct().count() == 15


def test_failing_mart_keeps_previous_version_and_does_not_block_others(
    spark, tmp_path, warehouse
):
    queries.full_refresh(
        spark, write_valid_shop(tmp_path / "good"), warehouse.location, "20250101_0800"
    )
    report = queries.full_refresh(
        spark, write_valid_shop(tmp_path / "bad", price=-7.0), warehouse.location
    )
    assert collect_sorted_rows(report.where("NOT published")) == [
        ("mart", "mart_daily_orders", 1, 1, False)
    ]
    assert warehouse.read("mart_daily_orders").first().gross_revenue == 10
    assert warehouse.read("mart_product_items").first().item_gross_revenue == 7
    assert warehouse.snapshots("shop_orders").ids() == [
        "20250101_0800",
        "20250301_0800",
    ]


def test_empty_source_table_fails_run_without_overwriting_tables(
    spark, tmp_path, warehouse
):
    queries.full_refresh(spark, write_valid_shop(tmp_path / "good"), warehouse.location)
    with pytest.raises(QualityError, match="products is empty"):
        queries.full_refresh(
            spark,
            write_valid_shop(tmp_path / "bad", 99.0, products=[]),
            warehouse.location,
        )
    assert (
        warehouse.read("products").count()
        == warehouse.snapshots("products").read_all().count()
        == 1
    )
    assert warehouse.read("mart_daily_orders").first().gross_revenue == 10


@pytest.mark.parametrize(
    ("table", "redone"), [("products", 10), ("mart_product_items", 1), ("catalog", 0)]
)
def test_crashed_run_resumes_without_source_and_skips_completed_steps(
    spark, tmp_path, warehouse, table, redone
):
    with crash_before_publishing(table):
        DailyRefresh(
            ParquetFolder(spark, write_valid_shop(tmp_path / "shop")),
            warehouse,
            "today",
        ).run()
    mtimes_before = get_file_mtimes(warehouse)
    report = DailyRefresh(
        ParquetFolder(spark, str(tmp_path / "gone")), warehouse, "today"
    ).run()
    assert mtimes_before.items() <= get_file_mtimes(warehouse).items()
    assert report.where("row_count = 1 AND published").count() == 21
    assert report.where("attempt = 2").count() == redone
    assert set(warehouse.table_names()) == {*SOURCE_TABLES, *MARTS, "catalog"}


def test_restore_is_noop_before_earliest_snapshot(spark, messy_shop):
    restored = drills.snapshot_restore(spark, messy_shop, datetime(2020, 1, 1))
    assert_matches_sql(restored, "FROM shop_orders", messy_shop)


def test_quarantined_rows_are_stored_unchanged_with_first_failure_reason(
    spark, tmp_path, warehouse
):
    invalid_order = (2, "n/a", 1, 1, 1, 1, -5.0, 4.0)
    queries.refresh_with_quarantine(
        spark,
        write_valid_shop(tmp_path, shop_orders=[invalid_order] * 2),
        warehouse.location,
    )
    assert (
        collect_sorted_rows(warehouse.read("quarantine_shop_orders"))
        == [(*invalid_order, "bad_time")] * 2
    )


@pytest.mark.parametrize(
    "job", [queries.mart_daily_orders_incremental, queries.mart_traffic_incremental]
)
def test_incremental_mart_update_is_idempotent(spark, messy_shop, warehouse, job):
    first_run = collect_sorted_rows(
        job(spark, messy_shop, warehouse.location).drop("refreshed")
    )
    assert_rows_equal(
        job(spark, messy_shop, warehouse.location).drop("refreshed"), first_run
    )


def test_new_order_for_old_session_rebuilds_only_that_traffic_month(
    spark, tmp_path, warehouse
):
    sessions = [
        {"website_session_id": n, "created_at": f"2024-0{n}-05 10:00:00"}
        for n in (1, 2)
    ]
    queries.full_refresh(
        spark,
        write_valid_shop(tmp_path / "shop", website_sessions=sessions),
        warehouse.location,
    )
    line = ("new.csv", 2, "shop_orders", "2,2024-06-01 10:00:00,2,1,1,1,30.00,4.00")
    assert ingest_delivery(warehouse, make_df(spark, "export_lines", [line])) == {
        "mart_daily_orders": {date(2024, 6, 1)},
        "mart_product_items": set(),
        "mart_traffic_summary": {date(2024, 2, 1)},
    }
    assert collect_sorted_rows(
        warehouse.read("mart_traffic_summary").select("gross_revenue")
    ) == [(10.0,), (30.0,)]


def test_late_arriving_item_is_matched_to_previously_ingested_refund(
    spark, tmp_path, warehouse
):
    shop = write_valid_shop(
        tmp_path / "shop",
        order_item_refunds=[(1, parse_datetime("2024-01-20 10:00"), 2, 1, 3.0)],
    )
    queries.full_refresh(spark, shop, warehouse.location)
    line = ("late.csv", 2, "order_items", "2,2023-12-30 10:00:00,1,1,1,3.00,1.00")
    rebuilt = ingest_delivery(warehouse, make_df(spark, "export_lines", [line]))
    assert rebuilt["mart_product_items"] == {date(2023, 12, 1), date(2024, 1, 1)}
    refunds = warehouse.read("mart_product_items").select("item_month", "refund_amount")
    assert collect_sorted_rows(refunds) == [
        (date(2023, 12, 1), 0.0),
        (date(2024, 1, 1), 3.0),
    ]


def test_reverted_correction_propagates_to_daily_orders_mart(
    spark, tmp_path, warehouse
):
    snapshot = [("20250101_0800", 1, "2024-01-05 10:00:00", 1, 1, 1, 1, 10.0, 4.0)]
    for price in (25.0, 10.0):
        shop = write_valid_shop(
            tmp_path / f"at {price}", price, order_snapshots=snapshot
        )
        mart = queries.mart_daily_orders_incremental(spark, shop, warehouse.location)
        assert collect_sorted_rows(mart.select("gross_revenue", "refreshed")) == [
            (price, price != 10.0)
        ]


def test_path_traversal_in_snapshot_id_is_rejected_before_any_write(
    spark, tmp_path, warehouse
):
    with pytest.raises(ValueError, match="cannot name"):
        queries.full_refresh(
            spark,
            write_valid_shop(tmp_path / "shop"),
            warehouse.location,
            "../elsewhere",
        )
    assert get_file_mtimes(warehouse) == {}


def test_traffic_rebuild_materializes_sessions_of_affected_months(spark, warehouse):
    sessions = [
        {"website_session_id": month, "created_at": f"2024-0{month}-05 10:00:00"}
        for month in (1, 2)
    ]
    orders = make_df(
        spark,
        "shop_orders",
        [{"order_id": 1, "website_session_id": 2, "price_usd": 3.0}],
    )
    warehouse.replace("website_sessions", make_df(spark, "website_sessions", sessions))
    warehouse.replace("shop_orders", orders)
    increment = Shop(
        warehouse,
        tables={
            "website_sessions": make_df(spark, "website_sessions", []),
            "shop_orders": orders,
        },
    )
    rebuilt, _ = incremental._rebuild_traffic_months(warehouse, increment)
    assert not [path for path in rebuilt.inputFiles() if "/website_sessions/" in path]
    assert collect_sorted_rows(
        rebuilt.select("session_month", "sessions", "gross_revenue")
    ) == [(date(2024, 2, 1), 1, 3.0)]
