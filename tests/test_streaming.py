"""Streaming jobs must produce the same output regardless of batching, arrival order or restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_matches_definition,
    assert_matches_sql,
    parse_datetime,
    crash_before_publishing,
    collect_sorted_rows,
    write_shop,
)
from tests.messy_shop import generate_messy_tables
from tillhouse.definitions import sql_definition
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.streaming import queries
from tillhouse.streaming.visits import Visits

VIEWS = ["website_pageviews"]
# (job, streaming source tables, last table the job writes)
JOBS = [
    (queries.stream_pageview_dedupe, VIEWS, "clean_pageviews"),
    (queries.stream_hourly_funnel, VIEWS, "hourly_funnel_sessions"),
    (queries.stream_visits, VIEWS, "visits"),
    (queries.stream_cart_abandonment, VIEWS, "abandoned_carts"),
    (queries.stream_daily_orders, ["shop_orders"], "mart_daily_orders"),
    (
        queries.stream_session_orders,
        ["shop_orders", "website_sessions"],
        "session_orders",
    ),
    (queries.stream_refund_alerts, ["order_item_refunds"], "refund_alerts"),
]


def write_input_batch(folder, table, rows):
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    file_index = len(list((folder / f"{table}.parquet").iterdir()))
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"{table}.parquet" / f"{file_index}.parquet",
    )
    return str(folder)


def make_pageview_rows(*entries):
    return [
        (view_id, parse_datetime(f"2024-01-{time}"), 1, url)
        for view_id, (time, url) in enumerate(entries)
    ]


@pytest.mark.parametrize("job", [job for job, _, _ in JOBS])
def test_streaming_output_matches_sql_definition(spark, any_shop, job):
    assert_matches_definition(spark, job, any_shop)


@pytest.mark.parametrize("arrival", ["shuffled", "by time"])
@pytest.mark.parametrize(("job", "streamed", "written_last"), JOBS)
def test_output_is_unaffected_by_batching_restarts_and_crashes(
    spark, messy_shop, warehouse, tmp_path, job, streamed, written_last, arrival
):
    tables, input_dir = generate_messy_tables(1), tmp_path / "feed"
    for static_table in ("products", "order_items"):
        write_input_batch(input_dir, static_table, tables[static_table])
    if arrival == "by time":
        tables = {
            table: sorted(tables[table], key=lambda row: str(row[1]))
            for table in streamed
        }
    for start, end in ((0, 0.4), (0.4, 0.4), (0.4, 0.98), (0.98, 1)):
        for table in streamed:
            write_input_batch(
                input_dir,
                table,
                tables[table][
                    int(start * len(tables[table])) : int(end * len(tables[table]))
                ],
            )
        if end == 0.98:
            with crash_before_publishing(written_last):
                job(spark, str(input_dir), warehouse.location)
        result = job(spark, str(input_dir), warehouse.location)
    assert_matches_sql(result, sql_definition(job.__name__), messy_shop)


@pytest.mark.parametrize("job", [job for job, _, _ in JOBS])
def test_replaying_uncommitted_batch_is_idempotent(spark, messy_shop, tmp_path, job):
    job(spark, messy_shop, str(tmp_path))
    for commit_file in tmp_path.glob("streams/*/commits/*"):
        commit_file.unlink()
    assert_matches_sql(
        job(spark, messy_shop, str(tmp_path)), sql_definition(job.__name__), messy_shop
    )


@pytest.mark.parametrize(("job", "streamed", "written_last"), JOBS)
def test_job_can_start_before_input_files_exist(
    spark, messy_shop, warehouse, tmp_path, job, streamed, written_last
):
    tables = generate_messy_tables(1)
    input_dir = tmp_path / "feed"
    for static_table in ("products", "order_items"):
        write_input_batch(input_dir, static_table, tables[static_table])
    assert job(spark, str(input_dir), warehouse.location).isEmpty()
    assert warehouse.read(written_last).isEmpty()
    for table in streamed:
        write_input_batch(input_dir, table, tables[table])
    assert_matches_sql(
        job(spark, str(input_dir), warehouse.location),
        sql_definition(job.__name__),
        messy_shop,
    )


def test_pageviews_without_id_or_timestamp_are_quarantined(
    spark, messy_shop, warehouse
):
    queries.stream_pageview_dedupe(spark, messy_shop, warehouse.location)
    invalid_rows_sql = (
        "FROM website_pageviews WHERE website_pageview_id IS NULL OR created_at IS NULL"
    )
    assert_matches_sql(
        warehouse.read("quarantine_pageviews"), invalid_rows_sql, messy_shop
    )


def test_running_query_merges_two_visits_on_late_pageview(spark, warehouse, tmp_path):
    input_dir = write_input_batch(
        tmp_path / "feed",
        "website_pageviews",
        make_pageview_rows(("01 10:00", "/a"), ("01 11:00", "/b")),
    )
    job = Visits(warehouse)
    query = job.start(
        ParquetFolder(spark, input_dir).stream("website_pageviews"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        late_dir = write_input_batch(
            tmp_path / "late",
            "website_pageviews",
            make_pageview_rows(("01 10:30", "/c")),
        )
        (tmp_path / late_dir / "website_pageviews.parquet/0.parquet").rename(
            f"{input_dir}/website_pageviews.parquet/1.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (
            1,
            parse_datetime("2024-01-01 10:00"),
            parse_datetime("2024-01-01 11:00"),
            3,
            False,
        )
    ]


def test_later_pageviews_update_recover_and_retract_abandoned_cart(
    spark, warehouse, tmp_path
):
    def process_batch(*entries):
        input_dir = write_input_batch(
            tmp_path / "feed", "website_pageviews", make_pageview_rows(*entries)
        )
        return [
            row[2:]
            for row in collect_sorted_rows(
                queries.stream_cart_abandonment(spark, input_dir, warehouse.location)
            )
        ]

    assert process_batch(("01 10:20", "/cart")) == [("cart", False)]
    assert process_batch(("01 11:20", "/shipping"), ("01 11:20:01", "/billing")) == [
        ("shipping", False)
    ]
    assert process_batch(("30 09:00", "/thank-you-for-your-order")) == [
        ("shipping", True)
    ]
    assert process_batch(("01 10:20", "/thank-you-for-your-order")) == []


@pytest.mark.parametrize(
    "job", [queries.stream_visits, queries.stream_cart_abandonment]
)
def test_very_late_pageview_and_crawler_order_skip_intermediate_partitions(
    spark, tmp_path, job
):
    purchase_url = "/thank-you-for-your-order"
    history = [
        (month, parse_datetime(f"2024-{month:02}-15 10:00"), 1, "/cart")
        for month in range(1, 10)
    ]
    history += [
        (20, parse_datetime("2024-08-20 10:00"), 1, purchase_url),
        (21, parse_datetime("2024-01-15 10:00"), 2, "/cart"),
    ]
    batch = [
        (30, parse_datetime("2024-01-15 10:10"), 2, "/shipping"),
        (31, parse_datetime("2024-01-15 10:05"), 1, "/billing"),
    ]
    batch.append((32, parse_datetime("2024-09-20 10:00"), 1, purchase_url))
    job(
        spark,
        write_input_batch(tmp_path / "feed", "website_pageviews", history),
        str(tmp_path / "warehouse"),
    )

    # Temporarily corrupt the intermediate monthly partitions so the batch fails if it reads them.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("warehouse/**/period=2024-0[2-7]-01/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    job(
        spark,
        write_input_batch(tmp_path / "feed", "website_pageviews", batch),
        str(tmp_path / "warehouse"),
    )
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) >= 6
    result = job(spark, str(tmp_path / "feed"), str(tmp_path / "warehouse"))
    full_dataset = write_shop(tmp_path / "whole", website_pageviews=history + batch)
    assert_matches_sql(result, sql_definition(job.__name__), full_dataset)


def test_late_pageview_merges_into_multi_day_visit(spark, warehouse, tmp_path):
    long_visit = [
        (n, parse_datetime("2024-01-29") + timedelta(minutes=25 * n), 1, "/a")
        for n in range(400)
    ]
    for rows in (
        long_visit,
        make_pageview_rows(("28 23:45", "/b")),
        make_pageview_rows(("30 12:01", "/c")),
    ):
        visits = queries.stream_visits(
            spark,
            write_input_batch(tmp_path / "feed", "website_pageviews", rows),
            warehouse.location,
        )
    assert collect_sorted_rows(visits) == [
        (1, parse_datetime("2024-01-28 23:45"), long_visit[-1][1], 402, False)
    ]
