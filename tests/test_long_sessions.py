"""Skew tests for session reports: no task holds all of a crawler's pageviews, or a share that grows with the table."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, parse_datetime, make_df
from tillhouse.analyses import funnel, pages
from tillhouse.models import staging
from tillhouse.operators import joins, sequences

ROUND_TRIPS = sequences.MAX_SEQUENCE_ROWS // 2 + 1


@pytest.fixture
def crawl(spark):
    """One crawler session alternating between two pages at one-second intervals, with its first views duplicated."""
    views = [
        (
            n,
            parse_datetime("2024-01-01") + timedelta(seconds=n),
            1,
            ("/home", "/products")[n % 2],
        )
        for n in range(2 * ROUND_TRIPS)
    ]
    return staging.stage_pageviews(
        make_df(spark, "website_pageviews", views + views[:9])
    )


@pytest.fixture
def spread_by(monkeypatch, capsys):
    """Capture the hash-partitioning columns used to deduplicate the events of long sequences."""
    columns = set()
    materialize = sequences.materialize

    def materialize_spy(df):
        df.explain()
        for keys in re.findall(r"hashpartitioning\((.*)\)", capsys.readouterr().out):
            columns.update(re.findall(r"(\w+)#", keys))
        return materialize(df)

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    return columns


@pytest.fixture
def no_broadcasts(spark):
    """A Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_alternating_sessions(spark, lengths):
    """Build sessions of the given lengths, alternating between two pages every second, in four partitions."""
    views = [
        (
            n,
            parse_datetime("2024-01-01") + timedelta(seconds=n),
            session_id,
            ("/home", "/cart")[n % 2],
        )
        for session_id, length in enumerate(lengths)
        for n in range(length)
    ]
    return staging.stage_pageviews(
        make_df(spark, "website_pageviews", views).repartition(4)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_long_sequence_is_distributed_regardless_of_broadcast_threshold(
    spark, spread_by, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    events = session.range(60).select(
        F.floor(F.col("id") / 55).alias("key"), (F.col("id") % 50).alias("time")
    )
    short_df, long_df = sequences.split_long_sequences(
        events, ["key"], [F.col("time")], limit=10
    )
    assert (short_df.count(), long_df.count()) == (5, 50)
    assert "time" in spread_by


def test_short_sequence_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_TASK_EVENTS", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    short_df, _ = sequences.split_long_sequences(
        spark.range(10 * num_partitions), ["id"], []
    )
    assert short_df.rdd.getNumPartitions() == num_partitions


def test_conversion_probabilities_distributes_crawler_session(crawl, spread_by):
    assert_rows_equal(
        pages.conversion_probabilities(crawl),
        [("/home", ROUND_TRIPS, 0.0), ("/products", ROUND_TRIPS, 0.0)],
    )
    assert "created_at" in spread_by


def test_top_paths_distributes_crawler_session(spark, crawl, spread_by):
    visits = make_df(
        spark,
        "website_pageviews",
        [
            (0, parse_datetime("2024-01-01"), session_id, "/home")
            for session_id in (2, 3)
        ],
    )
    orders = staging.stage_orders(
        make_df(spark, "shop_orders", [{"website_session_id": 2}])
    )
    paths = pages.top_paths(crawl.unionByName(staging.stage_pageviews(visits)), orders)
    assert_rows_equal(paths, [("landing", 1, 2, 1, 2 / 3)])
    assert "created_at" in spread_by


def test_transitions_distributes_crawler_session(crawl, spread_by):
    expected = [
        ("/home", "/products", ROUND_TRIPS),
        ("/products", "/home", ROUND_TRIPS - 1),
        ("/products", None, 1),
    ]
    assert_rows_equal(
        pages.transitions(crawl).select("from_url", "to_url", "transitions"), expected
    )
    assert "created_at" in spread_by


def test_step_timing_distributes_crawler_session(crawl, spread_by):
    expected = [
        (1, 1, None),
        (2, 1, 1.0),
        *[(step_no, 0, None) for step_no in range(3, 8)],
    ]
    assert_rows_equal(
        funnel.step_timing(crawl).select("step_no", "sessions", "avg_seconds"), expected
    )
    assert "created_at" in spread_by


def test_transitions_session_length_lookup_avoids_partition_skew(
    no_broadcasts, monkeypatch
):
    partition_sizes = []
    regenerated = sequences.regenerated

    def regenerated_spy(df):
        partition_sizes.extend(
            row_count
            for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return regenerated(df)

    monkeypatch.setattr(sequences, "regenerated", regenerated_spy)
    report = pages.transitions(
        make_alternating_sessions(no_broadcasts, [78, 2]), limit=10
    )
    expected = [
        ("/home", "/cart", 40, 1.0, 1.0),
        ("/cart", "/home", 38, 0.95, 1.0),
        ("/cart", None, 2, 0.05, None),
    ]
    assert_rows_equal(report, expected)
    assert sum(partition_sizes) == 78
    assert max(partition_sizes) < 39


@pytest.mark.parametrize("most_keys", [1, 2])
def test_hot_keys_are_broadcast_only_within_key_limit(
    no_broadcasts, monkeypatch, capsys, most_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", most_keys)
    hot_keys = no_broadcasts.range(2).withColumn("length", F.col("id") + 20)
    joined = joins.join_hot_keys(no_broadcasts.range(3), hot_keys, ["id"], "left")
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (most_keys == 2)
    assert_rows_equal(joined, [(0, 20), (1, 21), (2, None)])


def test_top_paths_filters_crawler_steps_before_shuffling_by_session(
    no_broadcasts, monkeypatch, capsys
):
    routes_of_long_sessions = pages._routes_of_long_sessions

    def explain_routes(*args):
        routes, singletons = routes_of_long_sessions(*args)
        routes.explain()
        return routes, singletons

    monkeypatch.setattr(pages, "_routes_of_long_sessions", explain_routes)
    orders = staging.stage_orders(
        make_df(
            no_broadcasts, "shop_orders", [{"website_session_id": n} for n in (1, 3, 4)]
        )
    )
    paths = pages.top_paths(
        make_alternating_sessions(no_broadcasts, [78, 12, 12, 2, 2]), orders, limit=10
    )
    assert_rows_equal(
        paths,
        [
            ("landing>cart", 1, 2, 2, 0.4),
            (">".join(["landing", "cart"] * 6), 2, 2, 1, 0.4),
        ],
    )
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]
