"""Test operators against brute-force results, with thresholds low enough to run the hot-key and large-data paths."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.distinct import (
    distinct_counts,
    build_id_bitmaps,
    join_bitmaps,
    find_duplicate_candidates,
)
from tillhouse.operators.markov import hitting_probabilities
from tillhouse.operators.ordering import exact_quantiles, with_preceding_aggregate
from tillhouse.operators.reports import create_literal_df
from tillhouse.operators.sequences import (
    SLICE_COLUMN,
    split_long_sequences,
    with_next_value,
)


@pytest.fixture
def scattered(spark):
    """A Spark session with AQE partition coalescing disabled, so even tiny shuffles span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_join_lookup_matches_plain_join(scattered, how, broadcast_bytes):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    keys = [7] * 100 + [None] * 50 + [99] * 40 + list(range(30))
    df = create_literal_df(scattered, enumerate(keys), "n long, key long")
    lookup = create_literal_df(
        scattered,
        [(key, f"for {key}") for key in (None, *range(20))],
        "key long, value string",
    )
    for right_df in (lookup, lookup.where("key < 0")):
        assert_rows_equal(
            joins.join_lookup(df, right_df, ["key"], how),
            collect_sorted_rows(df.join(right_df, "key", how)),
        )


def test_join_lookup_scans_input_once_and_splits_hot_key(scattered, capsys):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        scattered.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = scattered.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") - 55_000, F.lit(0))
    )
    lookup = (
        scattered.range(9_999).groupBy(F.floor(F.col("id") / 2).alias("key")).count()
    )
    totals = (
        joins.join_lookup(df, lookup, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert len(totals.collect()) == 5_000
    totals.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "skew=true" in final_plan
    assert final_plan.count("Range (0, 60000") == 1


def test_outlier_id_does_not_widen_pushed_down_range_filters(spark, tmp_path, capsys):
    spark.range(-5, 100_000).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    new_ids = create_literal_df(
        spark, [(-3,), (None,), (99_990,), (99_992,), (99_992,)], "id long"
    )
    matched_df = joins.filter_by_ids(stored_df, new_ids, "id")
    assert collect_sorted_rows(matched_df) == [(-3,), (99_990,), (99_992,)]
    matched_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,99990),LessThanOrEqual(id,99992))"
        in capsys.readouterr().out
    )
    extreme_ids = create_literal_df(spark, [(-(2**63),), (7,), (2**63 - 1,)], "id long")
    assert collect_sorted_rows(joins.filter_by_ids(stored_df, extreme_ids, "id")) == [
        (7,)
    ]


def test_bitmaps_count_dense_sparse_and_extreme_ids_exactly(scattered):
    rng = random.Random(8)
    ids = [
        *range(-200, 200),
        *[rng.getrandbits(63) for _ in range(99)],
        None,
        -(2**63),
        2**63 - 1,
    ]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(ids), rng.choice(ids[:9]))
        for _ in range(600)
    ]
    df = create_literal_df(
        scattered, [*rows, ("no ids", None, None)], "g string, x long, y long"
    ).repartition(3)
    expected_df = df.groupBy("g").agg(
        F.count_distinct("x"), F.count_distinct("y"), F.sum("y")
    )
    assert_rows_equal(
        distinct_counts(df, ["g"], {"xs": "x", "ys": "y"}, {"total": F.col("y")}),
        collect_sorted_rows(expected_df),
    )

    details = create_literal_df(
        scattered, [(x, str(x)) for x in ids[::2]], "x long, text string"
    )
    joined = join_bitmaps(build_id_bitmaps(df, ["g"], "x"), details, "x").dropna(
        subset=["x"]
    )
    assert_rows_equal(
        joined,
        collect_sorted_rows(df.join(details, "x").select("g", "x", "text").distinct()),
    )

    def collect_duplicate_counts(input_df):
        return collect_sorted_rows(
            input_df.groupBy("x").count().where("x IS NOT NULL AND count > 1")
        )

    assert collect_duplicate_counts(
        find_duplicate_candidates(df, "x")
    ) == collect_duplicate_counts(df)


def test_full_outer_join_matches_null_keys(spark):
    left = create_literal_df(spark, [(None, 1), (1, 2)], "key long, a long")
    right = create_literal_df(spark, [(None, 3), (2, 4)], "key long, b long")
    assert collect_sorted_rows(joins.full_outer_join(["key"], left, right)) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


@pytest.mark.parametrize("spread_seconds", [0, 3, 10**8])
@pytest.mark.parametrize("limit", [0, 20, 10**6])
def test_with_next_value_finds_next_non_null_value(scattered, spread_seconds, limit):
    rng = random.Random(spread_seconds)
    events = sorted(
        (
            rng.choice([0, 0, rng.randrange(30)]),
            datetime(2024, 1, 1) + timedelta(seconds=rng.randint(0, spread_seconds)),
            event_id,
            rng.choice([event_id, None, None, None]),
        )
        for event_id in range(300)
    )
    expected = [
        (
            *event,
            next(
                (
                    e[3]
                    for e in events[n + 1 :]
                    if e[0] == event[0] and e[3] is not None
                ),
                None,
            ),
        )
        for n, event in enumerate(events)
    ]
    df = create_literal_df(
        scattered,
        events + events[::3],
        "key long, time timestamp_ntz, tie long, value long",
    )
    assert_rows_equal(
        with_next_value(
            df, ["key"], [F.col("time"), F.col("tie")], F.col("value"), limit
        ),
        expected,
    )


@pytest.mark.parametrize("seconds_apart", [0, 0.01, 600])
def test_long_sequence_is_split_into_small_slices_at_any_density(
    scattered, seconds_apart
):
    event_time = F.expr(
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 1 SECOND * id * {seconds_apart}"
    )
    events = scattered.range(40_100).withColumns(
        {"key": F.greatest(F.col("id") - 39_999, F.lit(0)), "time": event_time}
    )
    short_df, long_df = split_long_sequences(
        events, ["key"], [F.col("time"), F.col("id")]
    )
    num_slices, max_slice_size = (
        long_df.groupBy(SLICE_COLUMN).count().agg(F.count("*"), F.max("count")).first()
    )
    assert short_df.count() == 100
    assert max_slice_size <= 200
    assert num_slices <= 216


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, int.__add__), (F.max, max)])
def test_with_preceding_aggregate_accumulates_across_range_partitions(
    scattered, aggregate, combine
):
    rng, rows, expected = random.Random(2), [], []
    for group, size in (("big", 400), ("small", 3), (None, 50)):
        group_rows = [
            (group, position, rng.randrange(-50, 1000)) for position in range(size)
        ]
        rows += group_rows
        running_values = [None, *accumulate((row[2] for row in group_rows), combine)]
        expected += [
            (*row, preceding) for row, preceding in zip(group_rows, running_values)
        ]
    df = create_literal_df(
        scattered, rng.sample(rows, len(rows)), "g string, position long, value long"
    )
    assert_rows_equal(
        with_preceding_aggregate(df, ["g"], "position", "value", aggregate), expected
    )


def test_exact_quantiles_interpolate_like_numpy(scattered):
    rng = random.Random(3)
    groups = {
        "one": [4],
        "two": [1, 2],
        "tied": [5] * 90 + [6] * 10,
        "wide": rng.choices(range(999), k=501),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    quantiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    assert_rows_equal(
        exact_quantiles(
            create_literal_df(scattered, rows, "g string, value long"),
            ["g"],
            "value",
            quantiles,
        ),
        [
            (name, len(v), np.mean(v), *np.quantile(v, list(quantiles.values())))
            for name, v in groups.items()
        ],
    )


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    hub = list(range(1000, 1200))
    cycle = [2**63 - 1, -(2**63), -5]
    paths = (chain, range(5000, 5300), [500, 501])
    edges = [
        *[edge for path in paths for edge in pairwise(path)],
        *pairwise(cycle * 2),
        (9, None),
    ]
    edges += [(hub[-1], node) for node in hub]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (*paths, hub, cycle)
        for node in nodes
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a long, b long")),
        expected,
    )


def test_hitting_probabilities_match_exact_limits(spark):
    page_chain = [f"page {i}" for i in range(3_500)]
    transitions = [
        # A random walk cycles between these two high-traffic pages about a million times.
        ("left", "right", 1_000_000),
        ("left", "left", 5_000_000),
        ("left", page_chain[0], 1),
        ("right", "left", 1_000_000),
        ("right", None, 1),
        *[
            (state, next_state, 1)
            for state, next_state in pairwise([*page_chain, "goal"])
        ],
        ("goal", "dead end", 50),
        ("dead end", None, 50),
        ("fork", "other fork", 1),
        ("fork", "goal", 1),
        ("other fork", "fork", 1),
        ("other fork", "dead end", 9),
        # One scraper cycles 100 times between two low-traffic pages; another never exits its two-page cycle.
        ("ping", "pong", 100),
        ("ping", "goal", 1),
        ("pong", "ping", 100),
        ("pong", None, 1),
        ("trap", "other trap", 3),
        ("other trap", "trap", 3),
    ]
    left_probability = 1_000_001 / 2_000_001
    expected = {
        "left": left_probability,
        "right": 1 - left_probability,
        "fork": 10 / 19,
        "other fork": 1 / 19,
        "dead end": 0.0,
    }
    expected |= {"ping": 101 / 201, "pong": 100 / 201, "trap": 0.0, "other trap": 0.0}
    df = create_literal_df(
        spark, transitions, "state string, next_state string, moves long"
    )
    probabilities = hitting_probabilities(df, "goal")
    assert_rows_equal(
        probabilities, (expected | dict.fromkeys(page_chain, 1.0)).items()
    )
    assert dict(collect_sorted_rows(probabilities))["dead end"] == 0
