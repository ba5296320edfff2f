"""Funnel analysis from landing to purchase: conversion, drop-off and time between steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.sessions import with_outcome
from tillhouse.functions.labels import step_number
from tillhouse.functions.times import month_start, seconds_between
from tillhouse.models.staging import SESSION_DEFAULTS
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import full_outer_join, union_by_name
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.operators.sequences import (
    MAX_SEQUENCE_ROWS,
    SLICE_COLUMN,
    split_long_sequences,
)
from tillhouse.rules import FUNNEL_STEPS
from tillhouse.schemas import SESSION_ID

STEP_NUMBERS = range(1, len(FUNNEL_STEPS) + 1)


def compute_funnel_depths(pageviews: DataFrame) -> DataFrame:
    """Return the landing time and funnel ``depth`` of each session that viewed a landing page.

    Depth is the number of funnel steps viewed before the first missing step.
    """
    step_bitmask = F.bit_or(F.expr("shiftleft(1, step_no - 1)"))
    trailing_ones = F.bit_count(step_bitmask.bitwiseXOR(step_bitmask + 1)) - 1
    landed_at = F.min(F.when(F.col("step_no") == 1, F.col("created_at")))
    return (
        _filter_funnel_views(pageviews)
        .groupBy(SESSION_ID)
        .agg(landed_at.alias("landed_at"), trailing_ones.alias("depth"))
        .where("depth > 0")
    )


def conversion(pageviews: DataFrame) -> DataFrame:
    """Count the sessions that viewed each step and all earlier steps, in any order."""
    return _count_sessions_per_step(
        compute_funnel_depths(pageviews),
        group=[],
        share_of_landing=F.try_divide(
            "sessions", _sessions_at_step_offset(-F.col("index"))
        ),
        step_rate=F.try_divide("sessions", _sessions_at_step_offset(-1)),
    )


def monthly_trend(pageviews: DataFrame) -> DataFrame:
    """Compute :func:`conversion` by landing month, to show how each step's rate changes over time."""
    depths = compute_funnel_depths(pageviews).withColumn(
        "landing_month", month_start("landed_at")
    )
    return _count_sessions_per_step(
        depths,
        ["landing_month"],
        step_rate=F.try_divide("sessions", _sessions_at_step_offset(-1)),
    )


def drop_off(pageviews: DataFrame, raw_sessions: DataFrame) -> DataFrame:
    """Count the sessions that reach each step and those that drop off there, by device type.

    Takes raw sessions so that a row with a null device type doesn't mask the value in another row of the same session.
    """
    devices = raw_sessions.groupBy(SESSION_ID).agg(
        F.min("device_type").alias("device_type")
    )
    depths = compute_funnel_depths(pageviews).join(devices, SESSION_ID, "left")
    dropped = F.zeroifnull(F.col("sessions") - _sessions_at_step_offset(1))
    return _count_sessions_per_step(
        depths.fillna(SESSION_DEFAULTS["device_type"]),
        group=["device_type"],
        dropped=dropped,
        drop_off_rate=F.try_divide(dropped, "sessions"),
    )


def step_timing(pageviews: DataFrame, limit: int = MAX_SEQUENCE_ROWS) -> DataFrame:
    """Count the sessions that reach each step in funnel order and summarize the seconds since the previous step."""
    views = filter_not_null(_filter_funnel_views(pageviews), "created_at")
    sort_keys = [F.col("created_at"), F.col("step_no")]
    short_views, long_views = split_long_sequences(
        views, [SESSION_ID], sort_keys, limit, census=pageviews
    )
    # Process short sessions separately so they keep their partitioning and avoid a second shuffle.
    step_arrivals = union_by_name(
        _compute_step_arrivals(df, [SESSION_ID], F.lit(1))
        for df in (short_views, _filter_candidate_arrivals(long_views))
    )

    def seconds_since_previous_step(arrival: Column, index: Column) -> Column:
        return seconds_between(
            F.get("arrivals", F.greatest(index - 1, F.lit(0))), arrival
        )

    durations = step_arrivals.select(
        F.posexplode(F.transform("arrivals", seconds_since_previous_step)).alias(
            "index", "seconds"
        )
    )
    timings = exact_quantiles(
        durations, ["index"], "seconds", {"median": 0.5, "p90": 0.9}
    )
    all_steps = pageviews.sparkSession.range(
        0, len(FUNNEL_STEPS), numPartitions=1
    ).toDF("index")
    metric_aliases = {
        "mean": "avg_seconds",
        "median": "median_seconds",
        "p90": "p90_seconds",
    }
    return full_outer_join(["index"], all_steps, timings).select(
        *_step_columns(),
        F.zeroifnull("observations").alias("sessions"),
        *[
            F.when(F.col("index") > 0, F.col(metric)).alias(name)
            for metric, name in metric_aliases.items()
        ],
    )


def product_pages(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the sessions that viewed each product page, continued to the cart, and ordered, by month."""
    is_cart = F.col("funnel_step") == "cart"
    product_views = (
        filter_not_null(pageviews, SESSION_ID, "created_at")
        .where(F.col("funnel_step").isin("product_detail", "cart"))
        .groupBy(SESSION_ID, "pageview_url")
        .agg(
            F.min(F.when(~is_cart, F.col("created_at"))).alias("seen_at"),
            F.max(F.when(is_cart, F.col("created_at"))).alias("cart_at"),
        )
        .withColumn(
            "carted",
            F.max("cart_at").over(Window.partitionBy(SESSION_ID)) >= F.col("seen_at"),
        )
        .where(F.col("seen_at").isNotNull())
    )
    return (
        with_outcome(product_views, orders)
        .groupBy(month_start("seen_at").alias("pageview_month"), "pageview_url")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("carted").alias("carted"),
            F.count_if("converted").alias("ordered"),
        )
        .withColumn("cart_rate", F.col("carted") / F.col("sessions"))
        .withColumn("order_rate", F.col("ordered") / F.col("sessions"))
    )


def _filter_funnel_views(pageviews: DataFrame) -> DataFrame:
    numbered_views = pageviews.select(
        SESSION_ID, "created_at", step_number(F.col("funnel_step")).alias("step_no")
    )
    return filter_not_null(numbered_views, SESSION_ID, "step_no")


def _step_columns() -> list[Column]:
    """Return the step number and step name columns, derived from the zero-based funnel ``index``."""
    step_name = F.get(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("index").cast("int"))
    return [
        (F.col("index") + 1).cast("long").alias("step_no"),
        step_name.alias("funnel_step"),
    ]


def _count_sessions_per_step(
    depths: DataFrame, group: Sequence[str], **metrics: Column
) -> DataFrame:
    """Count ``sessions`` per group and step, and add the given ``metrics``.

    Metrics may reference ``sessions`` and :func:`_sessions_at_step_offset`.
    """
    step_counts = F.array(
        *[F.count_if(F.col("depth") >= step_no) for step_no in STEP_NUMBERS]
    )
    return (
        depths.groupBy(*group)
        .agg(step_counts.alias("reaching"))
        .select("*", F.posexplode("reaching").alias("index", "sessions"))
        .select(
            *group,
            *_step_columns(),
            "sessions",
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )


def _sessions_at_step_offset(offset: Column | int) -> Column:
    """Return the session count ``offset`` steps from the current row's step, or null if out of range."""
    return F.get("reaching", F.col("index") + offset)


def _compute_step_arrivals(
    views: DataFrame, keys: Sequence[str], first_step: Column
) -> DataFrame:
    """Compute ``arrivals`` per key: the timestamps at which it reached consecutive steps, starting at ``first_step``.

    Each key's distinct views are collected into a single array, so the caller must bound their number.
    """

    def append_if_next_step(acc: Column, view: Column) -> Column:
        is_next_step = view["step_no"] == first_step + F.size(acc)
        return F.when(is_next_step, F.array_append(acc, view["created_at"])).otherwise(
            acc
        )

    empty_arrivals = F.array().cast("array<timestamp_ntz>")
    return (
        views.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set(F.struct("created_at", "step_no"))).alias(
                "course"
            )
        )
        .select(
            *keys,
            F.aggregate("course", empty_arrivals, append_if_next_step).alias(
                "arrivals"
            ),
        )
    )


def _filter_candidate_arrivals(sliced: DataFrame) -> DataFrame:
    """Reduce each slice of a long session to the views (at most 28) that could advance it to the next step.

    The session's funnel position at the start of a slice isn't known yet, so every starting step is evaluated.
    """
    first_step = F.col("first_step")
    views_by_first_step = sliced.withColumn(
        "first_step", F.explode(F.sequence(F.lit(1), "step_no"))
    )
    return (
        _compute_step_arrivals(
            views_by_first_step, [SESSION_ID, SLICE_COLUMN, "first_step"], first_step
        )
        .select(
            SESSION_ID,
            first_step,
            F.posexplode("arrivals").alias("index", "created_at"),
        )
        .select(
            SESSION_ID, "created_at", (first_step + F.col("index")).alias("step_no")
        )
    )
