"""Clickstream analysis: page transitions, conversion probabilities and top paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.sessions import (
    filter_valid_pageviews,
    pageview_sort_keys,
    with_outcome,
)
from tillhouse.functions.labels import funnel_step
from tillhouse.functions.times import seconds_between
from tillhouse.operators.joins import join_hot_keys, join_lookup, union_by_name
from tillhouse.operators.markov import GROUP_STATES, hitting_probabilities
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import (
    MAX_SEQUENCE_ROWS,
    SLICE_COLUMN,
    with_next_value_across_slices,
    split_long_sequences,
    with_next_value,
)
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import SESSION_ID


def page_transitions(pageviews: DataFrame, limit: int = MAX_SEQUENCE_ROWS) -> DataFrame:
    """Return the number of ``transitions`` and their mean duration per page pair. A null ``to_url`` is an exit."""
    view = F.struct("pageview_url", "created_at")
    dwell_seconds = seconds_between("created_at", "following.created_at")
    return (
        with_next_value(
            filter_valid_pageviews(pageviews),
            [SESSION_ID],
            pageview_sort_keys(),
            view,
            limit,
            census=pageviews,
        )
        .groupBy(
            F.col("pageview_url").alias("from_url"),
            F.col("following.pageview_url").alias("to_url"),
        )
        .agg(
            F.count("*").alias("transitions"), F.avg(dwell_seconds).alias("avg_seconds")
        )
    )


def transitions(pageviews: DataFrame, limit: int = MAX_SEQUENCE_ROWS) -> DataFrame:
    """Return :func:`page_transitions` with each transition's ``probability`` given its source page."""
    transition_counts = materialize(page_transitions(pageviews, limit))
    probability = (F.col("transitions") / F.col("pageviews")).alias("probability")
    with_totals = join_lookup(
        transition_counts, _count_views_per_page(transition_counts), ["from_url"]
    )
    return with_totals.select(
        "from_url", "to_url", "transitions", probability, "avg_seconds"
    )


def conversion_probabilities(
    pageviews: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
    group_states: int = GROUP_STATES,
) -> DataFrame:
    """Compute the probability that a visitor on each page reaches the order confirmation page before exiting."""
    transition_counts = materialize(page_transitions(pageviews).drop("avg_seconds"))
    target_url = rules.confirmation_page
    probabilities = hitting_probabilities(
        transition_counts.toDF("state", "next_state", "moves"), target_url, group_states
    )
    return (
        _count_views_per_page(transition_counts)
        .join(probabilities.withColumnRenamed("state", "from_url"), "from_url", "left")
        .select(
            F.col("from_url").alias("pageview_url"),
            "pageviews",
            F.when(F.col("from_url") == target_url, 1.0)
            .otherwise(F.col("chance"))
            .alias("conversion_chance"),
        )
    )


def top_paths(
    pageviews: DataFrame,
    orders: DataFrame,
    top_n: int = 50,
    rules: ShopRules = DEFAULT_RULES,
    limit: int = MAX_SEQUENCE_ROWS,
) -> DataFrame:
    """Return the ``top_n`` funnel paths shared by two or more sessions, collapsing consecutive duplicate steps."""
    short_views, long_views = split_long_sequences(
        filter_valid_pageviews(pageviews),
        [SESSION_ID],
        pageview_sort_keys(),
        limit,
        census=pageviews,
    )
    long_paths, unique_path_sessions = _routes_of_long_sessions(
        long_views, rules, limit
    )

    steps = F.transform("course", lambda view: funnel_step(view["pageview_url"], rules))
    collapsed_steps = F.filter(
        "steps", lambda step, index: ~step.eqNullSafe(F.get("steps", index - 1))
    )
    short_paths = (
        short_views.groupBy(SESSION_ID)
        .agg(
            F.sort_array(F.collect_list(F.struct(*pageview_sort_keys()))).alias(
                "course"
            )
        )
        .select(SESSION_ID, steps.alias("steps"))
        .select(SESSION_ID, F.array_join(collapsed_steps, ">").alias("path"))
    )
    # Join short sessions separately to preserve their partitioning, which scales with the number of pageviews.
    path_counts = materialize(
        union_by_name(
            with_outcome(paths, orders) for paths in (short_paths, long_paths)
        )
        .groupBy("path")
        .agg(F.count("*").alias("sessions"), F.count_if("converted").alias("converted"))
    )
    total_sessions = (
        path_counts.agg(F.sum("sessions")).scalar()
        + unique_path_sessions.agg(F.count("*")).scalar()
    )
    by_popularity = [F.desc("sessions"), F.asc("path")]
    return (
        path_counts.where(F.col("sessions") >= 2)
        .orderBy(*by_popularity)
        .limit(top_n)
        .select(
            "path",
            F.row_number()
            .over(Window.orderBy(*by_popularity))
            .cast("long")
            .alias("path_rank"),
            "sessions",
            "converted",
            (F.col("sessions") / total_sessions).alias("session_share"),
        )
    )


def _count_views_per_page(transition_counts: DataFrame) -> DataFrame:
    return transition_counts.groupBy("from_url").agg(
        F.sum("transitions").alias("pageviews")
    )


def _routes_of_long_sessions(
    sliced: DataFrame, rules: ShopRules, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``path`` of each long session that may share it, and separately the sessions with unique paths.

    A path is known to be unique (``is_loner``) if it is longer than any short session's can be and no other path has
    the same length and 64-bit hash of steps and positions. It cannot be shared, so its segments are never concatenated.
    """
    segments = materialize(_build_path_segments(sliced, rules))
    preceding_window = (
        Window.partitionBy(SESSION_ID)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_sizes = segments.select(
        SESSION_ID, "stretch", F.size("steps").alias("size")
    )
    segment_offsets = segment_sizes.withColumn(
        "start", F.zeroifnull(F.sum("size").over(preceding_window))
    )
    path_hash = F.bit_xor(F.xxhash64("step", F.col("start") + F.col("place")))
    is_unique_path = (F.col("length") > limit) & (
        F.count("*").over(Window.partitionBy("length", "digest")) == 1
    )
    uniqueness_flags = materialize(
        segments.join(segment_offsets, [SESSION_ID, "stretch"])
        .select(SESSION_ID, "start", F.posexplode("steps").alias("place", "step"))
        .groupBy(SESSION_ID)
        .agg(F.count("*").alias("length"), path_hash.alias("digest"))
        .select(SESSION_ID, is_unique_path.alias("is_loner"))
    )
    candidate_segments = join_hot_keys(
        segments,
        uniqueness_flags.where("NOT is_loner").select(SESSION_ID),
        [SESSION_ID],
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("stretch", F.array_join("steps", ">").alias("path")))
    )
    paths = candidate_segments.groupBy(SESSION_ID).agg(
        F.array_join(sorted_segments["path"], ">").alias("path")
    )
    return paths, uniqueness_flags.where("is_loner")


def _build_path_segments(sliced: DataFrame, rules: ShopRules) -> DataFrame:
    """Return the ``steps``, if any, that each slice of a long session adds to its path. ``stretch`` is the slice ID."""
    with_steps = sliced.withColumns(
        {
            "stretch": F.col(SLICE_COLUMN),
            "step": funnel_step(F.col("pageview_url"), rules),
        }
    )
    with_next_step = with_next_value_across_slices(
        with_steps, [SESSION_ID], pageview_sort_keys(), F.col("step")
    )
    step_changes = with_next_step.where(~F.col("step").eqNullSafe(F.col("following")))
    sorted_views = F.sort_array(F.collect_list(F.struct(*pageview_sort_keys(), "step")))
    return step_changes.groupBy(SESSION_ID, "stretch").agg(
        sorted_views["step"].alias("steps")
    )
