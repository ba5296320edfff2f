"""Approximate metrics from sketches and resampling, where exact results would cost at least a large shuffle."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analyses.customers import filter_attributable
from tillhouse.analyses.sessions import (
    deduplicate_sessions,
    aggregate_session_views,
    with_outcome,
)
from tillhouse.functions.money import cents
from tillhouse.functions.times import month_start
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SESSION_ID

_DRAWS_PER_BUCKET = 2_000_000


def daily_user_sketches(sessions: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user ids per day and channel (by default 8 KB, with 0.8% error)."""
    by_day_and_channel = filter_attributable(sessions).groupBy(
        "session_date", "channel"
    )
    return by_day_and_channel.agg(
        F.hll_sketch_agg("user_id", precision).alias("sketch")
    )


def unique_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly, yearly and all-time distinct users, per channel and for ``all``."""
    monthly_sketches = sketches.groupBy(
        month_start("session_date").alias("month"), "channel"
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    periods = {"year": F.trunc("month", "year"), "all": F.lit(None).cast("date")}
    return (
        monthly_sketches.withColumns(periods)
        .unpivot(["channel", "sketch"], ["month", *periods], "grain", "period_start")
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
        .groupBy("grain", "period_start", "channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def session_quantiles(
    sessions: DataFrame, pageviews: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate monthly percentiles of session duration and pageviews, within a relative error of ``rank_error`` in rank."""
    percentile_specs = {
        "seconds": ("duration_seconds", (50, 90, 99)),
        "pageviews": ("pageviews", (50, 90)),
    }
    estimates = []
    for unit, (measure, percents) in percentile_specs.items():
        quantiles = F.percentile_approx(
            measure, [percent / 100 for percent in percents], round(1 / rank_error)
        )
        estimates += [
            quantiles[index].alias(f"p{percent}_{unit}")
            for index, percent in enumerate(percents)
        ]
    return (
        sessions.groupBy(SESSION_ID)
        .agg(F.min("session_month").alias("session_month"))
        .where(F.col("session_month").isNotNull())
        .join(aggregate_session_views(pageviews), SESSION_ID)
        .groupBy("session_month")
        .agg(F.count("*").alias("sessions"), *estimates)
    )


def heavy_hitters(
    pageviews: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the URLs and sessions with at least ``min_share`` of all pageviews, in one pass without a large shuffle.

    Counts are accurate to within ``error`` of total pageviews, so values that close to the threshold may be false positives.
    """
    dimensions = ("pageview_url", SESSION_ID)
    # A frequent-items sketch that tracks m items has a count error below 3.5 / m of its input rows.
    max_items_tracked = ceil(3.5 / (error / 2))
    cutoff = min_share - error / 2
    top_k_type = "array<struct<item: string, views: bigint>>"
    sketches = [
        F.expr(f"approx_top_k({name}, {max_items_tracked}, {max_items_tracked})").cast(
            top_k_type
        )
        for name in dimensions
    ]
    return (
        # Build one sketch per 1,024 partitions so that no single task has to merge every partial sketch.
        pageviews.withColumn("tasks", F.shiftright(F.spark_partition_id(), 10))
        .groupBy("tasks")
        .agg(*[sketch.alias(name) for sketch, name in zip(sketches, dimensions)])
        .unpivot([], list(dimensions), "dimension", "leaders")
        .select("dimension", F.inline("leaders"))
        .where(F.col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(F.sum("views").alias("approx_views"))
        .where(F.col("approx_views") >= pageviews.agg(F.count("*")).scalar() * cutoff)
    )


def revenue_intervals(
    sessions: DataFrame,
    orders: DataFrame,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each channel's revenue per session with a Poisson bootstrap confidence interval.

    Each resample gives every session a Poisson(1) weight (Chamandy et al., "Estimating uncertainty for massive
    data streams", 2012). Sessions with equal revenue are interchangeable, so n of them share one Poisson(n) draw.
    Draws are seeded by a hash bucket of the revenue, so results are deterministic across partitioning and task retries.
    """
    revenue_histogram = materialize(
        with_outcome(deduplicate_sessions(sessions), orders)
        .groupBy("channel", cents("revenue").alias("cents"))
        .agg(F.count("*").alias("sessions"))
    )

    def resample_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cents")
        rng = np.random.default_rng(
            [seed, pdf.bucket.iloc[0], *pdf.channel.iloc[0].encode()]
        )
        draws = rng.poisson(pdf.sessions, (resamples, len(pdf)))
        totals = {"sessions": draws.sum(axis=1), "cents": draws @ pdf.cents.to_numpy()}
        return pd.DataFrame(
            {"channel": pdf.channel.iloc[0], "resample": np.arange(resamples), **totals}
        )

    num_buckets = revenue_histogram.count() * resamples // _DRAWS_PER_BUCKET + 1
    tail_probability = (1 - confidence) / 2
    bounds = F.percentile("mean", [tail_probability, 1 - tail_probability])
    intervals = (
        revenue_histogram.withColumn(
            "bucket", F.pmod(F.xxhash64("cents"), F.lit(num_buckets))
        )
        .groupBy("channel", "bucket")
        .applyInPandas(
            resample_bucket,
            "channel string, resample long, sessions long, cents double",
        )
        .groupBy("channel", "resample")
        .agg(F.try_divide(F.sum("cents") / 100, F.sum("sessions")).alias("mean"))
        .groupBy("channel")
        .agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
    )
    exact_mean = F.sum(F.col("cents") * F.col("sessions")) / 100 / F.sum("sessions")
    return (
        revenue_histogram.groupBy("channel")
        .agg(
            F.sum("sessions").alias("sessions"), exact_mean.alias("revenue_per_session")
        )
        .join(intervals, "channel")
    )
