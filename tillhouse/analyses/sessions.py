"""Session-level aggregations and bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_total
from tillhouse.functions.times import (
    MICROSECONDS_PER_SECOND,
    epoch,
    microseconds_between,
    whole_seconds_between,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SESSION_ID

VIEW_COLUMNS = (SESSION_ID, "created_at", "website_pageview_id", "pageview_url")


def filter_valid_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return pageviews with a non-null session ID, timestamp and URL."""
    return filter_not_null(
        pageviews.select(*VIEW_COLUMNS), SESSION_ID, "created_at", "pageview_url"
    )


def pageview_sort_keys() -> list[Column]:
    """Return the sort keys for pageviews within a session: timestamp, ID (nulls last), then URL."""
    return [
        F.col("created_at"),
        F.isnull("website_pageview_id"),
        F.col("website_pageview_id"),
        F.col("pageview_url"),
    ]


def deduplicate_sessions(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the earliest row per session. Null timestamps sort last, and the other columns break ties."""
    attribute_cols = ("user_id", "channel", "device_type", "visitor_type", *extra_cols)
    sort_key = F.struct(
        F.isnull("created_at"), "created_at", F.isnull("user_id"), *attribute_cols
    )
    return (
        filter_not_null(sessions, SESSION_ID)
        .groupBy(SESSION_ID)
        .agg(F.min(sort_key).alias("lead"))
        .select(
            SESSION_ID,
            F.col("lead.created_at").alias("started_at"),
            *[f"lead.{c}" for c in attribute_cols],
        )
    )


def aggregate_session_views(pageviews: DataFrame) -> DataFrame:
    """Compute each session's distinct pageview count, entry and exit URLs, and duration in seconds."""
    sort_key = F.struct(*pageview_sort_keys())
    first_view = F.min(sort_key)
    last_view = F.max(sort_key)
    return (
        filter_valid_pageviews(pageviews)
        .distinct()
        .groupBy(SESSION_ID)
        .agg(
            F.count("*").alias("pageviews"),
            first_view["pageview_url"].alias("entry_url"),
            last_view["pageview_url"].alias("exit_url"),
            whole_seconds_between(F.min("created_at"), F.max("created_at")).alias(
                "duration_seconds"
            ),
        )
    )


def session_orders(orders: DataFrame) -> DataFrame:
    """Compute ``converted``, the distinct ``orders`` count and ``revenue`` for each session with an order row."""
    return (
        filter_not_null(orders, SESSION_ID)
        .groupBy(SESSION_ID)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money_total("gross_revenue").alias("revenue"),
        )
        .withColumn("converted", F.lit(True))
    )


def with_outcome(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join :func:`session_orders` to a DataFrame with a few rows per session.

    Sessions without orders default to false and 0.
    """
    defaults = {"converted": False, "orders": 0, "revenue": 0.0}
    return df.join(session_orders(orders), SESSION_ID, "left").fillna(defaults)


def build_session_facts(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one fact row per session, with its traffic attributes, pageview metrics and order metrics."""
    enriched = (
        deduplicate_sessions(sessions)
        .join(aggregate_session_views(pageviews), SESSION_ID, "left")
        .fillna(0, ["pageviews"])
    )
    return with_outcome(enriched, orders).drop("converted")


def flag_bot_sessions(
    pageviews: DataFrame, min_views: int = 100, min_per_minute: int = 20
) -> DataFrame:
    """Return sessions with at least ``min_views`` distinct pageviews, or ``min_per_minute`` in any 60 seconds."""
    is_high_volume = F.col("pageviews") >= min_views
    is_high_rate = F.col("peak_per_minute") >= min_per_minute
    activity = _compute_session_activity(
        filter_not_null(pageviews.select(*VIEW_COLUMNS), SESSION_ID, "created_at")
    )
    # Non-bot sessions are grouped under a single null key and only contribute to the pageview total.
    bot_key = F.when(is_high_volume | is_high_rate, F.struct(*activity.columns)).alias(
        "bot"
    )
    flagged = materialize(
        activity.groupBy(bot_key).agg(F.sum("pageviews").alias("views"))
    )
    return (
        filter_not_null(flagged, "bot")
        .select("bot.*")
        .withColumns(
            {
                "view_share": F.col("pageviews") / flagged.agg(F.sum("views")).scalar(),
                "reason": F.when(~is_high_rate, "volume")
                .when(~is_high_volume, "speed")
                .otherwise("both"),
            }
        )
    )


def _compute_session_activity(pageviews: DataFrame) -> DataFrame:
    """Compute each session's distinct pageviews, active days and peak pageviews in a 60-second sliding window.

    Deduplication and windowing are partitioned by session and clock hour. Each partition also includes the last
    minute of the previous hour, so windows can span the boundary.
    """
    minute_us = 60 * MICROSECONDS_PER_SECOND
    event_us = F.col("moment")
    event_hour = F.floor(event_us / (60 * minute_us))
    overlap_hour = F.floor((event_us + minute_us) / (60 * minute_us))
    hour_window = Window.partitionBy(SESSION_ID, "hour").orderBy("moment")
    running_count = F.count("*").over(
        hour_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    lagged_count = F.count("*").over(
        hour_window.rangeBetween(Window.unboundedPreceding, -minute_us)
    )
    return (
        pageviews.withColumn("moment", microseconds_between(epoch(), "created_at"))
        .drop("created_at")
        .withColumn("hour", F.explode(F.sequence(event_hour, overlap_hour)))
        .repartition(SESSION_ID, "hour")
        .distinct()
        .withColumn("last_minute", running_count - lagged_count)
        .where(F.col("hour") == event_hour)
        .groupBy(SESSION_ID, F.floor(F.col("hour") / 24))
        .agg(F.count("*").alias("views"), F.max("last_minute").alias("peak"))
        .groupBy(SESSION_ID)
        .agg(F.sum("views"), F.count("*"), F.max("peak"))
        .toDF(SESSION_ID, "pageviews", "active_days", "peak_per_minute")
    )
