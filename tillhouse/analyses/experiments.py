"""Page A/B tests. Variants are compared only on dates when both had traffic, to control for seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.sessions import (
    filter_valid_pageviews,
    pageview_sort_keys,
    with_outcome,
)
from tillhouse.functions.money import money_total
from tillhouse.functions.ratios import relative_change, two_proportion_z
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import SESSION_ID


def get_session_entries(pageviews: DataFrame) -> DataFrame:
    """Return the URL and date of each session's first pageview, and whether the session ``bounced``."""
    sort_key = F.struct(*pageview_sort_keys())
    return (
        filter_valid_pageviews(pageviews)
        .groupBy(SESSION_ID)
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select(
            SESSION_ID,
            F.col("first.pageview_url").alias("entry_url"),
            F.col("first.created_at").cast("date").alias("entry_date"),
            (F.col("first") == F.col("last")).alias("bounced"),
        )
    )


def landing_page_tests(
    pageviews: DataFrame, orders: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each landing page's bounce and conversion rates with the home page (the control)."""
    count_cols = ("sessions", "bounces", "conversions")
    is_control = F.col("entry_url") == rules.home_page
    landings = get_session_entries(pageviews).where(
        F.col("entry_url").isin(rules.home_page, *rules.landers)
    )
    totals = (
        with_outcome(landings, orders)
        .groupBy("entry_date", "entry_url")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bounced").alias("bounces"),
            F.count_if("converted").alias("conversions"),
        )
        .withColumns(
            {
                f"control_{name}": _control_value(name, is_control, "entry_date")
                for name in count_cols
            }
        )
        .where(~is_control & F.col("control_sessions").isNotNull())
        .groupBy("entry_url")
        .agg(
            F.count("*").alias("test_days"),
            *[
                F.sum(prefix + name).alias(prefix + name)
                for prefix in ("", "control_")
                for name in count_cols
            ],
        )
    )

    def rate(count_col: str, prefix: str = "") -> Column:
        return F.col(prefix + count_col) / F.col(f"{prefix}sessions")

    return totals.select(
        "entry_url",
        "test_days",
        "sessions",
        rate("bounces").alias("bounce_rate"),
        rate("conversions").alias("conversion_rate"),
        "control_sessions",
        rate("bounces", "control_").alias("control_bounce_rate"),
        rate("conversions", "control_").alias("control_conversion_rate"),
        relative_change(rate("conversions"), rate("conversions", "control_")).alias(
            "lift"
        ),
        two_proportion_z(
            "conversions", "sessions", "control_conversions", "control_sessions"
        ).alias("z_score"),
    )


def billing_page_test(
    pageviews: DataFrame, orders: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compare conversion and revenue of the two billing pages, assigning each session to the one it viewed first."""
    control = rules.billing_page
    variant = rules.billing_variant
    first_viewed_at = F.min("created_at")
    saw_control_first = (
        F.min(F.when(F.col("pageview_url") == control, F.col("created_at")))
        == first_viewed_at
    )
    assignments = (
        filter_valid_pageviews(pageviews)
        .where(F.col("pageview_url").isin(control, variant))
        .groupBy(SESSION_ID)
        .agg(
            first_viewed_at.cast("date").alias("day"),
            F.when(saw_control_first, control).otherwise(variant).alias("billing_url"),
        )
    )
    totals = (
        with_outcome(assignments, orders)
        .groupBy("day", "billing_url")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("converted").alias("converted"),
            money_total("revenue").alias("revenue"),
        )
        .withColumn("live_pages", F.count("*").over(Window.partitionBy("day")))
        .where(F.col("live_pages") == 2)
        .groupBy("billing_url")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("converted").alias("converted"),
            (F.sum("converted") / F.sum("sessions")).alias("conversion_rate"),
            (money_total("revenue") / F.sum("sessions")).alias("revenue_per_session"),
        )
    )
    is_control = F.col("billing_url") == control
    lift = relative_change(
        "conversion_rate", _control_value("conversion_rate", is_control)
    )
    z_score = two_proportion_z(
        "converted",
        "sessions",
        _control_value("converted", is_control),
        _control_value("sessions", is_control),
    )
    return totals.withColumns(
        {"lift": F.when(~is_control, lift), "z_score": F.when(~is_control, z_score)}
    )


def _control_value(metric_col: str, is_control: Column, *partition_cols: str) -> Column:
    """Return the control row's ``metric_col`` value for every row in its window partition."""
    return F.max(F.when(is_control, F.col(metric_col))).over(
        Window.partitionBy(*partition_cols)
    )
