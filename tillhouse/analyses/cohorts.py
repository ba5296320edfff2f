"""Cohort analyses: retention, growth accounting, active users and lifetime value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.customers import filter_attributable, first_visits
from tillhouse.functions.money import cents, money_total
from tillhouse.functions.times import month_number, month_from_number
from tillhouse.operators.series import days_since_last_seen, fill_gaps


def retention(sessions: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each first-visit cohort."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        _with_cohort(
            filter_attributable(sessions).select("user_id", "session_month").distinct(),
            "session_month",
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention_rate", F.col("active_users") / F.col("cohort_users"))
    )


def growth_accounting(sessions: DataFrame) -> DataFrame:
    """Count each month's new, retained, reactivated and lapsed users.

    ``quick_ratio`` is new plus reactivated users divided by lapsed users; a value above 1 indicates net growth.
    """
    months_since_active = F.col("month") - F.lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    count_exprs = {
        "active_users": F.count("*"),
        "new_users": F.count_if(F.col("months_away").isNull()),
        "retained_users": F.count_if(F.col("months_away") == 1),
        "reactivated_users": F.count_if(F.col("months_away") > 1),
    }
    monthly_counts = (
        filter_attributable(sessions)
        .select("user_id", month_number("session_date").alias("month"))
        .distinct()
        .withColumn("months_away", months_since_active)
        .groupBy("month")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    lapsed_users = F.lag("active_users", default=0).over(
        Window.orderBy("month")
    ) - F.col("retained_users")
    return fill_gaps(monthly_counts, "month", list(count_exprs)).select(
        month_from_number("month").alias("report_month"),
        *count_exprs,
        lapsed_users.alias("lapsed_users"),
        F.try_divide(
            F.col("new_users") + F.col("reactivated_users"), lapsed_users
        ).alias("quick_ratio"),
    )


def active_users(sessions: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each calendar day."""
    window_sizes = (1, 7, 28)
    days_back, gap = F.col("days_back"), F.col("gap")
    conditions = {
        f"users_{size}d": (days_back < size)
        & (gap.isNull() | (days_back + gap >= size))
        for size in window_sizes
    }
    conditions["new_users"] = (days_back == 0) & gap.isNull()
    daily_counts = (
        days_since_last_seen(sessions, "user_id", "session_date", max(window_sizes))
        .withColumn("last_day", F.max("session_date").over(Window.partitionBy()))
        .withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .withColumn("report_date", F.date_add("session_date", days_back))
        .where(F.col("report_date") <= F.col("last_day"))
        .groupBy("report_date")
        .agg(
            *[
                F.sum(F.when(condition, F.col("members"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    filled_counts = fill_gaps(daily_counts, "report_date", list(conditions))
    return filled_counts.withColumn("stickiness", F.try_divide("users_1d", "users_28d"))


def cohort_value(orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue per buyer for each first-order cohort, through the latest month in the data."""
    by_user_month = filter_attributable(orders).groupBy("user_id", "order_month")
    cohort_metrics = (
        _with_cohort(
            by_user_month.agg(money_total("gross_revenue").alias("revenue")),
            "order_month",
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_buyers"), money_total("revenue").alias("revenue")
        )
    )
    start_month = month_number("cohort_month")
    max_cohort_age = (
        F.max(start_month + F.col("months_since")).over(Window.partitionBy())
        - start_month
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_buyers = F.first("active_buyers").over(cumulative_window)
    return fill_gaps(
        cohort_metrics,
        "months_since",
        ["active_buyers", "revenue"],
        ["cohort_month"],
        max_cohort_age,
    ).select(
        "cohort_month",
        "months_since",
        cohort_buyers.alias("cohort_buyers"),
        "active_buyers",
        "revenue",
        (F.sum(cents("revenue")).over(cumulative_window) / 100 / cohort_buyers).alias(
            "value_per_buyer"
        ),
    )


def acquisition_value(
    sessions: DataFrame, orders: DataFrame, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute revenue and profit per visitor by acquisition channel and horizon, in days from the first visit.

    Profit per visitor is the break-even acquisition cost. Only visitors whose horizon ends by the last session
    date are included, to avoid understating channels with many recent visitors.
    """
    daily_spend = (
        filter_attributable(orders)
        .groupBy("user_id", "order_date")
        .agg(
            money_total("gross_revenue").alias("revenue"),
            money_total("gross_profit").alias("profit"),
        )
    )
    days_since_first_visit = F.datediff("order_date", "first_day")

    def aggregate_horizon(days: int) -> Column:
        in_horizon = days_since_first_visit.between(0, days - 1)
        amounts = [
            money_total(F.when(in_horizon, F.col(name))).alias(name)
            for name in ("revenue", "profit")
        ]
        return F.struct(
            F.lit(days).cast("long").alias("horizon_days"),
            F.bool_or(in_horizon).alias("bought"),
            *amounts,
        )

    max_date = sessions.agg(F.max("session_date")).scalar()
    return (
        first_visits(sessions)
        .withColumn("first_day", F.col("first_seen_at").cast("date"))
        .join(daily_spend, "user_id", "left")
        .groupBy("user_id", "first_channel", "first_day")
        .agg(F.array(*map(aggregate_horizon, horizons)).alias("horizons"))
        .select("first_channel", "first_day", F.inline("horizons"))
        .where(F.datediff(max_date, "first_day") + 1 >= F.col("horizon_days"))
        .groupBy("first_channel", "horizon_days")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if("bought").alias("buyers"),
            (money_total("revenue") / F.count("*")).alias("revenue_per_visitor"),
            (money_total("profit") / F.count("*")).alias("profit_per_visitor"),
        )
    )


def _with_cohort(user_months: DataFrame, month_col: str) -> DataFrame:
    """Add each user's first month and the months elapsed since then. Expects one row per user and month."""
    return user_months.withColumn(
        "cohort_month", F.min(month_col).over(Window.partitionBy("user_id"))
    ).withColumn("months_since", month_number(month_col) - month_number("cohort_month"))
