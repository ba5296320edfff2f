"""Traffic and conversion reports by channel, campaign, device and referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import ascii_lower, referrer_host
from tillhouse.functions.money import cents, money_sum, to_the_cent
from tillhouse.functions.ratios import share_within
from tillhouse.functions.times import month_start
from tillhouse.models.staging import SESSION_DEFAULTS
from tillhouse.models.traffic import (
    aggregate_audience,
    session_sales,
    join_sessions_to_sales,
    aggregate_traffic,
)
from tillhouse.operators.cube import distinct_cube
from tillhouse.operators.distinct import build_id_bitmaps, join_bitmaps
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import full_outer_join
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import SESSION_ID

CUBE_DIMENSIONS = ("session_month", "channel", "device_type", "visitor_type")


def traffic_sources(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute sessions, traffic share, orders and conversion rate by month and channel."""
    return aggregate_traffic(
        _drop_null_session_ids(sessions), orders, ["session_month", "channel"]
    ).select(
        "session_month",
        "channel",
        "sessions",
        share_within("sessions", "session_month").alias("session_share"),
        "orders",
        "conversion_rate",
    )


def campaign_efficiency(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute conversion rate, and revenue and profit per session, for each source, campaign and ad."""
    return (
        aggregate_traffic(
            _drop_null_session_ids(sessions),
            orders,
            ["utm_source", "utm_campaign", "utm_content"],
        )
        .fillna(0, ["revenue", "profit"])
        .withColumn("revenue_per_session", F.col("revenue") / F.col("sessions"))
        .withColumn("profit_per_session", F.col("profit") / F.col("sessions"))
    )


def return_on_spend(
    ad_spend: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each campaign's monthly ad spend with the orders, revenue and profit from its sessions in that month.

    Ad platforms resend billing lines as corrections, so only the latest record for each is kept. Their UTM tags are
    inconsistent, so tags are trimmed and lowercased before joining. Campaigns with only spend or only sessions are included.
    """
    normalized_tags = {
        name: ascii_lower(F.trim(F.coalesce(name, F.lit(SESSION_DEFAULTS[name]))))
        for name in ("utm_source", "utm_campaign")
    }
    record = F.struct(*ad_spend.columns)
    join_keys = ["report_month", *normalized_tags]
    # Records without an id can't be identified as corrections, so they are deduplicated on the full row.
    latest_spend = ad_spend.groupBy(
        "ad_spend_id", F.when(F.isnull("ad_spend_id"), record)
    ).agg(F.max(record).alias("latest"))
    monthly_spend = (
        latest_spend.select("latest.*")
        .withColumns({"report_month": month_start("spend_day"), **normalized_tags})
        .groupBy(*join_keys)
        .agg(money_sum("spend_usd").alias("spend"), F.sum("clicks").alias("clicks"))
    )
    tagged_sessions = _drop_null_session_ids(sessions).withColumns(
        {"report_month": F.col("session_month"), **normalized_tags}
    )
    joined = full_outer_join(
        join_keys,
        monthly_spend,
        aggregate_traffic(tagged_sessions, orders, join_keys).drop("conversion_rate"),
    ).fillna(0)
    return joined.withColumns(
        {name: to_the_cent(name) for name in ("spend", "revenue", "profit")}
    ).withColumns(
        {
            "net_profit": to_the_cent(F.col("profit") - F.col("spend")),
            "cost_per_order": F.try_divide("spend", "orders"),
            "return_on_spend": F.try_divide("revenue", "spend"),
        }
    )


def device_performance(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute conversion rate, average order value and revenue per session by device and visitor type."""
    return (
        aggregate_traffic(
            _drop_null_session_ids(sessions), orders, ["device_type", "visitor_type"]
        )
        .drop("profit")
        .fillna(0, ["revenue"])
        .withColumn("aov", F.try_divide("revenue", "orders"))
        .withColumn("revenue_per_session", F.col("revenue") / F.col("sessions"))
    )


def referrer_hosts(
    raw_sessions: DataFrame, orders: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate traffic by referrer host, separating campaign-tagged sessions from organic ones.

    Takes raw sessions because staging replaces a missing referer with the string ``direct``.
    """
    is_untagged = F.col("utm_source").isNull() | F.col("utm_source").isin(
        "", *rules.direct_sources
    )
    dimensions = {
        "referrer_host": referrer_host(F.col("http_referer")),
        "is_tagged": ~is_untagged,
    }
    metrics = aggregate_audience(
        _drop_null_session_ids(raw_sessions).withColumns(dimensions),
        orders,
        list(dimensions),
    )
    return metrics.select(
        *dimensions, "sessions", "unique_users", "orders", "conversion_rate"
    )


def traffic_cube(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the traffic mart's metrics for every grouping set of month, channel, device and visitor type."""
    dimensions, one = CUBE_DIMENSIONS, F.lit(1)
    sales = session_sales(orders)
    is_shared_order = F.col("shared_order_id").isNotNull()
    memberships = [
        join_sessions_to_sales(
            sessions, sales.where(~is_shared_order), dimensions
        ).select(
            *dimensions,
            F.col(SESSION_ID).alias("member"),
            F.col(SESSION_ID).isNotNull().cast("int").alias("sessions"),
            F.col("own_orders").alias("orders"),
            (cents("revenue") * F.col("session_rows")).alias("cents"),
        ),
        join_bitmaps(
            build_id_bitmaps(sessions, dimensions, SESSION_ID), sales, SESSION_ID
        )
        .where(is_shared_order)
        .select(
            *dimensions, F.col("shared_order_id").alias("member"), one.alias("orders")
        )
        .distinct(),
        filter_not_null(sessions, "user_id")
        .select(
            *dimensions, F.col("user_id").alias("member"), one.alias("unique_users")
        )
        .distinct(),
    ]
    return (
        distinct_cube(
            memberships,
            dimensions,
            counts=["sessions", "unique_users", "orders"],
            sums=["cents"],
        )
        .withColumn("gross_revenue", F.col("cents") / 100)
        .withColumn("conversion_rate", F.try_divide("orders", "sessions"))
        .drop("cents")
    )


def _drop_null_session_ids(sessions: DataFrame) -> DataFrame:
    return filter_not_null(sessions, SESSION_ID)
