"""Customer analyses: purchase behaviour, profiles, RFM scoring and identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_total, to_the_cent
from tillhouse.functions.ratios import share_within
from tillhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tillhouse.operators.components import connected_components
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, full_outer_join
from tillhouse.operators.ordering import exact_quantiles, value_ranks
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SESSION_ID


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep staged sessions or orders with a non-null user id and timestamp."""
    return filter_not_null(df, "user_id", "created_at")


def repeat_behaviour(orders: DataFrame) -> DataFrame:
    """Compute buyer count, revenue and average days between orders by lifetime order count."""
    buyers = (
        filter_not_null(filter_attributable(orders), "order_id")
        .groupBy("user_id", "order_id")
        .agg(
            F.min("created_at").alias("placed_at"),
            money_total("gross_revenue").alias("revenue"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("lifetime_orders"),
            money_total("revenue").alias("revenue"),
            # The gaps between consecutive orders add up to the time from first to last, so no sort is needed.
            seconds_between(F.min("placed_at"), F.max("placed_at")).alias("span"),
        )
    )
    total_days = F.sum("span") / SECONDS_PER_DAY
    return (
        buyers.groupBy("lifetime_orders")
        .agg(
            F.count("*").alias("buyers"),
            money_total("revenue").alias("revenue"),
            F.try_divide(total_days, F.sum(F.col("lifetime_orders") - 1)).alias(
                "avg_days_between"
            ),
        )
        .withColumn("buyer_share", share_within("buyers"))
        .select(
            "lifetime_orders", "buyers", "buyer_share", "revenue", "avg_days_between"
        )
    )


def purchase_patterns(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue, average order value and multi-item share by weekday and hour."""
    order_count = F.count("order_id")
    revenue = money_total("revenue")
    multi_item_count = F.count(F.when(F.col("is_multi_item") == 1, F.col("order_id")))
    return (
        filter_not_null(orders, "created_at")
        .groupBy(
            "day_of_week",
            F.hour("created_at").cast("long").alias("hour_of_day"),
            "order_id",
        )
        .agg(
            money_total("gross_revenue").alias("revenue"),
            F.max("is_multi_item").alias("is_multi_item"),
        )
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            order_count.alias("orders"),
            revenue.alias("revenue"),
            F.try_divide(revenue, order_count).alias("aov"),
            F.try_divide(multi_item_count, order_count).alias("multi_item_share"),
        )
    )


def first_visits(sessions: DataFrame) -> DataFrame:
    """Return the first and last seen times and acquisition channel of each user with a timestamped session."""
    sort_key = F.struct("created_at", F.isnull(SESSION_ID), SESSION_ID, "channel")
    return (
        filter_attributable(sessions)
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
            F.min(sort_key)["channel"].alias("first_channel"),
        )
    )


def summarize_purchases(orders: DataFrame) -> DataFrame:
    """Return each buyer's distinct order count, first order time and total revenue."""
    return (
        filter_not_null(orders, "user_id")
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("created_at").alias("first_order_at"),
            money_total("gross_revenue").alias("revenue"),
        )
    )


def build_customer_profiles(
    sessions: DataFrame, orders: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build one row of lifetime metrics per visitor or buyer."""
    session_counts = (
        filter_not_null(sessions, "user_id")
        .groupBy("user_id")
        .agg(F.count_distinct(SESSION_ID).alias("sessions"))
    )
    refunds_by_order = refunds.groupBy("order_id").agg(
        money_total("refund_amount").alias("refund_amount")
    )
    refunds_by_user = (
        join_lookup(
            orders.select("user_id", "order_id"), refunds_by_order, ["order_id"]
        )
        .distinct()
        .groupBy("user_id")
        .agg(money_total("refund_amount").alias("refund_amount"))
    )
    return (
        session_counts.join(first_visits(sessions), "user_id", "left")
        .join(
            summarize_purchases(orders).join(refunds_by_user, "user_id", "left"),
            "user_id",
            "full",
        )
        .fillna(0, ["sessions", "orders", "revenue", "refund_amount"])
        .withColumn(
            "net_revenue", to_the_cent(F.col("revenue") - F.col("refund_amount"))
        )
    )


def rfm_values(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (in days, as of the latest order in the data), frequency and monetary value."""
    buyers = materialize(
        filter_not_null(filter_attributable(orders), "order_id")
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            money_total(to_the_cent("gross_revenue")).alias("monetary"),
        )
    )
    recency = F.datediff(
        buyers.agg(F.max("last_order_date")).scalar(), "last_order_date"
    )
    return buyers.select(
        "user_id", recency.cast("long").alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(orders: DataFrame, num_bins: int = 5) -> DataFrame:
    """Add a score for each metric in :func:`rfm_values`, based on the share of buyers ranked strictly lower.

    Only the lower bound of each score is computed, which avoids a global sort of the buyers.
    """
    buyers = rfm_values(orders)
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = buyers.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "measure", "merit"
    )
    thresholds = (
        value_ranks(unpivoted, ["measure"], "merit")
        .groupBy(
            "measure", F.expr(f"1 + {num_bins:d} * below DIV group_rows").alias("score")
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def score(measure: str) -> Column:
        candidate_scores = [
            F.when(rank_exprs[measure] >= t.lowest, t.score)
            for t in thresholds
            if t.measure == measure
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores)).cast("long")

    return buyers.withColumns({measure: score(measure) for measure in rank_exprs})


def time_to_purchase(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute visitors, buyers, and the sessions and days to first order by acquisition channel."""
    visitors = materialize(
        first_visits(sessions)
        .join(summarize_purchases(orders), "user_id", "left")
        .select(
            "user_id",
            "first_channel",
            "first_order_at",
            seconds_between("first_seen_at", "first_order_at").alias("wait"),
        )
    )
    is_buyer = F.col("wait") >= 0
    buyers = visitors.where(is_buyer)
    user_counts = visitors.groupBy("first_channel").agg(
        F.count("*").alias("visitors"), F.count_if(is_buyer).alias("buyers")
    )
    session_counts = (
        join_lookup(sessions, buyers.drop("wait"), ["user_id"])
        .where(F.col("created_at") <= F.col("first_order_at"))
        .groupBy("first_channel")
        .agg(F.count_distinct("user_id", SESSION_ID).alias("visits"))
    )
    wait_quantiles = exact_quantiles(
        buyers, ["first_channel"], "wait", {"median": 0.5, "p90": 0.9}
    )
    return full_outer_join(
        ["first_channel"], user_counts, session_counts, wait_quantiles
    ).select(
        *user_counts.columns,
        F.try_divide("visits", "buyers").alias("avg_sessions"),
        (F.col("median") / SECONDS_PER_DAY).alias("median_days"),
        (F.col("p90") / SECONDS_PER_DAY).alias("p90_days"),
    )


def resolve_identities(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each user id to a person id, using the connected components of user ids that share a session."""
    session_users = sessions.select(SESSION_ID, "user_id").union(
        orders.select(SESSION_ID, "user_id")
    )
    session_users = filter_not_null(session_users, "user_id")
    # Linking each user id to the session's minimum id gives the same components as linking every pair.
    min_user_ids = (
        session_users.groupBy(SESSION_ID)
        .agg(F.min("user_id").alias("anchor"), F.max("user_id").alias("highest"))
        .where(F.col("anchor") != F.col("highest"))
        .drop("highest")
    )
    edges = (
        join_lookup(session_users, min_user_ids, [SESSION_ID])
        .select("anchor", "user_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("person_id"),
            F.coalesce("size", F.lit(1)).alias("linked_ids"),
        )
    )
