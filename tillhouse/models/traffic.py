"""Session, order and revenue metrics for arbitrary traffic segments.

The metrics are defined over a row-level join of sessions and orders, but that join is never computed: a session
id duplicated in both tables would cause quadratic fan-out. Instead, each side is pre-aggregated to roughly one
row per session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.distinct import (
    build_id_bitmaps,
    distinct_ids_and_counts,
    join_bitmaps,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, full_outer_join, union_by_name
from tillhouse.schemas import SESSION_ID


def session_sales(orders: DataFrame) -> DataFrame:
    """Return a totals row per session with orders, plus a row for each order it shares with another session.

    Totals rows hold the session's ``revenue``, ``profit`` and ``own_orders``: the number of order ids exclusive
    to that session, which is additive across sessions. Shared-order rows hold only a ``shared_order_id``;
    only these rare ids still need a distinct count.
    """
    orders = filter_not_null(orders, SESSION_ID)
    shared_ids = (
        orders.groupBy("order_id")
        .agg((F.min(SESSION_ID) != F.max(SESSION_ID)).alias("is_shared"))
        .where("is_shared")
    )
    flagged_orders = join_lookup(orders, shared_ids, ["order_id"], "left")
    totals = flagged_orders.groupBy(SESSION_ID).agg(
        F.count_distinct(F.when(F.col("is_shared").isNull(), F.col("order_id"))).alias(
            "own_orders"
        ),
        money_sum("gross_revenue").alias("revenue"),
        money_sum("gross_profit").alias("profit"),
    )
    shared_orders = flagged_orders.where("is_shared").select(
        SESSION_ID, F.col("order_id").alias("shared_order_id")
    )
    return union_by_name([totals, shared_orders.distinct()])


def join_sessions_to_sales(
    sessions: DataFrame, sales: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Count ``session_rows`` per segment and session id, then left join the result to :func:`session_sales`."""
    session_row_counts = sessions.groupBy(*segment_cols, SESSION_ID).agg(
        F.count("*").alias("session_rows")
    )
    return session_row_counts.join(sales, SESSION_ID, "left")


def aggregate_traffic(
    sessions: DataFrame, orders: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute distinct ``sessions``, their distinct ``orders`` and the ``conversion_rate`` per segment.

    ``revenue`` and ``profit`` count each order row once per segment, and are null if there are no amounts to sum.
    """
    bitmaps = build_id_bitmaps(sessions, segment_cols, SESSION_ID)
    session_counts = bitmaps.groupBy(*segment_cols).agg(F.sum("ids").alias("sessions"))
    amounts = [money_sum(name).alias(name) for name in ("revenue", "profit")]
    sales = (
        join_bitmaps(bitmaps, session_sales(orders), SESSION_ID)
        .groupBy(*segment_cols)
        .agg(_distinct_order_count(), *amounts)
    )
    return _with_conversion_rate(full_outer_join(segment_cols, session_counts, sales))


def aggregate_audience(
    sessions: DataFrame, orders: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the counts and conversion rate of :func:`aggregate_traffic`, plus ``unique_users``.

    ``gross_revenue`` counts each order once per matching session row.
    """
    is_session = F.col("is_listed")
    is_totals_row = F.col("shared_order_id").isNull()
    segment_ids = distinct_ids_and_counts(
        sessions, segment_cols, listed=SESSION_ID, counted="user_id"
    )
    joined = segment_ids.join(
        session_sales(orders), is_session & (F.col("id") == F.col(SESSION_ID)), "left"
    )
    metrics = joined.groupBy(*segment_cols).agg(
        F.sum(F.when(is_session & is_totals_row, F.col("ids"))).alias("sessions"),
        F.sum(F.when(~is_session, F.col("ids"))).alias("unique_users"),
        _distinct_order_count(),
        money_sum(F.col("revenue") * F.col("rows")).alias("gross_revenue"),
    )
    return _with_conversion_rate(metrics)


def _distinct_order_count() -> Column:
    return (
        F.zeroifnull(F.sum("own_orders")) + F.count_distinct("shared_order_id")
    ).alias("orders")


def _with_conversion_rate(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("conversion_rate", F.try_divide("orders", "sessions"))
