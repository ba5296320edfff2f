"""Abandoned carts: cart views with no purchase or further cart view in the following hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import hour_start, seconds_interval
from tillhouse.models.staging import stage_pageviews
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, filter_by_ids
from tillhouse.operators.reuse import cached, stored
from tillhouse.schemas import SESSION_ID
from tillhouse.sources.dated import DatePartitionedTable, collect_days, expand_days
from tillhouse.sources.tables import Batch
from tillhouse.streaming.job import StreamJob

CHECKOUT_STEPS = ("cart", "shipping", "billing", "converted")
SECONDS_PER_HOUR = 3600


class AbandonedCarts(StreamJob):
    """Maintains one row per abandoned cart, updating or retracting it as more pageviews arrive.

    A cart's abandonment window spans at most its own clock hour and the next, so the only state needed is the
    first and last timestamp of each checkout step per session and hour. That state is partitioned by date, and
    the last cart view and purchase are also indexed by session, so a batch can find the affected hours and read
    only their days.
    """

    name = "abandoned_carts"

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        carts_table = self.warehouse.dated_table(self.name, "cart_at")
        hourly_table = self.warehouse.dated_table(f"{self.name}_hours", "hour")
        index_table = self.warehouse.table(f"{self.name}_sessions")
        with cached(
            _aggregate_checkout_hours(stage_pageviews(batch_df, self.rules))
        ) as new_activity:
            hourly_table.append(new_activity, batch)
            session_index = new_activity.select(
                SESSION_ID,
                "last_cart",
                "last_converted",
                F.lit(batch.number).alias("batch"),
            )
            index_table.append(session_index, batch)
            if carts_table.exists():
                _recompute_affected_hours(
                    carts_table,
                    hourly_table,
                    new_activity,
                    filter_by_ids(index_table.read(), new_activity, SESSION_ID),
                    batch,
                )
            else:
                carts_table.append(
                    _find_abandoned_carts(
                        new_activity, _get_purchase_times(session_index, batch)
                    ),
                    batch,
                )


def _recompute_affected_hours(
    carts_table: DatePartitionedTable,
    hourly_table: DatePartitionedTable,
    new_activity: DataFrame,
    session_index: DataFrame,
    batch: Batch,
) -> None:
    """Recompute the hours with new pageviews, the hour before each, and the hours of newly recovered carts."""
    purchases = stored(_get_purchase_times(session_index, batch))
    deadline = F.col("last_cart") + seconds_interval(SECONDS_PER_HOUR)
    is_newly_recovered = (F.col("bought") > deadline) & ~(
        F.col("bought_before") > deadline
    ).eqNullSafe(True)
    recovered_carts = join_lookup(session_index, purchases, [SESSION_ID]).where(
        is_newly_recovered
    )
    updated_hours = new_activity.select(
        SESSION_ID,
        F.explode(
            F.array(F.col("hour") - seconds_interval(SECONDS_PER_HOUR), "hour")
        ).alias("hour"),
    )
    affected_hours = stored(
        updated_hours.union(
            recovered_carts.select(SESSION_ID, hour_start("last_cart"))
        ).distinct()
    )
    affected_days = collect_days(affected_hours, "hour")

    def filter_to_affected_hours(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.withColumn("hour", hour_start("cart_at")),
            affected_hours,
            [SESSION_ID, "hour"],
        ).drop("hour")

    hourly_activity = join_lookup(
        hourly_table.read_days(expand_days(affected_days, after=1)),
        affected_hours.select(SESSION_ID).distinct(),
        [SESSION_ID],
    )
    stale_keys = filter_to_affected_hours(carts_table.read_days(affected_days)).select(
        SESSION_ID, "cart_at"
    )
    carts_table.replace_keys(
        filter_to_affected_hours(_find_abandoned_carts(hourly_activity, purchases)),
        stale_keys,
        batch,
    )


def _get_purchase_times(session_index: DataFrame, batch: Batch) -> DataFrame:
    """Return each converted session's latest purchase time, both overall and as of the previous batch."""
    previous_purchase_at = F.max(
        F.when(F.col("batch") < batch.number, F.col("last_converted"))
    ).alias("bought_before")
    return (
        filter_not_null(session_index, "last_converted")
        .groupBy(SESSION_ID)
        .agg(F.max("last_converted").alias("bought"), previous_purchase_at)
    )


def _aggregate_checkout_hours(pageviews: DataFrame) -> DataFrame:
    """Return the first and last timestamp of each checkout step per session and clock ``hour``."""
    step_times = {
        step: F.when(F.col("funnel_step") == step, F.col("created_at"))
        for step in CHECKOUT_STEPS
    }
    checkout_views = filter_not_null(pageviews, SESSION_ID, "created_at").where(
        F.col("funnel_step").isin(*CHECKOUT_STEPS)
    )
    return checkout_views.groupBy(
        SESSION_ID, hour_start("created_at").alias("hour")
    ).agg(
        *[
            F.min(timestamp).alias(f"first_{step}")
            for step, timestamp in step_times.items()
        ],
        *[
            F.max(timestamp).alias(f"last_{step}")
            for step, timestamp in step_times.items()
        ],
    )


def _with_next_hour(hourly_activity: DataFrame) -> DataFrame:
    """For each session and clock hour, return each step's last timestamp in that hour and its first in the next.

    Each row is replicated to the previous hour. Unlike a window partitioned by session, this avoids skew from crawlers.
    """
    is_current_hour = F.col("hours_back") == 0
    replicated = hourly_activity.withColumn(
        "hours_back", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    return replicated.groupBy(
        SESSION_ID,
        (
            F.col("hour") - seconds_interval(SECONDS_PER_HOUR) * F.col("hours_back")
        ).alias("hour"),
    ).agg(
        *[
            F.max(F.when(is_current_hour, F.col(f"last_{step}"))).alias(f"last_{step}")
            for step in CHECKOUT_STEPS
        ],
        *[
            F.min(F.when(~is_current_hour, F.col(f"first_{step}"))).alias(
                f"next_{step}"
            )
            for step in CHECKOUT_STEPS
        ],
    )


def _find_abandoned_carts(
    hourly_activity: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return abandoned carts with their furthest checkout step and recovery status.

    Only the last cart view in a clock hour is a candidate, since it follows all the others within an hour.
    """
    cart_at = F.col("last_cart")
    deadline = cart_at + seconds_interval(SECONDS_PER_HOUR)

    def reached_next_hour_by_deadline(step: str) -> Column:
        return F.coalesce(F.col(f"next_{step}") <= deadline, F.lit(False))

    def reached_by_deadline(step: str) -> Column:
        return F.coalesce(
            F.col(f"last_{step}") >= cart_at, F.lit(False)
        ) | reached_next_hour_by_deadline(step)

    furthest_step = (
        F.when(reached_by_deadline("billing"), "billing")
        .when(reached_by_deadline("shipping"), "shipping")
        .otherwise("cart")
    )
    carts = (
        _with_next_hour(hourly_activity)
        .where(
            cart_at.isNotNull()
            & ~reached_by_deadline("converted")
            & ~reached_next_hour_by_deadline("cart")
        )
        .select(
            SESSION_ID, cart_at.alias("cart_at"), furthest_step.alias("furthest_step")
        )
    )
    is_recovered = (
        F.col("bought") > F.col("cart_at") + seconds_interval(SECONDS_PER_HOUR)
    ).eqNullSafe(True)
    return join_lookup(carts, purchases, [SESSION_ID], "left").select(
        *carts.columns, is_recovered.alias("recovered")
    )
