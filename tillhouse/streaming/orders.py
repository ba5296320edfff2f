"""Streaming order jobs: the daily sales mart and per-order channel attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    seconds_interval,
    whole_seconds_between,
)
from tillhouse.models.marts import daily_orders
from tillhouse.models.staging import stage_orders, stage_sessions
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import cached, materialize
from tillhouse.operators.sequences import with_next_value
from tillhouse.schemas import SESSION_ID
from tillhouse.sources.dated import collect_days, expand_days
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import Warehouse, WarehouseConflictError
from tillhouse.streaming.job import StreamJob

_ORDER_COLUMNS = ("order_id", "ordered_at", SESSION_ID, "gross_revenue")


class DailyOrders(StreamJob):
    """Maintains the daily sales mart, recomputing the days affected by each micro-batch with the batch mart's logic.

    The job sees only the orders it has streamed, so it needs a warehouse where no other job writes orders or this
    mart. To keep an already loaded warehouse up to date, stream its CSV deliveries instead.
    """

    name = "mart_daily_orders"

    def __init__(self, warehouse: Warehouse, staged_products: DataFrame):
        super().__init__(warehouse)
        self.products = staged_products

    def require_fit_warehouse(self) -> None:
        table_exists = {
            name: self.warehouse.table(name).exists()
            for name in ("shop_orders", self.name, "streamed_orders")
        }
        if (
            table_exists["shop_orders"]
            or table_exists[self.name]
            and not table_exists["streamed_orders"]
        ):
            raise WarehouseConflictError(
                f"{self.name} is kept by other jobs here; stream orders to another warehouse"
            )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.require_fit_warehouse()
        orders = stage_orders(batch_df)
        orders_table = self.warehouse.dated_table("streamed_orders", "order_date")
        orders_table.append(orders, batch)
        affected_days = collect_days(orders, "order_date")
        daily_totals = daily_orders(
            orders_table.read_days(affected_days), self.products
        )
        self.warehouse.summary_table(self.name, "order_date").replace_days(
            daily_totals, affected_days, batch
        )


class SessionOrders(StreamJob):
    """Enriches each timestamped order with its session's start time and channel, regardless of which arrives first.

    An order is written immediately, even if unmatched, and rewritten when a row for its session arrives.
    """

    name = "session_orders"

    def feed(self, raw_orders: DataFrame, raw_sessions: DataFrame) -> DataFrame:
        """Stage the raw order and session streams and union them into this job's input stream."""
        orders = stage_orders(raw_orders).withColumnRenamed("created_at", "ordered_at")
        sessions = stage_sessions(raw_sessions, self.rules).withColumnRenamed(
            "created_at", "started_at"
        )
        return union_by_name(
            [
                orders.select(*_ORDER_COLUMNS),
                sessions.select(SESSION_ID, "started_at", "channel"),
            ]
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        table = self.warehouse.dated_table(self.name, "ordered_at")
        starts_table = self.warehouse.dated_table(f"{self.name}_starts", "started_at")
        sessions = batch_df.select(SESSION_ID, "started_at", "channel").dropna()
        starts_table.append(sessions, batch)

        orders_to_upsert = filter_not_null(batch_df, "ordered_at").select(
            *_ORDER_COLUMNS, F.lit(False).alias("is_stored")
        )
        if table.exists():
            existing_orders = table.read_days(
                expand_days(collect_days(sessions, "started_at"), after=1)
            )
            affected_orders = join_lookup(
                existing_orders, sessions.select(SESSION_ID).distinct(), [SESSION_ID]
            )
            orders_to_upsert = orders_to_upsert.union(
                affected_orders.select(*_ORDER_COLUMNS, F.lit(True))
            )
        with cached(orders_to_upsert):
            candidate_starts = starts_table.read_days(
                expand_days(collect_days(orders_to_upsert, "ordered_at"), before=1)
            )
            stale_keys = (
                orders_to_upsert.where("is_stored")
                .select(SESSION_ID, "ordered_at")
                .distinct()
            )
            table.replace_keys(
                with_session_starts(
                    orders_to_upsert.drop("is_stored"), candidate_starts
                ),
                stale_keys,
                batch,
            )


def with_session_starts(orders: DataFrame, session_starts: DataFrame) -> DataFrame:
    """Join each order to the earliest start of its session in the 24 hours up to the order.

    This is a forward as-of join from the lower bound of the lookback window. Sorting those bounds together with
    the session starts finds the match without a many-to-many join of each session's orders and starts.
    """
    order_keys = orders.select(SESSION_ID, "ordered_at").where(
        F.col(SESSION_ID).isNotNull()
    )
    lookback_bounds = order_keys.withColumn(
        "moment", F.col("ordered_at") - seconds_interval(SECONDS_PER_DAY)
    )
    session_starts = join_lookup(
        session_starts, order_keys.select(SESSION_ID).distinct(), [SESSION_ID]
    )
    start_struct = F.when(
        F.col("started_at").isNotNull(), F.struct("started_at", "channel")
    )
    # A lookback bound has a null channel, so it sorts before any session start with the same timestamp.
    sort_cols = [F.col("moment"), F.col("channel")]
    events = materialize(
        union_by_name(
            [lookback_bounds, session_starts.withColumn("moment", F.col("started_at"))]
        )
    )
    matches = (
        with_next_value(events, [SESSION_ID], sort_cols, start_struct)
        .where(F.col("following.started_at") <= F.col("ordered_at"))
        .select(SESSION_ID, "ordered_at", "following.*")
    )
    return join_lookup(orders, matches, [SESSION_ID, "ordered_at"], "left").select(
        *orders.columns,
        F.col("started_at").alias("session_started_at"),
        "channel",
        whole_seconds_between("started_at", "ordered_at").alias("seconds_to_order"),
    )
