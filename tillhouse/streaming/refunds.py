"""Alerts on high weekly refund rates per product, used to detect defective production batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_total
from tillhouse.models.staging import stage_refunds
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, filter_by_ids, union_by_name
from tillhouse.operators.series import days_since_last_seen
from tillhouse.sources.dated import collect_days, date_filter, expand_days
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class RefundAlerts(StreamJob):
    """Flags sliding windows of ``window_days`` in which a product has a high refund rate.

    An alert requires at least ``min_refunds`` refunds and more than one refund per ``items_per_refund`` items sold.
    """

    name = "refund_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        staged_items: DataFrame,
        window_days: int = 7,
        min_refunds: int = 3,
        items_per_refund: int = 10,
    ):
        super().__init__(warehouse)
        self.window_days = window_days
        self.min_refunds = min_refunds
        self.items_per_refund = items_per_refund
        self.items = filter_not_null(staged_items, "product_id")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        refunds = stage_refunds(batch_df).dropna(
            subset=["order_item_refund_id", "created_at"]
        )
        product_lookup = (
            filter_by_ids(self.items, refunds, "order_item_id")
            .groupBy("order_item_id")
            .agg(F.min("product_id").alias("product_id"))
        )
        refund_cols = (
            "order_item_refund_id",
            "refund_date",
            "product_id",
            "refund_amount",
        )
        refunds_table = self.warehouse.dated_table(
            f"{self.name}_refunds", "refund_date"
        )
        refunds_table.append(
            join_lookup(refunds, product_lookup, ["order_item_id"]).select(
                *refund_cols
            ),
            batch,
        )

        window_starts = expand_days(
            collect_days(refunds, "refund_date"), before=self.window_days - 1
        )
        days_to_read = expand_days(window_starts, after=self.window_days - 1)
        alerts = self._alerts(
            refunds_table.read_days(days_to_read),
            self.items.where(date_filter("created_at", days_to_read)),
        )
        alerts_table = self.warehouse.summary_table(self.name, "window_start")
        alerts_table.replace_days(
            alerts.where(date_filter("window_start", window_starts)),
            window_starts,
            batch,
        )

    def _alerts(self, refunds: DataFrame, items: DataFrame) -> DataFrame:
        """Return the windows in which a product meets the alert thresholds.

        Rows are pre-aggregated by day before being exploded into windows. Each ID is counted once per window,
        on the first day it appears.
        """
        refunds = refunds.withColumnRenamed("refund_date", "day")
        items = items.withColumnRenamed("item_date", "day")

        def aggregate_daily_counts(
            df: DataFrame, id_col: str, count_col: str
        ) -> DataFrame:
            totals = days_since_last_seen(
                df, id_col, "day", self.window_days, ["product_id"]
            )
            return totals.withColumnRenamed("members", count_col)

        def count_distinct_in_window(count_col: str) -> Column:
            is_first_in_window = F.col("gap").isNull() | (
                F.col("gap") > F.col("offset")
            )
            return F.zeroifnull(
                F.sum(F.when(is_first_in_window, F.col(count_col)))
            ).alias(count_col)

        daily_refund_amounts = refunds.groupBy("product_id", "day").agg(
            money_total("refund_amount").alias("paid")
        )
        daily_items_sold = aggregate_daily_counts(items, "order_item_id", "items_sold")
        return (
            union_by_name(
                [
                    aggregate_daily_counts(refunds, "order_item_refund_id", "refunds"),
                    daily_refund_amounts,
                    daily_items_sold,
                ]
            )
            .withColumn(
                "offset", F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
            )
            .groupBy(
                F.date_sub("day", F.col("offset")).alias("window_start"), "product_id"
            )
            .agg(
                count_distinct_in_window("refunds"),
                money_total("paid").alias("refund_amount"),
                count_distinct_in_window("items_sold"),
            )
            .where(F.col("refunds") >= self.min_refunds)
            .where(F.col("refunds") * self.items_per_refund > F.col("items_sold"))
        )
