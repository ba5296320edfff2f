"""Predict the refund risk of order items at the time of sale."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECONDS_PER_DAY, month_start, seconds_interval
from tillhouse.learning.logistic import fit_logistic
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import materialize


def score_refund_risk(
    items: DataFrame, refunds: DataFrame, cutoff: date, window_days: int = 30
) -> DataFrame:
    """Score each item sold on or after ``cutoff`` with its probability of a refund within ``window_days``.

    Training uses only items whose refund window closed before the cutoff. Each product-month batch gets its own
    coefficient during training, so that one bad batch doesn't permanently inflate the product's risk score.
    """
    product = F.col("product_id").cast("string")
    labeled_df = materialize(
        _with_refund_label(items, refunds, window_days)
    ).withColumn("product", product)
    train_df = labeled_df.where(F.col("sold_at") < cutoff - timedelta(window_days + 1))
    batch = F.concat_ws(" ", "product", month_start("sold_at"))
    score = fit_logistic(
        train_df.withColumn("batch", batch),
        ["product", "batch"],
        "refunded",
        prior_sd=0.7,
    )
    scoring_df = labeled_df.where(F.col("sold_at") >= cutoff).withColumn(
        "batch", F.lit(None).cast("string")
    )
    return score(scoring_df).select("order_item_id", "product_id", "refunded", "score")


def _with_refund_label(
    items: DataFrame, refunds: DataFrame, window_days: int
) -> DataFrame:
    sold_items = (
        filter_not_null(items, "order_item_id", "created_at")
        .groupBy("order_item_id")
        .agg(
            F.min("created_at").alias("sold_at"),
            F.min("product_id").alias("product_id"),
        )
    )
    items_with_refunds = sold_items.join(
        refunds.select("order_item_id").distinct(), "order_item_id"
    )
    deadline = F.col("sold_at") + seconds_interval(window_days * SECONDS_PER_DAY)
    refunded_in_window = (
        join_lookup(refunds, items_with_refunds, ["order_item_id"])
        .where(F.col("created_at").between(F.col("sold_at"), deadline))
        .select("order_item_id", F.lit(True).alias("refunded"))
        .distinct()
    )
    return sold_items.join(refunded_in_window, "order_item_id", "left").fillna(False)
