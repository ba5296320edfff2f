"""Reconcile metrics across tables and explain any discrepancies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_total, to_the_cent
from tillhouse.models import marts
from tillhouse.models.shop import Shop
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SESSION_ID


def reconcile_orders_with_items(
    raw_orders: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Return orders whose units, price or cost differ from their item totals, with the first ``problem`` found."""

    def aggregate_by_order(df: DataFrame, prefix: str, units: Column) -> DataFrame:
        return (
            filter_not_null(df, "order_id")
            .distinct()
            .groupBy("order_id")
            .agg(
                F.count("*").alias(f"{prefix}_rows"),
                F.zeroifnull(F.sum(units)).alias(f"{prefix}_units"),
                money_total(to_the_cent("price_usd")).alias(f"{prefix}_price"),
                money_total(to_the_cent("cogs_usd")).alias(f"{prefix}_cogs"),
            )
        )

    metrics = ("units", "price", "cogs")
    problem = F.coalesce(
        F.when(F.col("order_rows").isNull(), "no_order"),
        F.when(F.col("item_rows").isNull(), "no_items"),
        F.when(F.col("order_rows") > 1, "conflicting_order"),
        *[
            F.when(F.col(f"order_{metric}") != F.col(f"item_{metric}"), metric)
            for metric in metrics
        ],
    )
    metric_cols = [
        f"{prefix}_{metric}" for metric in metrics for prefix in ("order", "item")
    ]
    return (
        aggregate_by_order(raw_orders, "order", F.col("items_purchased"))
        .join(aggregate_by_order(raw_items, "item", F.lit(1)), "order_id", "full")
        .select("order_id", problem.alias("problem"), *metric_cols)
        .where(F.col("problem").isNotNull())
    )


def reconcile_refunds_with_items(
    raw_refunds: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Return refunded items that are unknown, over-refunded, or refunded before the sale or under the wrong order."""
    refund_totals = (
        raw_refunds.distinct()
        .groupBy("order_item_id", "order_id")
        .agg(
            F.count("*").alias("refunds"),
            money_total(to_the_cent("refund_amount_usd")).alias("refund_amount"),
            F.min("created_at").alias("refunded_at"),
        )
    )
    sales = (
        join_lookup(
            raw_items, raw_refunds.select("order_item_id").distinct(), ["order_item_id"]
        )
        .groupBy("order_item_id", "order_id")
        .agg(
            F.count("*").alias("item_rows"),
            to_the_cent(F.max("price_usd")).alias("item_price"),
            F.min("created_at").alias("sold_at"),
        )
    )
    has_order_id = F.col("order_id").isNotNull()
    is_sale = F.col("item_rows").isNotNull()
    flags = {
        "unknown_item": ~F.bool_or(is_sale),
        "over_refunded": money_total("refund_amount") > F.max("item_price"),
        "before_sale": F.min("refunded_at") < F.min("sold_at"),
        "wrong_order": F.bool_or(has_order_id & ~is_sale)
        & F.bool_or(has_order_id & is_sale),
    }
    return (
        filter_not_null(refund_totals, "order_item_id")
        .join(sales, ["order_item_id", "order_id"], "full")
        .groupBy("order_item_id")
        .agg(
            F.sum("refunds").alias("refunds"),
            money_total("refund_amount").alias("refund_amount"),
            F.max("item_price").alias("item_price"),
            *[
                F.coalesce(condition, F.lit(False)).alias(name)
                for name, condition in flags.items()
            ],
        )
        .where(F.greatest(*flags))
    )


def reconcile_marts_with_source(shop: Shop) -> DataFrame:
    """Report the source total, amounts dropped or inflated by joins, and mart total for four mart columns.

    The join fan-out (``times``) of each source amount is derived from the source keys alone, so the mart total
    serves as an independent check.
    """
    product_mart = materialize(
        marts.product_items(shop.items, shop.refunds, shop.products)
    )
    left_join_fanout = F.greatest("times", F.lit(1))
    order_fanout = _compute_join_fanout(
        shop.orders, "gross_revenue", "primary_product_id", shop.products, "product_id"
    )
    item_fanout = _compute_join_fanout(
        shop.items, "item_revenue", "product_id", shop.products, "product_id"
    )
    session_fanout = _compute_join_fanout(
        shop.orders, "gross_revenue", SESSION_ID, shop.sessions, SESSION_ID
    )
    fanout_by_column = {
        ("mart_daily_orders", "gross_revenue"): order_fanout.withColumn(
            "times", left_join_fanout
        ),
        ("mart_traffic_summary", "gross_revenue"): session_fanout,
        ("mart_product_items", "item_gross_revenue"): item_fanout.withColumn(
            "times", left_join_fanout
        ),
        ("mart_product_items", "refund_amount"): _compute_refund_fanout(
            shop, product_mart
        ),
    }
    mart_dfs = {
        "mart_daily_orders": marts.daily_orders(shop.orders, shop.products),
        "mart_traffic_summary": marts.traffic_summary(shop.sessions, shop.orders),
        "mart_product_items": product_mart,
    }
    amount = F.col("amount")
    fanout = F.zeroifnull("times")
    return union_by_name(
        union_by_name(
            [fanout_df, mart_dfs[model].select(F.col(column).alias("in_mart"))]
        ).agg(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            money_total(amount).alias("source_total"),
            money_total(F.when(fanout == 0, amount)).alias("dropped_amount"),
            money_total(F.when(fanout > 1, amount * (fanout - 1))).alias(
                "inflated_amount"
            ),
            money_total("in_mart").alias("mart_total"),
        )
        for (model, column), fanout_df in fanout_by_column.items()
    )


def _compute_join_fanout(
    left_df: DataFrame,
    amount_col: str,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
) -> DataFrame:
    match_counts = right_df.groupBy(F.col(right_key).alias(left_key)).agg(
        F.count("*").alias("times")
    )
    return (
        left_df.groupBy(left_key)
        .agg(money_total(amount_col).alias("amount"))
        .join(match_counts, left_key, "left")
    )


def _compute_refund_fanout(shop: Shop, product_mart: DataFrame) -> DataFrame:
    """Compute each refund's fan-out: its item rows multiplied by the product's mart rows in the refund month."""
    mart_row_counts = product_mart.groupBy(
        F.col("item_month").alias("refund_month"), "product_id"
    ).count()
    refunds = marts.join_refunds_to_products(shop.refunds, shop.items)
    return (
        join_lookup(refunds, mart_row_counts, ["refund_month", "product_id"], "left")
        .groupBy("order_item_id", "refund_month")
        .agg(
            F.max("refund_amount").alias("amount"),
            F.sum(F.col("item_rows") * F.col("count")).alias("times"),
        )
    )
