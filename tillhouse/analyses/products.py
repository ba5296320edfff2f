"""Product analyses: sales mix, cross-sells, next purchases, price changes and launch impact."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, money_total, to_the_cent
from tillhouse.functions.ratios import relative_change, share_within
from tillhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import MAX_SEQUENCE_ROWS, with_next_value
from tillhouse.operators.series import days_since_last_seen
from tillhouse.schemas import SESSION_ID
from tillhouse.sources.dated import collect_days, date_filter


def mix(item_sales: DataFrame) -> DataFrame:
    """Compute each product's unit share, revenue share and revenue rank from the monthly item sales."""
    revenue_window = Window.partitionBy("item_month").orderBy(
        to_the_cent("item_gross_revenue").desc_nulls_last()
    )
    return item_sales.select(
        "item_month",
        "product_id",
        "product_name",
        "items_sold",
        "item_gross_revenue",
        share_within("items_sold", "item_month").alias("unit_share"),
        share_within(cents("item_gross_revenue"), "item_month").alias("revenue_share"),
        F.dense_rank().over(revenue_window).cast("long").alias("revenue_rank"),
    )


def order_value_drivers(items: DataFrame) -> DataFrame:
    """Decompose monthly average order value into basket size and item price, and into primary and cross-sell value."""
    order_count = F.count_distinct("order_id")
    item_count = F.count("*")
    revenue = money_total("item_revenue")
    is_cross_sell = F.col("is_cross_sell_item") == 1
    return (
        filter_not_null(items, "order_id")
        .groupBy("item_month")
        .agg(
            order_count.alias("orders"),
            item_count.alias("item_rows"),
            revenue.alias("revenue"),
            (revenue / order_count).alias("aov"),
            (item_count / order_count).alias("items_per_order"),
            (revenue / item_count).alias("avg_item_price"),
            (
                money_total(F.when(~is_cross_sell, F.col("item_revenue"))) / order_count
            ).alias("primary_aov"),
            (
                money_total(F.when(is_cross_sell, F.col("item_revenue"))) / order_count
            ).alias("cross_sell_aov"),
        )
    )


def filter_cross_sell_items(items: DataFrame) -> DataFrame:
    """Return the cross-sell (non-primary) order items."""
    return items.where(F.col("is_primary_item") == 0)


def cross_sell_matrix(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the order count and cross-sell revenue for each pair of primary and cross-sell products."""
    primary_products = (
        orders.select("order_id", "primary_product_id").dropna().distinct()
    )
    cross_sells = (
        filter_not_null(filter_cross_sell_items(items), "product_id")
        .groupBy("order_id", F.col("product_id").alias("added_product_id"))
        .agg(money_total("item_revenue").alias("added_revenue"))
    )
    totals = primary_products.groupBy("primary_product_id").agg(
        F.count("*").alias("primary_orders")
    )
    return (
        primary_products.join(cross_sells, "order_id")
        .groupBy("primary_product_id", "added_product_id")
        .agg(
            F.count("*").alias("orders"),
            money_total("added_revenue").alias("added_revenue"),
        )
        .join(totals, "primary_product_id")
        .withColumn("order_share", F.col("orders") / F.col("primary_orders"))
    )


def attach_rate(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the share of orders with at least one cross-sell item, by month and primary product."""
    cross_sell_orders = (
        filter_cross_sell_items(items)
        .select("order_id")
        .distinct()
        .withColumn("attached", F.lit(True))
    )
    return (
        filter_not_null(orders, "order_id")
        .select("order_month", "primary_product_id", "order_id")
        .distinct()
        .join(cross_sell_orders, "order_id", "left")
        .groupBy("order_month", "primary_product_id")
        .agg(F.count("*").alias("orders"), F.count("attached").alias("attached_orders"))
        .withColumn("attach_rate", F.col("attached_orders") / F.col("orders"))
    )


def next_purchases(orders: DataFrame, limit: int = MAX_SEQUENCE_ROWS) -> DataFrame:
    """Summarize what buyers of each primary product order next, with order counts and average days between orders.

    ``next_product_id`` is null where the buyer has not ordered again.
    """
    deduplicated_orders = (
        filter_not_null(
            orders, "user_id", "order_id", "created_at", "primary_product_id"
        )
        .groupBy("user_id", "order_id")
        .agg(
            F.min("created_at").alias("placed_at"),
            F.min("primary_product_id").alias("product_id"),
        )
    )
    sort_keys = [F.col("placed_at"), F.col("order_id")]
    days_until_next = (
        seconds_between("placed_at", "following.placed_at") / SECONDS_PER_DAY
    )
    return (
        with_next_value(
            materialize(deduplicated_orders),
            ["user_id"],
            sort_keys,
            F.struct("product_id", "placed_at"),
            limit,
        )
        .groupBy("product_id", F.col("following.product_id").alias("next_product_id"))
        .agg(
            F.count("*").alias("orders"), F.avg(days_until_next).alias("avg_days_until")
        )
        .withColumn("order_share", share_within("orders", "product_id"))
    )


def price_history(
    items: DataFrame, min_price_items: int = 3, min_demand_items: int = 10
) -> DataFrame:
    """Infer each product's list price periods, with the change in price and daily demand from the previous period.

    The source has no price list. A day's price is the mode of its positive prices, with ties going to the higher one.
    It becomes the list price if ``min_price_items`` are sold at it before the daily price changes, which captures price
    increases and promotions but ignores one-off coupons. A list price is effective until the next one starts, or until
    the latest sale date of any product. Demand is items sold per day in the period, and is null for periods with fewer
    than ``min_demand_items`` items.
    """
    daily_prices = (
        filter_not_null(items, "product_id", "item_date")
        .where(F.col("item_revenue") > 0)
        .groupBy("product_id", F.col("item_date").alias("first_day"), "item_revenue")
        .count()
        .groupBy("product_id", "first_day")
        .agg(
            F.max_by("item_revenue", F.struct("count", "item_revenue")).alias(
                "list_price"
            ),
            F.max("count").alias("at_price"),
            F.sum("count").alias("item_rows"),
        )
    )
    daily_prices = materialize(daily_prices)
    product_window = Window.partitionBy("product_id").orderBy("first_day")

    def merge_price_runs(prices: DataFrame) -> DataFrame:
        return (
            prices.withColumn(
                "is_change",
                F.col("list_price") != F.lag("list_price").over(product_window),
            )
            .withColumn("run", F.count_if("is_change").over(product_window))
            .groupBy("product_id", "run", "list_price")
            .agg(
                F.min("first_day").alias("first_day"),
                *[F.sum(c).alias(c) for c in ("at_price", "item_rows")]
            )
        )

    def change_from_previous(metric_col: str) -> Column:
        return relative_change(metric_col, F.lag(metric_col).over(product_window))

    confirmed_price = F.when(F.col("at_price") >= min_price_items, F.col("list_price"))
    effective_price = F.last(confirmed_price, ignorenulls=True).over(product_window)
    periods = merge_price_runs(
        filter_not_null(
            merge_price_runs(daily_prices).withColumn("list_price", effective_price),
            "list_price",
        )
    )
    last_day = F.coalesce(
        F.lead("first_day").over(product_window) - 1, "last_sale"
    ).alias("last_day")
    demand = F.col("item_rows") / (F.datediff("last_day", "first_day") + 1)
    return (
        periods.withColumn("last_sale", daily_prices.agg(F.max("first_day")).scalar())
        .select("product_id", "list_price", "first_day", last_day, "item_rows")
        .withColumn(
            "items_per_day", F.when(F.col("item_rows") >= min_demand_items, demand)
        )
        .withColumns(
            {
                "price_change": change_from_previous("list_price"),
                "demand_change": change_from_previous("items_per_day"),
            }
        )
    )


def launch_impact(
    products: DataFrame, sessions: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """Compare shop-wide traffic, conversion and order value in the ``days`` before and after each launch.

    The launch day belongs to the "after" period. Sessions and orders are pre-aggregated by day, so overlapping periods
    don't duplicate their rows in the join.
    """
    periods = (
        filter_not_null(products, "product_id", "launch_date")
        .groupBy("product_id")
        .agg(F.min("launch_date").cast("date").alias("launch_day"))
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
        .withColumn("period", F.when(F.col("offset") < 0, "before").otherwise("after"))
        .withColumn("day", F.date_add("launch_day", F.col("offset")))
    )
    period_filter = date_filter("day", collect_days(periods, "day"))
    sessions = sessions.withColumnRenamed("session_date", "day").where(period_filter)
    orders = orders.withColumnRenamed("order_date", "day").where(period_filter)
    daily_metrics = union_by_name(
        [
            days_since_last_seen(sessions, SESSION_ID, "day", days).withColumnRenamed(
                "members", "sessions"
            ),
            days_since_last_seen(orders, "order_id", "day", days).withColumnRenamed(
                "members", "orders"
            ),
            orders.groupBy("day").agg(money_total("gross_revenue").alias("revenue")),
        ]
    )
    is_first_in_period = F.col("gap").isNull() | (F.col("gap") > F.pmod("offset", days))
    return (
        periods.join(daily_metrics, "day", "left")
        .groupBy("product_id", "period", "launch_day")
        .agg(
            F.zeroifnull(F.sum(F.when(is_first_in_period, F.col("sessions")))).alias(
                "sessions"
            ),
            F.zeroifnull(F.sum(F.when(is_first_in_period, F.col("orders")))).alias(
                "orders"
            ),
            money_total("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", F.try_divide("orders", "sessions"))
        .withColumn("aov", F.try_divide("revenue", "orders"))
    )


def basket_rules(
    items: DataFrame, min_baskets: int = 3, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine association rules with FP-growth from the itemsets that meet both ``min_baskets`` and ``min_share``."""
    order_products = materialize(
        items.select("order_id", "product_id").dropna().distinct()
    )
    basket_count = order_products.select("order_id").distinct().count()
    min_support_count = max(min_baskets, ceil(basket_count * min_share))

    # Infrequent products can't be in a frequent itemset. Dropping them caps basket size at the frequent product count.
    frequent_products = (
        order_products.groupBy("product_id")
        .count()
        .where(F.col("count") >= min_support_count)
    )
    baskets = (
        join_lookup(order_products, frequent_products, ["product_id"], "left")
        .groupBy("order_id")
        .agg(
            F.collect_list(
                F.when(F.col("count").isNotNull(), F.col("product_id"))
            ).alias("items")
        )
    )
    # FPGrowth takes a fraction and rounds it up to a basket count; subtracting 0.5 guards against floating-point error.
    min_support = min(1.0, (min_support_count - 0.5) / max(basket_count, 1))
    rules = (
        FPGrowth(minSupport=min_support, minConfidence=0.0)
        .fit(baskets)
        .associationRules
    )
    return rules.select(
        F.array_join(F.sort_array("antecedent").cast("array<string>"), ",").alias(
            "antecedent"
        ),
        F.col("consequent")[0].alias("consequent_id"),
        F.round(F.col("support") * basket_count).cast("long").alias("baskets"),
        "support",
        "confidence",
        "lift",
    )
