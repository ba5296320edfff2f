"""Top-level business metrics: revenue, growth, refunds and daily anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, round_amount, money_total
from tillhouse.functions.ratios import relative_change
from tillhouse.functions.times import month_number
from tillhouse.operators.distinct import distinct_counts
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import full_outer_join
from tillhouse.operators.series import fill_gaps
from tillhouse.schemas import SESSION_ID


def revenue_and_profit(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, profit and refunds by month. Rows without a date are grouped under a null month."""
    monthly_sales = orders.groupBy(F.col("order_month").alias("report_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        *[
            money_total(name).alias(name)
            for name in ("gross_revenue", "cogs", "gross_profit")
        ],
    )
    monthly_refunds = refunds.groupBy(F.col("refund_month").alias("report_month")).agg(
        F.count_distinct("order_item_refund_id").alias("refunds"),
        money_total("refund_amount").alias("refund_amount"),
    )
    return (
        full_outer_join(["report_month"], monthly_sales, monthly_refunds)
        .fillna(0)
        .select(
            *monthly_sales.columns,
            F.try_divide("gross_profit", "gross_revenue").alias("gross_margin"),
            "refunds",
            "refund_amount",
            round_amount(F.col("gross_revenue") - F.col("refund_amount")).alias(
                "net_revenue"
            ),
        )
    )


def growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue with month-over-month growth, year-over-year growth and a running total."""
    month_window = Window.orderBy(month_number("order_month"))

    def growth_rate(months: int) -> Column:
        # Use a range frame on the month number because lag would skip over months without orders.
        return relative_change(
            "revenue",
            F.max("revenue").over(month_window.rangeBetween(-months, -months)),
        )

    return (
        filter_not_null(orders, "order_month")
        .groupBy("order_month")
        .agg(money_total("gross_revenue").alias("revenue"))
        .withColumns(
            {
                "mom_growth": growth_rate(1),
                "yoy_growth": growth_rate(12),
                "running_revenue": F.sum(cents("revenue")).over(month_window) / 100,
            }
        )
    )


def revenue_bridge(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into traffic, conversion and order value effects.

    Each factor is changed from its previous calendar month's value to the current one in that order, so the effects
    sum to the total change. The effects are null unless the previous month had both sessions and orders.
    """
    traffic = distinct_counts(
        sessions, ["session_month"], {"sessions": SESSION_ID}
    ).toDF("report_month", "sessions")
    sales = orders.groupBy(F.col("order_month").alias("report_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        money_total("gross_revenue").alias("revenue"),
    )
    monthly_metrics = (
        full_outer_join(["report_month"], traffic, sales)
        .dropna(subset=["report_month"])
        .fillna(0)
    )

    def prev_month(metric: str) -> Column:
        return F.max(metric).over(
            Window.orderBy(month_number("report_month")).rangeBetween(-1, -1)
        )

    def scale_prev_revenue(metric: str) -> Column:
        is_comparable = (prev_month("sessions") > 0) & (prev_month("orders") > 0)
        return F.when(
            is_comparable,
            prev_month("revenue") * F.try_divide(metric, prev_month(metric)),
        )

    return monthly_metrics.withColumns(
        {
            "revenue_change": round_amount(F.col("revenue") - prev_month("revenue")),
            "traffic_effect": scale_prev_revenue("sessions") - prev_month("revenue"),
            "conversion_effect": scale_prev_revenue("orders")
            - scale_prev_revenue("sessions"),
            "order_value_effect": F.col("revenue") - scale_prev_revenue("orders"),
        }
    )


def refund_health(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute refund count, rate, amount and average days to refund by sale month and product."""
    sold_items = (
        filter_not_null(items, "order_item_id")
        .groupBy("item_month", "product_id", "order_item_id")
        .agg(F.min("item_date").alias("sold_on"))
    )
    refunded_items = refunds.groupBy("order_item_id").agg(
        money_total("refund_amount").alias("refunded"),
        F.min("refund_date").alias("refunded_on"),
    )
    return (
        sold_items.join(refunded_items, "order_item_id", "left")
        .groupBy("item_month", "product_id")
        .agg(
            F.count("*").alias("items_sold"),
            F.count("refunded").alias("items_refunded"),
            (F.count("refunded") / F.count("*")).alias("refund_rate"),
            money_total("refunded").alias("refund_amount"),
            F.avg(F.datediff("refunded_on", "sold_on")).alias("avg_days_to_refund"),
        )
    )


def refund_curve(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Estimate each product's cumulative refund rate by days since sale, for days with at least one refund.

    Recent sales have had less time to be refunded and would bias a simple rate downward, so this uses the Kaplan-Meier
    estimator, right-censoring unrefunded items at the last date in the data. A refund dated before its sale counts
    on day 0.
    """
    sold_items = (
        filter_not_null(items, "order_item_id", "item_date")
        .groupBy("order_item_id")
        .agg(
            F.min("item_date").alias("sold_on"), F.min("product_id").alias("product_id")
        )
    )
    refunded_items = refunds.groupBy("order_item_id").agg(
        F.min("refund_date").alias("refunded_on")
    )
    max_date = (
        items.select("item_date")
        .union(refunds.select("refund_date"))
        .agg(F.max("item_date"))
        .scalar()
    )
    days_observed = F.greatest(
        F.datediff(F.coalesce("refunded_on", max_date), "sold_on"), F.lit(0)
    ).cast("long")
    product_window = Window.partitionBy("product_id")
    return (
        sold_items.join(refunded_items, "order_item_id", "left")
        .withColumn("days_since_sale", days_observed)
        .groupBy("product_id", "days_since_sale")
        .agg(F.count("*").alias("at_risk"), F.count("refunded_on").alias("refunded"))
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(product_window.orderBy(F.desc("days_since_sale"))),
        )
        .where("refunded > 0")
        .withColumn("kept", 1 - F.col("refunded") / F.col("at_risk"))
        .withColumn(
            "refund_rate",
            1 - F.product("kept").over(product_window.orderBy("days_since_sale")),
        )
        .drop("kept")
    )


def daily_anomalies(
    sessions: DataFrame, orders: DataFrame, weeks: int = 8, z_threshold: float = 3.0
) -> DataFrame:
    """Flag anomalous daily session and order counts by z-score against the same weekday in the prior ``weeks``."""

    def count_by_day(
        df: DataFrame, date_col: str, id_col: str, metric: str
    ) -> DataFrame:
        return distinct_counts(
            df.withColumnRenamed(date_col, "report_date"),
            ["report_date"],
            {metric: id_col},
        )

    daily_counts = full_outer_join(
        ["report_date"],
        count_by_day(sessions, "session_date", SESSION_ID, "sessions"),
        count_by_day(orders, "order_date", "order_id", "orders"),
    ).where(F.col("report_date").isNotNull())
    metrics = ["sessions", "orders"]
    series = fill_gaps(daily_counts, "report_date", metrics).unpivot(
        "report_date", metrics, "metric", "observed"
    )

    weekday_window = Window.partitionBy("metric", F.dayofweek("report_date")).orderBy(
        "report_date"
    )
    baseline_window = weekday_window.rowsBetween(-weeks, -1)
    # Integer sums avoid rounding error: a constant baseline has zero variance, and a z-score at the threshold is exact.
    count = F.col("observed").cast("decimal(15,0)")
    total = F.sum(count).over(baseline_window)
    sum_of_squares = F.sum(count * count).over(baseline_window)
    variance = (sum_of_squares * weeks - total * total).cast("double") / (
        weeks * (weeks - 1)
    )
    return (
        series.withColumn(
            "expected",
            F.when(
                F.count("*").over(baseline_window) == weeks,
                total.cast("double") / weeks,
            ),
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("observed") - F.col("expected"), F.sqrt(variance)),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > z_threshold, F.lit(False))
        )
    )
