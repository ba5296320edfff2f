"""Entry points that train and score each model on the raw tables at ``location``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import add_ons, buyers, conversion, forecast, refunds
from tillhouse.models.shop import Shop

DEFAULT_CUTOFF = date(2024, 9, 1)


def learn_conversion(
    spark: SparkSession, location: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the conversion probability of each session on or after the cutoff."""
    shop = Shop.open(spark, location)
    return conversion.score_conversion(
        shop.sessions, shop.pageviews, shop.orders, cutoff, shop.rules
    )


def learn_landing_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each landing page's uplift over the home page and find the best page per visitor segment."""
    shop = Shop.open(spark, location)
    return conversion.estimate_landing_uplift(
        shop.sessions, shop.pageviews, shop.orders, shop.rules
    )


def learn_refund_risk(
    spark: SparkSession, location: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the 30-day refund probability of each item sold on or after the cutoff."""
    shop = Shop.open(spark, location)
    return refunds.score_refund_risk(shop.items, shop.refunds, cutoff)


def learn_repeat_purchase(
    spark: SparkSession, location: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each existing buyer orders again within 180 days of the cutoff."""
    shop = Shop.open(spark, location)
    return buyers.score_repeat_purchase(shop.orders, shop.sessions, cutoff)


def learn_customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Group all buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segments(Shop.open(spark, location).orders)


def learn_cross_sell(
    spark: SparkSession, location: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend three add-on products for each order on or after the cutoff."""
    shop = Shop.open(spark, location)
    return add_ons.recommend_add_ons(shop.orders, shop.items, cutoff)


def learn_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Backtest the daily revenue forecast with the last four weeks held out."""
    return forecast.backtest_revenue_forecast(Shop.open(spark, location).orders)
