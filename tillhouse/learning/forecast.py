"""Forecast daily revenue several weeks ahead from its trend and weekly and yearly seasonality."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, money_total
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.reuse import materialize
from tillhouse.operators.series import fill_gaps

BASELINE_WEEKS = 4
# Trend changepoints and level shifts, in days before the first forecast date.
TREND_CHANGEPOINTS = (365, 730)
LEVEL_SHIFTS = (28, 84)
# Days between the knots of the yearly seasonality spline.
SEASON_STEP = 365 / 52
# Fraction of mean daily revenue added before the log transform to avoid log(0) on days without revenue.
LOG_OFFSET = 0.25


def backtest_revenue_forecast(
    orders: DataFrame,
    horizon: int = 28,
    half_life_days: float = 365,
    ridge: float = 0.002,
) -> DataFrame:
    """Hold out the last ``horizon`` days and return their actual, baseline and forecast revenue.

    The model is a log-linear regression that gives recent days more weight. The baseline is the mean revenue for
    the same weekday over the four weeks before the holdout period.
    """
    daily_revenue = materialize(
        filter_not_null(orders, "order_date")
        .groupBy(F.col("order_date").alias("forecast_date"))
        .agg(money_total("gross_revenue").alias("actual"))
    )
    first_day, last_day = daily_revenue.agg(
        F.min("forecast_date"), F.max("forecast_date")
    ).first()
    if last_day is None:
        return daily_revenue.withColumns(
            {"baseline": F.col("actual"), "forecast": F.col("actual")}
        )

    holdout_start = last_day - timedelta(horizon - 1)
    if holdout_start < first_day:
        daily_revenue = daily_revenue.union(
            daily_revenue.limit(1).select(F.lit(holdout_start), F.lit(0.0))
        )
    day_offset = F.datediff("forecast_date", F.lit(holdout_start))
    recent_cents = F.when(day_offset.between(-7 * BASELINE_WEEKS, -1), cents("actual"))
    baseline = (
        F.sum(recent_cents).over(Window.partitionBy(F.dayofweek("forecast_date")))
        / 100
        / BASELINE_WEEKS
    )
    series = materialize(
        fill_gaps(daily_revenue, "forecast_date", ["actual"]).withColumns(
            {
                "baseline": F.zeroifnull(baseline),
                "features": _calendar_features(day_offset),
            }
        )
    )

    holdout_df = series.where(day_offset >= 0)
    output_cols = ["forecast_date", "actual", "baseline"]
    train_df = series.where(day_offset < 0).withColumn(
        "weight", F.pow(2.0, day_offset / half_life_days)
    )
    revenue = F.greatest("actual", F.lit(0.0))
    mean_revenue = train_df.agg(
        F.try_divide(F.sum(revenue * F.col("weight")), F.sum("weight"))
    ).first()[0]
    if not mean_revenue:
        return holdout_df.select(*output_cols, F.lit(0.0).alias("forecast"))
    regression = LinearRegression(
        weightCol="weight", regParam=ridge, standardization=False, solver="normal"
    )
    model = regression.fit(
        train_df.withColumn("label", F.log(revenue / mean_revenue + LOG_OFFSET))
    )
    forecast = F.greatest(F.exp("prediction") - LOG_OFFSET, F.lit(0.0)) * mean_revenue
    return model.transform(holdout_df).select(*output_cols, forecast.alias("forecast"))


def _calendar_features(day_offset: Column) -> Column:
    """Build the feature vector: piecewise linear trend in years, level shifts, one-hot weekday and yearly spline."""
    trend = F.array(
        day_offset / 365,
        *[F.least(day_offset + days, F.lit(0)) / 365 for days in TREND_CHANGEPOINTS]
    )
    shifts = F.array(*[(day_offset >= -days).cast("double") for days in LEVEL_SHIFTS])
    weekday = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda day: (F.dayofweek("forecast_date") == day).cast("double"),
    )
    week = (F.dayofyear("forecast_date") - 1) / SEASON_STEP
    season = F.transform(
        F.sequence(F.lit(0), F.lit(52)),
        lambda knot: F.greatest(1 - F.abs(week - knot), F.lit(0)),
    )
    return array_to_vector(F.concat(trend, shifts, weekday, season))
