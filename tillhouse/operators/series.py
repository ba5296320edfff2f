"""Operators on calendar time series: DataFrames whose size is bounded by the number of days or months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    index_col: str,
    measure_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each date or number missing from ``index_col``, up to its last value or ``until``."""
    gap_end = (
        F.lead(index_col).over(Window.partitionBy(*group_cols).orderBy(index_col)) - 1
    )
    fill_end = F.coalesce(gap_end, F.col(index_col) if until is None else until)
    is_original = F.col("_filled") == F.col(index_col)
    return (
        df.withColumn("_last", fill_end)
        .withColumn("_filled", F.explode(F.sequence(index_col, "_last")))
        .withColumns(
            {
                name: F.zeroifnull(F.when(is_original, F.col(name)))
                for name in measure_cols
            }
        )
        .withColumn(index_col, F.col("_filled"))
        .drop("_filled", "_last")
    )


def days_since_last_seen(
    df: DataFrame,
    member_col: str,
    date_col: str,
    horizon: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count distinct ``members`` by date and ``gap``, the number of days since the member was last seen.

    ``gap`` is null on a member's first day and is capped at ``horizon``. The result supports exact distinct
    counts over any period of up to ``horizon`` days: sum ``members`` over the period's rows whose gap
    reaches back before the start of the period.
    """
    gap = F.datediff(
        date_col,
        F.lag(date_col).over(
            Window.partitionBy(*group_cols, member_col).orderBy(date_col)
        ),
    )
    return (
        df.select(*group_cols, member_col, date_col)
        .dropna(subset=[member_col, date_col])
        .distinct()
        .withColumn("gap", gap)
        .groupBy(
            *group_cols,
            date_col,
            F.when(F.col("gap") > horizon, horizon).otherwise(F.col("gap")).alias("gap")
        )
        .agg(F.count("*").alias("members"))
    )
