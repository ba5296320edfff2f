"""Running aggregates and exact quantiles over groups too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.reuse import materialize


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add a ``preceding`` column with the sum, minimum or maximum of ``value_col`` over the group's earlier rows.

    ``order_col`` must be non-null and unique within a group, so aggregate ties to one row first. Rows are split into
    similarly sized range partitions, each prefixed with an offset row holding the aggregate of all earlier ranges.
    """
    # Range bounds are sampled. The checkpoint keeps them consistent across both consumers and task retries.
    ranges = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    range_window = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(F.asc_nulls_first(order_col))
        .rowsBetween(*frame)
    )
    offsets = (
        ranges.groupBy(*group_cols, "_range")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(range_window))
    )
    return (
        ranges.unionByName(offsets, allowMissingColumns=True)
        .withColumn("preceding", agg_func(value_col).over(row_window))
        .where(F.col(order_col).isNotNull())
        .drop("_range")
    )


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return rank statistics with one row per group and non-null value.

    ``ties`` counts rows with that value, ``below`` rows with a smaller one and ``group_rows`` all with a non-null one.
    """
    counts = materialize(
        filter_not_null(df, value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("ties").alias("group_rows"))
    return (
        with_preceding_aggregate(counts, group_cols, value_col, "ties", F.sum)
        .join(totals, list(group_cols))
        .select(
            *group_cols,
            value_col,
            "ties",
            F.zeroifnull("preceding").alias("below"),
            "group_rows",
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``observations`` count, ``mean`` and named quantiles, using linear interpolation.

    Unlike Spark's ``percentile``, this never holds all of a group's values in one task's memory.
    """
    value = F.col(value_col).cast("double")
    below = F.col("below")
    ties = F.col("ties")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((below <= rank) & (rank < below + ties), value))

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("group_rows") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        value_ranks(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(ties).alias("observations"),
            (F.sum(value * ties) / F.sum(ties)).alias("mean"),
            *[
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ],
        )
    )
