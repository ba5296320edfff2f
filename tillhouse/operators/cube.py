"""Exact distinct counts for every grouping set of a cube, without replicating every row per grouping set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name


def distinct_cube(
    memberships: Sequence[DataFrame],
    dimensions: Sequence[str],
    counts: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Aggregate over every subset of the dimensions. ``rollup_level`` is a bitmask of the rolled-up dimensions.

    Each DataFrame holds one type of ``member``, with one row per member and cube cell. A member's ``counts`` contribute
    once per group, however many of the group's cells contain it; its ``sums`` are additive.

    Most members belong to a single cell and are pre-aggregated there. A member that spans several becomes one row with
    an array of its cells, bounded by the number of cells at the finest grain. Its groups are deduplicated within that
    row, so nothing is shuffled or held in memory per member and level.
    """
    level = F.col("rollup_level")
    preaggregated_cell = F.when(F.col("member").isNull(), F.struct(*dimensions))
    bits = {name: 2**index for index, name in enumerate(reversed(dimensions))}

    def roll_up_cell(cell: Column) -> Column:
        group_keys = [
            F.when(level.bitwiseAND(bits[name]) == 0, cell[name]).alias(name)
            for name in dimensions
        ]
        return F.struct(
            F.struct(*group_keys).alias("_group"),
            *[cell[name].alias(name) for name in sums],
        )

    def flag_first_in_group(cell: Column, index: Column) -> Column:
        return cell.withField(
            "_is_first",
            ~cell["_group"].eqNullSafe(F.get("_cells", index - 1)["_group"]),
        )

    return (
        union_by_name(
            _preaggregate_members(df, dimensions, member_type)
            for member_type, df in enumerate(memberships)
        )
        .groupBy("_kind", "member", preaggregated_cell.alias("_pooled_cell"))
        .agg(
            F.collect_list(F.struct(*dimensions, *sums)).alias("_cells"),
            *[F.max(n).alias(n) for n in counts],
        )
        .withColumn(
            "rollup_level",
            F.explode(F.expr(f"sequence(0L, {2 ** len(dimensions) - 1})")),
        )
        .withColumn("_cells", F.sort_array(F.transform("_cells", roll_up_cell)))
        .select(level, *counts, F.inline(F.transform("_cells", flag_first_in_group)))
        .groupBy(level, *[F.col("_group")[name].alias(name) for name in dimensions])
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(F.col("_is_first"), F.col(name)))).alias(name)
                for name in counts
            ],
            *[F.sum(name).alias(name) for name in sums],
        )
    )


def _preaggregate_members(
    membership: DataFrame, dimensions: Sequence[str], member_type: int
) -> DataFrame:
    measures = [
        name for name in membership.columns if name not in (*dimensions, "member")
    ]
    spans_multiple_cells = F.count("*").over(Window.partitionBy("member")) > 1
    return (
        membership.withColumn("member", F.when(spans_multiple_cells, F.col("member")))
        .groupBy(*dimensions, "member")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("_kind", F.lit(member_type))
    )
