"""Exact distinct counts of integer ids using bitmaps.

``count_distinct`` shuffles one row per group and id, which for a primary key means every row. Ids are assigned
sequentially, so 64 consecutive ids usually share a partition and can be shuffled as a single 64-bit word. Sparse ids
are still counted exactly, at the usual shuffle cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import join_lookup


def distinct_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    ids: Mapping[str, ColumnOrName],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the distinct non-null values of each of ``ids`` and sum each of ``sums``, per group.

    The mapping keys are the output column names.
    """
    sums, id_type = sums or {}, F.col("_kind")

    def count_distinct_at(position: int) -> Column:
        return F.zeroifnull(F.sum(F.when(id_type == position, F.col("_ids"))))

    return (
        df.select("*", F.posexplode(F.array(*ids.values())).alias("_kind", "_id"))
        .groupBy(*group_cols, id_type, _word_index("_id"))
        .agg(
            _count_distinct_in_word("_id").alias("_ids"),
            *[F.sum(value).alias(name) for name, value in sums.items()],
        )
        .groupBy(*group_cols)
        .agg(
            *[
                count_distinct_at(position).alias(name)
                for position, name in enumerate(ids)
            ],
            *[F.sum(F.when(id_type == 0, F.col(name))).alias(name) for name in sums],
        )
    )


def distinct_ids_and_counts(
    df: DataFrame, group_cols: Sequence[str], listed: str, counted: str
) -> DataFrame:
    """List each group's distinct ``listed`` ids and count its distinct ``counted`` ids, in one scan and shuffle.

    Rows where ``is_listed`` is true hold one listed ``id`` and its row count in ``rows``. The other rows hold partial
    counts in ``ids`` that sum to the distinct count; their ``id`` is not meaningful, but is evenly distributed.
    """
    is_listed = F.col("_kind") == 0
    grouping_key = F.when(is_listed, F.col("_id")).otherwise(_word_index("_id"))
    return (
        df.select(
            *group_cols, F.posexplode(F.array(listed, counted)).alias("_kind", "_id")
        )
        .groupBy(*group_cols, is_listed.alias("is_listed"), grouping_key.alias("id"))
        .agg(
            F.zeroifnull(_count_distinct_in_word("_id")).alias("ids"),
            F.count("*").alias("rows"),
        )
    )


def build_id_bitmaps(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Pack each group's distinct ids into bitmaps of up to 64 ids per row. ``ids`` is each bitmap's cardinality."""
    return df.groupBy(*group_cols, _word_index(key).alias("_word")).agg(
        F.bit_or(_bit_mask(key)).alias("_mask"),
        F.zeroifnull(_count_distinct_in_word(key)).alias("ids"),
    )


def join_bitmaps(bitmaps: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left join :func:`build_id_bitmaps` output to ``details`` on id membership, without unpacking the bitmaps."""
    contains_id = (F.col("_word") == _word_index(key)) & (
        F.col("_mask").bitwiseAND(_bit_mask(key)) != 0
    )
    return bitmaps.join(details, contains_id, "left").drop("_word", "_mask", "ids")


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated id, plus all rows for up to seven other ids in the same block of eight."""
    blocks = df.withColumn("_block", F.shiftright(key, 3))
    has_duplicates = (F.count(key) > _count_distinct_in_word(key)).alias("_has_repeat")
    candidate_blocks = blocks.groupBy("_block").agg(has_duplicates).where("_has_repeat")
    return join_lookup(blocks, candidate_blocks, ["_block"]).select(*df.columns)


def _word_index(key: str) -> Column:
    return F.shiftright(key, 6)


def _bit_mask(key: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )


def _count_distinct_in_word(key: str) -> Column:
    """Return an aggregate that counts distinct ids. All ids in the group must fall in the same 64-bit word."""
    return F.bit_count(F.bit_or(_bit_mask(key)))
