"""Joins for nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import set_default_conf

ID_RANGES = 64
BROADCAST_KEYS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each DataFrame must have one row per key."""
    combined = union_by_name(dfs)
    return combined.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in combined.columns if name not in keys]
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality."""
    return _null_safe_filter_join(rows, keys, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the complement of :func:`null_safe_semi_join`."""
    return _null_safe_filter_join(rows, keys, "left_anti")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join to a lookup with one row per key, tolerating key skew in ``rows``.

    Builds a single lazy plan that reads each side once. Spark broadcasts the lookup if its measured size is small.
    Otherwise it shuffles both sides and splits each skewed partition across multiple tasks.
    """
    set_default_conf(
        rows.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    return rows.join(regenerated(lookup), list(keys), how)


def join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized DataFrame of hot keys, with the same semantics as :func:`join_lookup`.

    Spark only splits a skewed partition at hundreds of compressed megabytes, which take gigabytes to sort. So up to
    ``BROADCAST_KEYS`` keys are broadcast regardless of the session's threshold, which avoids shuffling ``rows``.
    """
    if hot_keys.count() > BROADCAST_KEYS:
        return join_lookup(rows, hot_keys, keys, how)
    return rows.join(F.broadcast(hot_keys), list(keys), how)


def filter_by_ids(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``existing`` whose id appears in ``incoming``.

    Ids increase over time, so range predicates allow Parquet file skipping. The incoming id range is split into
    ``ID_RANGES`` buckets, each narrowed to its min and max id, so that one old id doesn't force a scan of all later data.
    """
    ids = incoming.select(key).dropna().distinct()
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return existing.limit(0)
    bucket = F.shiftright(key, ((max_id - min_id) // ID_RANGES).bit_length())
    bounds = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    in_range = F.expr(
        " OR ".join(
            f"{key} >= {lower}L AND {key} <= {upper}L" for _, lower, upper in bounds
        )
    )
    return join_lookup(existing.where(in_range), ids, [key]).select(*existing.columns)


def regenerated(rows: DataFrame) -> DataFrame:
    """Project the same data into new columns so that the next join or aggregation performs its own shuffle.

    Otherwise Spark reuses the partitioning of an earlier shuffle where it can, leaving skewed partitions unsplit.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def _null_safe_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    return rows.join(
        aliased_keys,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns],
        how,
    )
