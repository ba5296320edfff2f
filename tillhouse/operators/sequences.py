"""Skew-tolerant window operations on time-ordered events, for data with a hot key such as a crawler.

A window partitioned by key would sort all of a hot key's events in one task. Instead, long sequences are split
into slices that are processed independently, and one summary row per slice propagates values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_hot_keys, regenerated
from tillhouse.operators.reuse import materialize, stored

SLICE_COLUMN = "slice_no"
MAX_SEQUENCE_ROWS = 10_000

_TASK_EVENTS = 1_000_000


def split_long_sequences(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int = MAX_SEQUENCE_ROWS,
    census: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the events of keys with at most ``limit`` rows, and the deduplicated events of the remaining hot keys.

    Keys must be non-null. The first DataFrame is partitioned by key, with a partition count that scales with row count.
    The second is globally sorted and gets a ``slice_no`` that is non-decreasing in ``order_by``. A key with n rows
    has slices of sqrt(n) rows, which keeps both slice size and slice count small however its events are distributed.
    If given, ``census`` is used for the row counts. It must be a superset of the events that is cheaper to read.
    """
    key_row_count = F.col("_length")
    census = events if census is None else census
    hot_keys = stored(
        census.groupBy(*keys)
        .agg(F.count("*").alias("_length"))
        .where(key_row_count > limit)
    )
    joined_df = join_hot_keys(events, hot_keys, keys, "left")
    short_df = _repartition_by_key(
        joined_df.where(key_row_count.isNull()).select(*events.columns),
        keys,
        census.count(),
    )
    sorted_df = (
        regenerated(joined_df.where(key_row_count.isNotNull()))
        .distinct()
        .orderBy(*keys, *order_by)
    )
    slice_no = F.floor(F.monotonically_increasing_id() / F.ceil(F.sqrt(key_row_count)))
    # A global sort samples its range boundaries. Checkpoint to keep slices stable across consumers and task retries.
    long_df = materialize(
        sorted_df.select(*events.columns, slice_no.alias(SLICE_COLUMN))
    )
    return short_df, long_df.limit(0) if long_df.isEmpty() else long_df


def with_next_value(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    limit: int = MAX_SEQUENCE_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and add ``following``, the first non-null ``value`` among later events with the same key.

    ``order_by`` must have no ties between a key's distinct events. See :func:`split_long_sequences` for the other arguments.
    """
    short_df, long_df = split_long_sequences(events, keys, order_by, limit, census)
    # Short sequences have few duplicates, so reuse the window's sort to remove them.
    is_duplicate = F.row_number().over(
        _descending_window(keys, order_by)
    ) > F.rank().over(_descending_window(keys, order_by))
    short_df = (
        short_df.withColumns(
            {
                "following": _next_non_null(value, keys, order_by),
                "_is_copy": is_duplicate,
            }
        )
        .where("NOT _is_copy")
        .drop("_is_copy")
    )
    return short_df.unionByName(
        with_next_value_across_slices(long_df, keys, order_by, value)
    )


def with_next_value_across_slices(
    long_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], value: Column
) -> DataFrame:
    """Add ``following`` as in :func:`with_next_value` to the sliced events from :func:`split_long_sequences`."""
    slice_keys = [*keys, SLICE_COLUMN]
    first_value = F.min_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    next_slice_values = (
        long_df.groupBy(*slice_keys)
        .agg(first_value.alias("_first"))
        .select(
            *slice_keys,
            _next_non_null(F.col("_first"), keys, [F.col(SLICE_COLUMN)]).alias(
                "_carried"
            ),
        )
    )
    return (
        long_df.withColumn("following", _next_non_null(value, slice_keys, order_by))
        .join(next_slice_values, slice_keys, "left")
        .withColumn("following", F.coalesce("following", "_carried"))
        .drop("_carried", SLICE_COLUMN)
    )


def _repartition_by_key(
    events: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, sizing by row count. Spark sizes by compressed bytes, which badly underestimates sort memory."""
    num_partitions = row_count // _TASK_EVENTS
    if num_partitions > events.sparkSession.sparkContext.defaultParallelism:
        return events.repartition(num_partitions, *keys)
    return events.repartition(*keys)


def _next_non_null(
    value: Column, keys: Sequence[str], order_by: Sequence[Column]
) -> Column:
    return F.last(value, ignorenulls=True).over(
        _descending_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)
    )


def _descending_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    """Return a latest-first window. This avoids an unbounded following frame, which Spark rescans for every row."""
    return Window.partitionBy(*keys).orderBy(*[column.desc() for column in order_by])
