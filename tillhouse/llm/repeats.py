"""Salting for duplicate rows, which hash partitioning would otherwise send to a single task regardless of count."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import stored

HOT_LOAD_FRACTION = 0.05


class SaltedRows(NamedTuple):
    """The ``rows`` with their ``copy`` salt column, and their total ``load``."""

    rows: DataFrame
    load: int


def salt_repeated_rows(df: DataFrame, load: Column, load_per_part: int) -> SaltedRows:
    """Compute the total load in one pass and add a ``copy`` salt column so that rows hash evenly across partitions.

    A row is hot if its duplicates together exceed ``HOT_LOAD_FRACTION`` of a partition's load. Duplicates of a hot row
    are numbered from 0; all other rows get 0 without being repartitioned. Salts are independent of partitioning and
    row order, so task retries are deterministic. Nulls compare as equal. The input must not have columns named
    ``copy``, ``copies``, ``digest`` or ``first``.
    """
    hashed = df.withColumn("digest", F.xxhash64(*df.columns))
    groups = hashed.groupBy("digest").agg(
        F.count("*").alias("copies"), F.sum(load).alias("load")
    )
    is_hot = (F.col("copies") > 1) & (F.col("load") > HOT_LOAD_FRACTION * load_per_part)
    loads = stored(
        groups.groupBy(F.when(is_hot, F.col("digest")).alias("digest")).agg(
            F.sum("load").alias("load")
        )
    )
    has_digest = F.col("digest").isNotNull()
    total_load, hot_load = loads.agg(
        F.zeroifnull(F.sum("load")), F.sum(F.when(has_digest, F.col("load")))
    ).first()

    zero_salt_columns = [*df.columns, F.lit(0).cast("long").alias("copy")]
    if hot_load is None:
        return SaltedRows(df.select(zero_salt_columns), total_load)
    hot_keys = loads.where(has_digest).select("digest")
    hot_counts = (
        join_lookup(hashed, hot_keys, ["digest"])
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
    )
    cold_rows = join_lookup(hashed, hot_keys, ["digest"], "left_anti").select(
        zero_salt_columns
    )
    return SaltedRows(
        cold_rows.unionByName(
            _explode_copies(hot_counts, hot_load // load_per_part + 1)
        ),
        total_load,
    )


def _explode_copies(row_counts: DataFrame, num_partitions: int) -> DataFrame:
    """Explode each row into its n copies, in sqrt(n) chunks of sqrt(n) so that no single task generates them all."""
    chunk_size = F.ceil(F.sqrt("copies"))
    last_copy = F.col("copies") - 1
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy, chunk_size))
    )
    salts = F.sequence("first", F.least(F.col("first") + chunk_size - 1, last_copy))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("copy", F.explode(salts))
        .drop("copies", "first")
    )
