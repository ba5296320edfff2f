"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.reuse import materialize
from tillhouse.session import set_default_conf

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, so Spark's 64 MB default can exhaust memory on small executors.
    """
    set_default_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * max(map(len, df.columns)) + "work"


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace columns derived from an expensive expression. ``explode`` prevents re-evaluating it per column."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, F.explode(F.array(expr)))
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def estimate_num_partitions(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Estimate the partition count needed for each partition to hold about ``target_size``. Triggers one Spark job."""
    return int(df.agg(F.sum(row_size)).first()[0] or 0) // target_size + 1


def hash_partition_id(num_partitions: int | Column, *keys: str | Column) -> Column:
    """Compute a deterministic partition ID from the keys, so a retried task assigns rows to the same partitions."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and remove its upstream shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so select("*") is needed to pick it up.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
