"""Upserts of full extracts into a table with one row per key. Keys missing from an extract are soft-deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.filters import filter_not_null
from tillhouse.sources.tables import StoredTable


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the maximum row per non-null key, comparing columns from left to right with nulls sorting lowest."""
    deduplicated = (
        filter_not_null(df, key).groupBy(key).agg(F.max(F.struct("*")).alias("row"))
    )
    return deduplicated.select(
        *[name if name == key else f"row.{name}" for name in df.columns]
    )


def load_full_extract(table: StoredTable, extract: DataFrame, key: str) -> None:
    """Overwrite the table with a deduplicated full extract."""
    table.replace(
        deduplicate_by_key(extract, key).withColumn("last_action", F.lit("unchanged"))
    )


def merge_extract(table: StoredTable, extract: DataFrame, key: str) -> None:
    """Merge a full extract into the table in a single write.

    ``last_action`` records the most recent change to each row, so merging the same extract is idempotent.
    """
    row_struct = F.struct(*extract.columns)
    target = table.read().select(key, row_struct.alias("old"), "last_action")
    source = deduplicate_by_key(extract, key).select(key, row_struct.alias("new"))
    old = F.col("old")
    new = F.col("new")
    last_action = F.col("last_action")
    action = (
        F.when(new.isNull(), "deleted")
        .when(old.isNull() | (last_action == "deleted"), "inserted")
        .when(old != new, "updated")
        .otherwise(last_action)
    )
    merged = target.join(source, key, "full").select(
        F.coalesce(new, old).alias("row"), action.alias("action")
    )
    table.replace(merged.select("row.*", F.col("action").alias("last_action")))
