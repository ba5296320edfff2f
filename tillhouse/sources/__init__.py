"""Readers and writers for Parquet directories, CSV deliveries, databases, snapshots and warehouse tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream ignores files with a timestamp more than a week older than the newest file (maxFileAge).
UNLIMITED_FILE_AGE = "36500d"


class Source(Protocol):
    """A data source that reads tables by name."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read the full table."""


def resolve_source_name(spark: SparkSession, table: str) -> str:
    """Return the table's source system name from ``spark.tillhouse.table.<table>``, defaulting to ``table``."""
    return spark.conf.get(f"spark.tillhouse.table.{table}", table)
