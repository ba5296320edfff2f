"""Spark catalog integration for reading raw tables and exposing warehouse tables to other tools."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import resolve_source_name
from tillhouse.sources.tables import StoredTable


class CatalogSchema:
    """The tables and views in the catalog schema ``name``, such as ``shop`` or ``lake.shop``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def read(self, table: str) -> DataFrame:
        """Read the full table."""
        return self.spark.table(
            f"{self.name}.{_quote_identifier(resolve_source_name(self.spark, table))}"
        )

    def expose(self, view: str, table: StoredTable) -> None:
        """Point a persistent view at the table's current version. No data is copied, and readers switch immediately."""
        version = table.current()
        folders = [
            folder for partition in version.folders.values() for folder in partition
        ]
        columns = {
            _quote_identifier(name): data_type
            for name, data_type in table.read(version=version).dtypes
        }
        if folders:
            path_glob = _quote_identifier(f"{table.path}/{{{','.join(folders)}}}")
            query = f"SELECT {', '.join(columns)} FROM parquet.{path_glob} WITH (mergeSchema = true)"
        else:
            typed_nulls = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            query = f"SELECT {typed_nulls} LIMIT 0"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{_quote_identifier(view)} AS {query}"
        )


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
