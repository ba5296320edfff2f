"""Resolve a location string to a data source."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import Source
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.database import Database
from tillhouse.sources.files import Folder
from tillhouse.sources.metastore import CatalogSchema
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse


def open_source(
    spark: SparkSession, location: str, infer_schema: bool = False
) -> Source:
    """Open a JDBC URL, a ``catalog:<name>`` schema or a warehouse, falling back to a directory of Parquet tables."""
    if location.startswith("catalog:"):
        return CatalogSchema(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        return Database(spark, location)
    if Folder(spark, location).has("tables"):
        return Warehouse(spark, location)
    return ParquetFolder(spark, location, infer_schema)


def read_order_snapshots(source: Source) -> DataFrame:
    """Read historical order snapshots from the warehouse, or from ``order_snapshots`` for other sources."""
    if isinstance(source, Warehouse):
        return source.snapshots("shop_orders").read_all()
    return source.read("order_snapshots")


def open_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV delivery as numbered lines from its ``export_lines`` table, falling back to its CSV files."""
    if Folder(spark, location).has("export_lines.parquet"):
        return ParquetFolder(spark, location).read("export_lines")
    return read_lines(spark, location)
