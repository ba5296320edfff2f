"""Parquet source that stores each table as ``<table>.parquet``, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import SCHEMAS
from tillhouse.sources import UNLIMITED_FILE_AGE, resolve_source_name


class ParquetFolder:
    """Reads the shop's tables with their declared schemas, or with the file schemas if ``infer_schema`` is set."""

    def __init__(self, spark: SparkSession, path: str, infer_schema: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.infer_schema = infer_schema

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        reader = (
            self.spark.read
            if self.infer_schema
            else self.spark.read.schema(SCHEMAS[table])
        )
        return reader.parquet(
            f"{self.path}/{resolve_source_name(self.spark, table)}.parquet"
        )

    def stream(self, table: str, max_bytes_per_trigger: int = 64 * 2**30) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
        )
        # Use a glob, which can also match a single file. A plain path would have to be a directory.
        return reader.schema(SCHEMAS[table]).parquet(
            f"{self.path}/{{{resolve_source_name(self.spark, table)}.parquet}}"
        )
