"""Streaming ingestion of CSV files into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.plans.incremental import (
    QUARANTINE_TABLE,
    ingest_delivery,
    require_mart_sources,
)
from tillhouse.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from tillhouse.sources.csv_files import number_lines
from tillhouse.sources.tables import Batch
from tillhouse.streaming.job import StreamJob


class CsvLanding(StreamJob):
    """Ingests each micro-batch as a delivery: appends valid lines, quarantines invalid ones and updates the marts.

    Consumes the stream from :func:`tillhouse.sources.csv_files.stream_text`. Files must land atomically, via a rename.
    Spark reads each path only once, so a file that reuses a name must land in a new subfolder.
    """

    name = "csv_landing"

    def require_fit_warehouse(self) -> None:
        require_mart_sources(self.warehouse)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # The ledger of loaded files makes batch replays idempotent.
        ingest_delivery(self.warehouse, number_lines(batch_df), streamed=True)

    def result(self) -> DataFrame:
        """Return each file's accepted row count, rejected line count and ID range, computed from the stored tables."""
        rejected_df = self.warehouse.read(QUARANTINE_TABLE).withColumn(
            "id", F.lit(None).cast("long")
        )
        accepted_dfs = [
            self.warehouse.read(table).withColumns(
                {
                    "source_table": F.lit(table),
                    "id": F.col(SOURCE_SCHEMAS[table].names[0]),
                }
            )
            for table in SOURCE_TABLES
            if self.warehouse.table(table).exists()
            and "file_name" in self.warehouse.read(table).columns
        ]
        group_cols = ["source_table", "file_name"]
        return (
            union_by_name(
                [
                    rejected_df.select(*group_cols, "id", "reason"),
                    *[df.select(*group_cols, "id") for df in accepted_dfs],
                ]
            )
            .where(F.col("file_name").isNotNull())
            .groupBy(*group_cols)
            .agg(
                F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
                F.count("reason").alias("rejected_lines"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
        )
