"""The root storage location for all job output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently, new_scratch_dir
from tillhouse.sources.dated import DatePartitionedTable
from tillhouse.sources.files import Folder
from tillhouse.sources.snapshots import SnapshotStore
from tillhouse.sources.tables import Batch, StoredTable


class WarehouseConflictError(ValueError):
    """Raised when a job would overwrite results that another job maintains from different source data."""


class Warehouse:
    """Stores tables under ``tables/<name>`` and snapshots under ``raw/<table>/snapshot_id=<id>``.

    If no location is given, an empty warehouse is created in the cluster's shared scratch space. ``grain`` sets
    the partition granularity of new date-partitioned tables and defaults to the ``spark.tillhouse.grain`` setting.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, grain: str | None = None
    ):
        self.spark = spark
        self.location = (location or new_scratch_dir(spark)).rstrip("/")
        self.grain = grain or spark.conf.get("spark.tillhouse.grain", "month")

    def table(self, name: str) -> StoredTable:
        """Return the named table, which need not exist yet. Existing date partitioning is preserved."""
        table = StoredTable(self.spark, f"{self.location}/tables/{name}")
        time_col = table.current().partitioned_by
        return self.dated_table(name, time_col) if time_col else table

    def dated_table(self, name: str, time_col: str) -> DatePartitionedTable:
        """Return the named table, partitioned by the date of ``time_col``."""
        return DatePartitionedTable(
            self.spark, f"{self.location}/tables/{name}", time_col, self.grain
        )

    def summary_table(self, name: str, time_col: str) -> DatePartitionedTable:
        """Return a :meth:`dated_table` for aggregates, always partitioned by month because they stay small."""
        return DatePartitionedTable(
            self.spark, f"{self.location}/tables/{name}", time_col, "month"
        )

    def snapshots(self, table: str) -> SnapshotStore:
        """Return the snapshot store for a source table."""
        return SnapshotStore(
            self.spark,
            f"{self.location}/raw/{table}",
            aside=f"{self.location}/aside/{table}",
        )

    def table_names(self) -> list[str]:
        """List the names of all published tables."""
        names = Folder(self.spark, self.location).names("tables")
        return [name for name in names if self.table(name).exists()]

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.table(table).read()

    def append_raw(self, dfs_by_table: Mapping[str, DataFrame], batch: Batch) -> None:
        """Append one batch to several raw tables concurrently, partitioned by ``created_at``."""
        tables = {name: self.dated_table(name, "created_at") for name in dfs_by_table}
        run_concurrently(
            self.spark,
            lambda name: tables[name].append(dfs_by_table[name], batch),
            tables,
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table."""
        self.table(table).replace(df)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
