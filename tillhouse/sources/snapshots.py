"""Parquet table snapshots, timestamped to the minute and retained so earlier loads can be audited or restored."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder

_PARTITION_PREFIX = "snapshot_id="


def format_snapshot_id(timestamp: datetime) -> str:
    """Format a timestamp as a chronologically sortable snapshot ID. Naive timestamps are treated as UTC."""
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).strftime(
        "%Y%m%d_%H%M"
    )


def folder_name(snapshot_id: str) -> str:
    """Validate the snapshot ID as a folder name to prevent path traversal, and return it unchanged."""
    if not re.fullmatch(r"[0-9A-Za-z][\w.-]*", snapshot_id):
        raise ValueError(f"{snapshot_id!r} cannot name a snapshot folder")
    return snapshot_id


def list_snapshot_ids(snapshots_df: DataFrame) -> list[str]:
    """Return the distinct snapshot IDs, oldest first. There is only one per run, so they are safe to collect."""
    return sorted(
        row.snapshot_id
        for row in snapshots_df.select("snapshot_id").distinct().collect()
    )


def select_snapshot(snapshots_df: DataFrame, snapshot_id: str | None) -> DataFrame:
    """Return the rows of one snapshot, or an empty DataFrame if ``snapshot_id`` is ``None``."""
    return snapshots_df.where(F.col("snapshot_id") == F.lit(snapshot_id)).drop(
        "snapshot_id"
    )


def select_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return select_snapshot(
        snapshots_df, max(list_snapshot_ids(snapshots_df), default=None)
    )


class SnapshotStore:
    """Stores a table's snapshots as plain Parquet at ``<path>/snapshot_id=<id>``, readable by any tool.

    Staged writes and backups of overwritten snapshots are kept outside that path, in the ``aside`` folder.
    """

    def __init__(self, spark: SparkSession, path: str, aside: str):
        self.spark = spark
        self.path = path
        self.aside = aside

    def ids(self) -> list[str]:
        """Return the snapshot IDs, oldest first."""
        names = Folder(self.spark, self.path).names()
        return [
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def id_as_of(self, timestamp: datetime) -> str | None:
        """Return the ID of the latest snapshot taken at or before ``timestamp``, if any."""
        return max(
            (
                snapshot_id
                for snapshot_id in self.ids()
                if snapshot_id <= format_snapshot_id(timestamp)
            ),
            default=None,
        )

    def read(self, snapshot_id: str) -> DataFrame:
        """Read one snapshot with exactly the columns that were written."""
        return self.spark.read.parquet(
            f"{self.path}/{_PARTITION_PREFIX}{folder_name(snapshot_id)}"
        )

    def write(self, snapshot_id: str, df: DataFrame) -> None:
        """Write or overwrite one snapshot, leaving the others unchanged.

        The data is fully staged before it is swapped in. If the swap fails, the previous snapshot is restored.
        """
        partition_name = _PARTITION_PREFIX + folder_name(snapshot_id)
        attempt_id = f"{snapshot_id}-{uuid.uuid4().hex}"
        staging_name = f"draft-{attempt_id}"
        backup_name = f"replaced-{attempt_id}"
        df.write.parquet(f"{self.aside}/{staging_name}")
        snapshot_folder = Folder(self.spark, self.path)
        work_folder = Folder(self.spark, self.aside)
        if snapshot_folder.has(partition_name):
            snapshot_folder.move(partition_name, f"{self.aside}/{backup_name}")
        try:
            work_folder.move(staging_name, f"{self.path}/{partition_name}")
        finally:
            if work_folder.has(backup_name) and not snapshot_folder.has(partition_name):
                work_folder.move(backup_name, f"{self.path}/{partition_name}")

    def read_all(self) -> DataFrame:
        """Return the union of all snapshots, with ``snapshot_id`` as the first column."""
        snapshot_ids = self.ids()
        if not snapshot_ids:
            raise FileNotFoundError(f"No snapshot has been taken at {self.path}")
        return union_by_name(
            self.read(snapshot_id).select(F.lit(snapshot_id).alias("snapshot_id"), "*")
            for snapshot_id in snapshot_ids
        )

    def import_copies(self, snapshots_df: DataFrame) -> None:
        """Split a DataFrame of full snapshots by ``snapshot_id`` and write each one separately."""
        run_concurrently(
            self.spark,
            lambda snapshot_id: self.write(
                snapshot_id, select_snapshot(snapshots_df, snapshot_id)
            ),
            list_snapshot_ids(snapshots_df),
        )

    def unused_folders(self) -> list[str]:
        """List leftover staging and backup folders as candidates for retention cleanup."""
        return [
            f"{self.aside}/{name}" for name in Folder(self.spark, self.aside).names()
        ]
