"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed job leaves nothing to
read. Here every write goes to a new folder and becomes visible only once a manifest listing the table's
folders is committed. Data is never deleted. Each table supports a single writer at a time.
"""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.reports import create_empty_df
from tillhouse.sources.files import Folder

SINGLE_PARTITION = "all"
MAX_APPENDS = 64


class Batch(NamedTuple):
    """Identifies a batch by job name and sequence number."""

    job: str
    number: int


@dataclass(frozen=True)
class Version:
    """Manifest of a table version: its data folders by partition and the last committed batch of each job."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    partitioned_by: str | None = None


class StoredTable:
    """A versioned table stored in its own folder.

    Writes that pass a ``batch`` are idempotent: an already committed batch is skipped, so a job that
    replays its last batch after a crash creates no duplicates.
    """

    partitioned_by: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
        number, stride = 0, 1
        while stride:
            if self._versions.has(f"{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return (
            Version(**self._versions.read_record(f"{number}.json"))
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.has("1.json")

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the current or a given version, optionally restricted to ``partitions``."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        selected_partitions = version.folders if partitions is None else partitions
        paths = [
            f"{self.path}/{folder}"
            for partition in selected_partitions
            for folder in version.folders.get(partition, ())
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def draft(
        self,
        df: DataFrame,
        dropped: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> Version:
        """Stage the next version without publishing it, so that it can be validated first.

        ``df`` replaces the ``dropped`` partitions, or the whole table if ``dropped`` is ``None``.
        """
        current, folders = self.current(), {}
        if dropped is not None and current.schema is not None:
            df = _conform_to_schema(df, StructType.fromJson(current.schema))
            folders = {
                partition: paths
                for partition, paths in current.folders.items()
                if partition not in dropped
            }
        for partition, new_folder in self._write(
            df, f"data-{uuid.uuid4().hex}"
        ).items():
            folders[partition] = [*folders.get(partition, ()), new_folder]
        batches = current.batches | ({batch.job: batch.number} if batch else {})
        return Version(
            current.number + 1,
            df.schema.jsonValue(),
            folders,
            batches,
            self.partitioned_by,
        )

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another version was published after staging began."""
        self._versions.create_record(f"{version.number}.json", asdict(version))

    def change(
        self, df: DataFrame, dropped: Collection[str] | None, batch: Batch | None = None
    ) -> None:
        """Run :meth:`draft` and :meth:`publish`, unless the batch is already committed."""
        if batch is None or not self._includes(batch):
            self.publish(self.draft(df, dropped, batch))

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the whole table."""
        self.change(df, dropped=None, batch=batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, creating the table if needed. Auto-compaction keeps streams from accumulating small files."""
        self.change(df, dropped=(), batch=batch)
        self.compact(MAX_APPENDS)

    def last_batch(self, job: str) -> int:
        """Return the job's last committed batch number, or -1 if there is none."""
        return self.current().batches.get(job, -1)

    def compact(self, max_folders: int = 16) -> None:
        """Rewrite partitions that are fragmented across more than ``max_folders`` folders."""
        fragmented_partitions = [
            partition
            for partition, folders in self.current().folders.items()
            if len(folders) > max_folders
        ]
        if fragmented_partitions:
            self.change(self.read(fragmented_partitions), dropped=fragmented_partitions)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version as candidates for retention cleanup."""
        referenced = {
            folder.split("/")[0]
            for folders in self.current().folders.values()
            for folder in folders
        }
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]

    def _includes(self, batch: Batch) -> bool:
        """Return whether the batch is already committed.

        A job only replays its last batch. An older number means it lost its checkpoint and restarted
        its numbering, which raises ``ValueError``.
        """
        last_committed = self.last_batch(batch.job)
        if batch.number < last_committed:
            raise ValueError(
                f"{batch.job} is at batch {batch.number}, but {self.path} already has its batch {last_committed}"
            )
        return batch.number == last_committed

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write ``df`` to a new folder and return each partition's path relative to the table."""
        df.write.parquet(f"{self.path}/{folder}")
        return {SINGLE_PARTITION: folder}


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with nulls and keeping new columns at the end."""
    input_columns = df.columns
    conformed_columns = [
        (F.col(column.name) if column.name in input_columns else F.lit(None))
        .cast(column.dataType)
        .alias(column.name)
        for column in schema
    ]
    return df.select(
        *conformed_columns,
        *[name for name in input_columns if name not in schema.names],
    )
