"""Directory listings and small JSON records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI. It need not exist yet, and its files are never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the directory or a subdirectory in sorted order, excluding hidden and marker files."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record written by :meth:`create_record`."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, record: dict[str, Any]) -> None:
        """Atomically write a JSON record to a file that must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(record), "utf-8"))
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Move a file or subdirectory to ``target``, which must not already exist."""
        target_path = self._hadoop_path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._child(name), target_path
        ):
            raise FileExistsError(f"{target} was written by another job")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
