"""Persistent record of a daily run's completed outputs, used to resume an interrupted run."""

from dataclasses import asdict, dataclass
from typing import Any

from tillhouse.sources.files import Folder
from tillhouse.sources.snapshots import folder_name
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunOutput:
    """A completed snapshot, raw table, view or mart. ``version`` identifies a table's stored data."""

    layer: str
    table_name: str
    attempt: int
    version: dict[str, Any] | None = None
    failures: int = 0


class RunRecord:
    """Run state stored under ``runs/<snapshot id>``. Creating an instance starts the next attempt.

    The new attempt inherits the outputs of any attempts interrupted since the run last completed.
    """

    def __init__(self, warehouse: Warehouse, snapshot_id: str):
        self._folder = Folder(
            warehouse.spark, f"{warehouse.location}/runs/{folder_name(snapshot_id)}"
        )
        self.attempt = len(self._folder.names()) + 1
        self.finished: dict[tuple[str, str], RunOutput] = {}
        for prior_attempt in range(1, self.attempt):
            for name in self._folder.names(f"attempt-{prior_attempt}/outputs"):
                output = RunOutput(
                    **self._folder.read_record(
                        f"attempt-{prior_attempt}/outputs/{name}"
                    )
                )
                self.finished[output.layer, output.table_name] = output
            if self._folder.has(f"attempt-{prior_attempt}/completed.json"):
                self.finished = {}
        self._write("started.json", {})

    def add(self, output: RunOutput) -> None:
        """Record an output once it is complete and visible."""
        self._write(f"outputs/{output.layer}.{output.table_name}.json", asdict(output))
        self.finished[output.layer, output.table_name] = output

    def complete(self) -> None:
        """Mark the run complete, so that a rerun with the same id starts over from the source."""
        self._write("completed.json", {})

    def _write(self, name: str, record: dict[str, Any]) -> None:
        self._folder.create_record(f"attempt-{self.attempt}/{name}", record)
