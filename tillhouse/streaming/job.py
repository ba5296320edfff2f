"""Base class for streaming jobs.

Rows can arrive weeks late and must still be counted, so no watermark could safely evict Spark's state. Each job
keeps its state in date-partitioned tables instead, and reads only the days affected by a micro-batch.
Every write is tagged with its batch, so replaying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.reports import create_empty_df
from tillhouse.rules import ShopRules
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Applies a stream to a warehouse in micro-batches, resuming from the checkpoint at ``streams/<name>``."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.rules = ShopRules.of(warehouse.spark)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the job's tables with one micro-batch."""

    def require_fit_warehouse(self) -> None:
        """Raise if the job would corrupt existing warehouse data. A no-op for jobs that write only their own tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger ``interval`` such as ``5 minutes``."""
        self.require_fit_warehouse()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, Batch(self.name, batch_id)
                )
            )
            .option(
                "checkpointLocation", f"{self.warehouse.location}/streams/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, await termination and return its :meth:`result`."""
        self.start(stream_df, interval).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No input files have arrived yet. Create empty tables so that downstream reads succeed.
            self.apply(
                create_empty_df(self.warehouse.spark, stream_df.schema),
                Batch("setup", 0),
            )
            return self.result()

    def result(self) -> DataFrame:
        """Read the current version of the job's output table."""
        return self.warehouse.read(self.name)
