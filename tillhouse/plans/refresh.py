"""Daily refresh: snapshot and load the source tables, build and test the models, and write the catalog."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillhouse.models.marts import MARTS
from tillhouse.models.shop import Shop
from tillhouse.operators.reports import create_literal_df
from tillhouse.plans.build import build_mart, create_views
from tillhouse.plans.ingest import load_snapshot, take_snapshot
from tillhouse.plans.run_record import RunOutput, RunRecord
from tillhouse.quality.profile import catalog_of, describe_mart, describe_view
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources import Source
from tillhouse.sources.tables import Version
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DailyRefresh:
    """A single attempt at the daily run for a given snapshot id.

    If an earlier attempt was interrupted, its completed outputs are reused and only the remaining steps run.
    Up to ``workers`` tables are processed concurrently, and ``on_output`` is called as each output completes.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        snapshot_id: str,
        workers: int = 8,
        on_output: Callable[[RunOutput], None] = lambda output: None,
    ):
        self.source = source
        self.warehouse = warehouse
        self.snapshot_id = snapshot_id
        self.workers = workers
        self.on_output = on_output
        self.record = RunRecord(warehouse, snapshot_id)

    def run(self) -> DataFrame:
        """Run the refresh and return one report row per output. Mart test failures are reported, not raised."""
        spark = self.warehouse.spark
        run_concurrently(spark, self._ingest, SOURCE_TABLES, self.workers)

        shop = Shop(self.warehouse)
        views = create_views(shop)

        def build_model(model: str) -> list[tuple]:
            return (
                self._view(model, shop) if model in views else self._mart(model, shop)
            )

        catalog_entries = run_concurrently(
            spark, build_model, [*MARTS, *views], self.workers
        )
        self.warehouse.replace("catalog", catalog_of(spark, catalog_entries))
        self.record.complete()

        # A raw table is loaded directly from its snapshot, so they share a row count.
        row_counts = {
            table: row_count
            for entries in catalog_entries
            for table, *_, row_count, _ in entries
        }
        return create_literal_df(
            spark,
            [
                (
                    output.layer,
                    output.table_name,
                    row_counts[output.table_name],
                    output.failures,
                    output.failures == 0,
                    output.attempt,
                )
                for output in self.record.finished.values()
            ],
            "layer string, table_name string, row_count long, failures long, published boolean, attempt long",
        )

    def _ingest(self, table: str) -> None:
        if ("snapshot", table) not in self.record.finished:
            take_snapshot(self.source, self.warehouse, table, self.snapshot_id)
            self._finish("snapshot", table)
        raw_output = self.record.finished.get(("raw", table))
        # Another job may have replaced the table since the attempt that loaded it.
        if (
            raw_output is None
            or Version(**raw_output.version) != self.warehouse.table(table).current()
        ):
            load_snapshot(self.warehouse, table, self.snapshot_id)
            self._finish("raw", table, self.warehouse.table(table).current())

    def _view(self, name: str, shop: Shop) -> list[tuple]:
        entries = describe_view(shop, name)
        if not self._is_built("staging", name):
            self._finish("staging", name)
        return entries

    def _mart(self, name: str, shop: Shop) -> list[tuple]:
        if not self._is_built("mart", name):
            version, failures = build_mart(shop, self.warehouse, name)
            self._finish("mart", name, version, failures)
        built_version = Version(**self.record.finished["mart", name].version)
        return describe_mart(
            name, self.warehouse.table(name).read(version=built_version)
        )

    def _is_built(self, layer: str, name: str) -> bool:
        """Return whether the model has been built and no raw table has been reloaded since."""
        last_load_attempt = max(
            self.record.finished["raw", table].attempt for table in SOURCE_TABLES
        )
        output = self.record.finished.get((layer, name))
        return output is not None and output.attempt >= last_load_attempt

    def _finish(
        self, layer: str, name: str, version: Version | None = None, failures: int = 0
    ) -> None:
        output = RunOutput(
            layer, name, self.record.attempt, version and asdict(version), failures
        )
        self.record.add(output)
        log.info("Run %s finished %s %s", self.snapshot_id, layer, name)
        self.on_output(output)
