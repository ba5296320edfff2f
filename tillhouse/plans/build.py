"""Model builds using write-audit-publish: each mart is written, tested, and published only if it passes."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.models.marts import MARTS
from tillhouse.models.shop import Shop, register_view
from tillhouse.operators.reports import create_literal_df
from tillhouse.quality.checks import QualityError, get_model_checks, run_checks
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Version
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BuiltMart(NamedTuple):
    """The result of a mart build. The data remains readable at ``version`` even if it wasn't published."""

    version: Version
    failures: int


def create_views(shop: Shop) -> dict[str, DataFrame]:
    """Register the six staging models as views."""
    return {name: register_view(name, df) for name, df in shop.staging_models().items()}


def build_mart(shop: Shop, warehouse: Warehouse, name: str) -> BuiltMart:
    """Fully rebuild one mart. If any row fails a data test, the previous version stays published."""
    table = warehouse.table(name)
    draft = table.draft(MARTS[name](shop))
    failed_checks = (
        run_checks({name: table.read(version=draft)}).where("NOT passed").collect()
    )
    for check in failed_checks:
        log.warning(
            "%s is held back: %d rows fail %s of %s",
            name,
            check.failures,
            check.test,
            check.column_name,
        )
    if not failed_checks:
        table.publish(draft)
    return BuiltMart(draft, sum(check.failures for check in failed_checks))


def build_all(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Create the views and build each mart independently. Return one report row per model."""
    views = create_views(shop)

    def build_model(name: str) -> tuple:
        if name in views:
            return name, "view", views[name].count(), 0, 0, True
        version, failures = build_mart(shop, warehouse, name)
        row_count = warehouse.table(name).read(version=version).count()
        return (
            name,
            "table",
            row_count,
            len(get_model_checks(name)),
            failures,
            failures == 0,
        )

    return create_literal_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, build_model, [*MARTS, *views]),
        "model string, materialization string, row_count long, tests long, failures long, published boolean",
    )


def require_published(report: DataFrame, name_col: str) -> None:
    """Raise ``QualityError`` listing the unpublished marts in a job report, if there are any."""
    unpublished_marts = [
        row[name_col] for row in report.where("NOT published").collect()
    ]
    if unpublished_marts:
        raise QualityError(
            f"Not published because of failed data tests: {', '.join(sorted(unpublished_marts))}"
        )
