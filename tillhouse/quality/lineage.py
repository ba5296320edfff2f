"""Table-level lineage, derived by tracking which tables each model reads."""

from pyspark.sql import DataFrame

from tillhouse.models.marts import MARTS
from tillhouse.models.shop import VIEW_SOURCES, Shop
from tillhouse.operators.reports import create_literal_df
from tillhouse.quality.checks import get_model_checks
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources import Source

_LINEAGE_SCHEMA = (
    "table_name string, layer string, description string, parents string, sources string, dependents string,"
    " tests long, row_count long"
)


def build_lineage(source: Source, catalog: DataFrame) -> DataFrame:
    """Return one row per ``catalog`` table with its direct parents, root sources, dependents and test count."""
    layers = {
        "raw": {table: set() for table in SOURCE_TABLES},
        "staging": {view: {table} for view, table in VIEW_SOURCES.items()},
        "mart": {mart: _get_upstream_views(mart, source) for mart in MARTS},
    }
    parents = {
        table: upstream
        for layer in layers.values()
        for table, upstream in layer.items()
    }
    entries = {entry.table_name: entry for entry in catalog.collect()}

    def get_ancestors(table: str) -> set[str]:
        return parents[table].union(*map(get_ancestors, parents[table]))

    def build_row(table: str, layer: str) -> tuple:
        dependents = {other for other in parents if table in get_ancestors(other)}
        related_tables = (
            parents[table],
            get_ancestors(table) & set(SOURCE_TABLES),
            dependents,
        )
        lineage_fields = [",".join(sorted(names)) for names in related_tables]
        entry = entries[table]
        return (
            table,
            layer,
            entry.table_description,
            *lineage_fields,
            len(get_model_checks(table)),
            entry.row_count,
        )

    return create_literal_df(
        source.spark,
        [build_row(table, layer) for layer in layers for table in layers[layer]],
        _LINEAGE_SCHEMA,
    )


def _get_upstream_views(mart: str, source: Source) -> set[str]:
    shop = Shop(source)
    MARTS[mart](shop)
    return {
        view for view, table in VIEW_SOURCES.items() if table in shop.opened_tables()
    }
