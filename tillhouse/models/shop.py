"""A single access point for a shop's raw and staged tables."""

from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import staging
from tillhouse.rules import ShopRules
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources import Source
from tillhouse.sources.locations import open_source

# Maps each staging view to its Shop property and raw source table.
_MODELS = {
    "stg_orders": ("orders", "shop_orders"),
    "stg_order_items": ("items", "order_items"),
    "stg_order_item_refunds": ("refunds", "order_item_refunds"),
    "stg_products": ("products", "products"),
    "stg_sessions": ("sessions", "website_sessions"),
    "stg_pageviews": ("pageviews", "website_pageviews"),
}
VIEW_SOURCES = {view: table for view, (_, table) in _MODELS.items()}


class Shop:
    """A source's raw tables and the staging models built on them. Tables are loaded lazily."""

    def __init__(
        self,
        source: Source,
        rules: ShopRules | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.source = source
        self.rules = rules or ShopRules.of(source.spark)
        self._tables = dict(tables or {})

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, rules: ShopRules | None = None
    ) -> Self:
        """Open a shop from raw tables in a Parquet directory, warehouse, catalog schema or database."""
        return cls(open_source(spark, location), rules)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Self:
        """Return a copy of this shop with the given raw tables overridden."""
        return type(self)(self.source, self.rules, {**self._tables, **tables})

    def raw(self, table: str) -> DataFrame:
        """Return a raw table, loading it on first access."""
        if table not in self._tables:
            self._tables[table] = self.source.read(table)
        return self._tables[table]

    def opened_tables(self) -> set[str]:
        """Return the names of the raw tables loaded so far."""
        return set(self._tables)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the six source tables, keyed by name."""
        return {table: self.raw(table) for table in SOURCE_TABLES}

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_items(self.raw("order_items"))

    @cached_property
    def refunds(self) -> DataFrame:
        return staging.stage_refunds(self.raw("order_item_refunds"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"), self.rules)

    @cached_property
    def sessions(self) -> DataFrame:
        return staging.stage_sessions(self.raw("website_sessions"), self.rules)

    @cached_property
    def pageviews(self) -> DataFrame:
        return staging.stage_pageviews(self.raw("website_pageviews"), self.rules)

    def staged(self, view: str) -> DataFrame:
        """Return the staging model for the given view name."""
        return getattr(self, _MODELS[view][0])

    def staging_models(self) -> dict[str, DataFrame]:
        """Return the six staging models, keyed by view name."""
        return {view: self.staged(view) for view in _MODELS}


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register the DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
