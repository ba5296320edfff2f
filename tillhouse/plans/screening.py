"""A build that quarantines source rows that could fail the mart tests, so they don't block publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import safe_cast
from tillhouse.functions.money import money_sum
from tillhouse.models.marts import MARTS
from tillhouse.models.shop import Shop
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reports import aggregate_report_rows
from tillhouse.plans.build import build_mart
from tillhouse.quality.checks import QualityError
from tillhouse.schemas import TIME
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Quarantine reasons per table, in priority order. Each row is assigned the first that applies.
QUARANTINE_REASONS = {
    "shop_orders": ("bad_time", "negative_price"),
    "order_items": ("unknown_product", "negative_price"),
    "products": ("no_name",),
}
_REVENUE_COLUMNS = ("price_usd", "gross_revenue", "item_gross_revenue")


def flag_invalid_rows(shop: Shop) -> dict[str, DataFrame]:
    """Return orders, items and products with a quarantine ``reason`` column, which is null for valid rows."""
    tables = {table: shop.raw(table) for table in QUARANTINE_REASONS}
    conditions = {
        "bad_time": safe_cast(
            tables["shop_orders"].schema["created_at"], TIME
        ).isNull(),
        "negative_price": F.col("price_usd") < 0,
        "unknown_product": F.col("is_named").isNull(),
        "no_name": F.col("product_name").isNull(),
    }
    valid_products = (
        tables["products"]
        .where(~conditions["no_name"])
        .select("product_id", F.lit(True).alias("is_named"))
    )
    tables["order_items"] = join_lookup(
        tables["order_items"], valid_products.distinct(), ["product_id"], "left"
    )
    return {
        table: tables[table].select(
            *shop.raw(table).columns,
            F.coalesce(
                *[F.when(conditions[reason], reason) for reason in reasons]
            ).alias("reason"),
        )
        for table, reasons in QUARANTINE_REASONS.items()
    }


def build_from_valid_rows(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Write invalid rows to ``quarantine_<table>``, then build, test and publish the marts from the valid rows.

    Return the row count and revenue for each table and outcome.
    """
    flagged_dfs = flag_invalid_rows(shop)
    valid_dfs = {
        table: df.where(F.col("reason").isNull()).drop("reason")
        for table, df in flagged_dfs.items()
    }
    clean_shop = shop.with_tables(valid_dfs)

    def quarantine_rows(table: str) -> DataFrame:
        quarantined_df = warehouse.store(
            f"quarantine_{table}", flagged_dfs[table].where(F.col("reason").isNotNull())
        )
        outcomes_df = union_by_name([quarantined_df, valid_dfs[table]]).withColumn(
            "outcome", F.coalesce("reason", F.lit("kept"))
        )
        return _summarize_outcomes(
            table, outcomes_df, [*QUARANTINE_REASONS[table], "kept"]
        )

    def publish_mart(mart: str) -> DataFrame:
        if build_mart(clean_shop, warehouse, mart).failures:
            raise QualityError(
                f"{mart} fails its data tests even without the quarantined rows"
            )
        return _summarize_outcomes(
            mart,
            warehouse.read(mart).withColumn("outcome", F.lit("published")),
            ["published"],
        )

    spark = warehouse.spark
    return union_by_name(
        [
            *run_concurrently(spark, quarantine_rows, QUARANTINE_REASONS),
            *run_concurrently(spark, publish_mart, MARTS),
        ]
    )


def _summarize_outcomes(table: str, df: DataFrame, outcomes: list[str]) -> DataFrame:
    revenue = next(
        (F.col(name) for name in _REVENUE_COLUMNS if name in df.columns), F.lit(None)
    )
    records = [
        {
            "table_name": table,
            "outcome": outcome,
            "row_count": F.count_if(F.col("outcome") == outcome),
            "revenue": money_sum(F.when(F.col("outcome") == outcome, revenue)),
        }
        for outcome in outcomes
    ]
    return aggregate_report_rows(df, records)
