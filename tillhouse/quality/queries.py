"""Entry points for data quality checks, audits and reconciliations on the raw tables at ``location``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.shop import Shop
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.reuse import materialize
from tillhouse.quality import audits, checks, reconcile, tracking
from tillhouse.quality.lineage import build_lineage
from tillhouse.schemas import INCREMENTAL_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def dq_suite(spark: SparkSession, location: str, strict: bool = False) -> DataFrame:
    """Run the five mart checks and return the results. With ``strict``, raise if any row fails."""
    results = checks.run_checks(marts.build_marts(Shop.open(spark, location)))
    if strict:
        results = materialize(results)
        checks.require_passed(results)
    return results


def dq_offending_rows(
    spark: SparkSession,
    location: str,
    tests: Sequence[str] = ("not_null", "accepted_range"),
) -> DataFrame:
    """Return mart rows that fail the tests. The traffic mart has none, since staging fills nulls in its tested column."""
    shop = Shop.open(spark, location)
    selected_checks = [check for check in checks.MART_CHECKS if check.test in tests]

    def find_failures(
        model: str,
        df: DataFrame,
        period_col: str,
        product_id_col: str,
        revenue_col: str,
    ) -> DataFrame:
        failing_df = checks.find_failing_rows(
            df, checks.get_model_checks(model, selected_checks)
        )
        return failing_df.withColumnsRenamed(
            {period_col: "period", product_id_col: "product_id", revenue_col: "revenue"}
        )

    daily_orders = marts.daily_orders(shop.orders, shop.products)
    monthly_sales = marts.monthly_item_sales(shop.items, shop.products)
    return union_by_name(
        [
            find_failures(
                "mart_daily_orders",
                daily_orders,
                "order_date",
                "primary_product_id",
                "gross_revenue",
            ),
            find_failures(
                "mart_product_items",
                monthly_sales,
                "item_month",
                "product_id",
                "item_gross_revenue",
            ),
        ]
    ).select(
        "model",
        "column_name",
        "test",
        "period",
        "product_id",
        "product_name",
        "revenue",
    )


def dq_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Return mart rows with a null date or product name."""
    return dq_offending_rows(spark, location, ["not_null"])


def dq_accepted_range(spark: SparkSession, location: str) -> DataFrame:
    """Return mart rows with negative revenue."""
    return dq_offending_rows(spark, location, ["accepted_range"])


def dq_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit each source table for null, duplicate and conflicting primary keys."""
    return audits.audit_primary_keys(Shop.open(spark, location).raw_tables())


def dq_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Audit the source tables for null and orphaned foreign keys."""
    return audits.audit_foreign_keys(Shop.open(spark, location).raw_tables())


def dq_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Report the time range, missing days and late-arriving rows of each incremental source table."""
    shop = Shop.open(spark, location)
    return audits.audit_freshness(
        {table: shop.raw(table) for table in INCREMENTAL_TABLES}
    )


def dq_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    """Find UTM tag and URL spelling variants that the channel and funnel rules misclassify."""
    shop = Shop.open(spark, location)
    return tracking.find_spelling_variants(
        shop.raw("website_sessions"), shop.raw("website_pageviews"), shop.rules
    )


def reconcile_orders_items(spark: SparkSession, location: str) -> DataFrame:
    """Return orders that do not match their line items."""
    shop = Shop.open(spark, location)
    return reconcile.reconcile_orders_with_items(
        shop.raw("shop_orders"), shop.raw("order_items")
    )


def reconcile_refunds(spark: SparkSession, location: str) -> DataFrame:
    """Return items with invalid refunds."""
    shop = Shop.open(spark, location)
    return reconcile.reconcile_refunds_with_items(
        shop.raw("order_item_refunds"), shop.raw("order_items")
    )


def reconcile_mart_totals(spark: SparkSession, location: str) -> DataFrame:
    """Break down the differences between mart totals and source totals."""
    return reconcile.reconcile_marts_with_source(Shop.open(spark, location))


def reconcile_repeat_flags(spark: SparkSession, location: str) -> DataFrame:
    """Report how often a session's new/returning flag contradicts the user's history."""
    return tracking.repeat_flags_against_history(Shop.open(spark, location).sessions)


def reconcile_checkouts(spark: SparkSession, location: str) -> DataFrame:
    """Report order confirmations without an order, and orders without a confirmation."""
    shop = Shop.open(spark, location)
    return tracking.reconcile_confirmations_with_orders(shop.pageviews, shop.orders)
