import pytest

from tests.helpers import assert_matches_sql, collect_sorted_rows
from tillhouse.definitions import sql_definition
from tillhouse.models.shop import Shop
from tillhouse.operators.reports import create_literal_df
from tillhouse.quality import audits, checks, queries


def test_freshness_audit_tracks_lateness_across_id_blocks(spark, messy_shop):
    tables = Shop.open(spark, messy_shop).raw_tables()
    del tables["products"]
    assert_matches_sql(
        audits.audit_freshness(tables, block_bits=2),
        sql_definition("dq_freshness"),
        messy_shop,
    )


def test_accepted_range_is_inclusive_and_allows_nulls(spark):
    df = create_literal_df(
        spark, [(v,) for v in (-0.01, -0.004, 0.0, None, 5.0, 5.01)], "amount double"
    )
    rules = [checks.accepted_range("t", "amount", 0, 5), checks.not_null("t", "amount")]
    assert collect_sorted_rows(
        checks.find_failing_rows(df, rules).select("test", "amount")
    ) == [
        ("accepted_range", -0.01),
        ("accepted_range", 5.01),
        ("not_null", None),
    ]


def test_strict_suite_error_lists_all_failed_checks(spark, messy_shop, empty_shop):
    with pytest.raises(checks.QualityError, match="order_date.*product_name"):
        queries.dq_suite(spark, messy_shop, strict=True)
    assert queries.dq_suite(spark, empty_shop, strict=True).count() == 5


def test_mart_totals_reconcile_with_source(spark, filled_shop):
    for row in queries.reconcile_mart_totals(spark, filled_shop).collect():
        expected_total = row.source_total - row.dropped_amount + row.inflated_amount
        assert row.mart_total == pytest.approx(expected_total, abs=0.001)
