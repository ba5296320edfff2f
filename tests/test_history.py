import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_matches_definition,
    assert_matches_sql,
    with_failing_filter,
    collect_sorted_rows,
)
from tillhouse.history import queries
from tillhouse.history.upsert import load_full_extract, merge_extract
from tillhouse.operators.reports import create_literal_df


@pytest.mark.parametrize(
    "query",
    [
        queries.snapshot_changes,
        queries.snapshot_health,
        queries.order_history,
        queries.orders_upsert,
    ],
)
def test_history_query_matches_sql_definition(spark, any_shop, query):
    assert_matches_definition(spark, query, any_shop)


def test_snapshot_can_be_rebuilt_from_history(spark, messy_shop):
    history_df = queries.order_history(spark, messy_shop)
    as_of_df = history_df.where(
        "valid_from <= '20250115_0000' AND (is_current OR valid_to > '20250115_0000')"
    )
    snapshot_sql = """SELECT DISTINCT * EXCLUDE (snapshot_id) FROM order_snapshots
        WHERE snapshot_id = '20250115_0000' AND order_id IS NOT NULL"""
    assert_matches_sql(
        as_of_df.drop("valid_from", "valid_to", "is_current"), snapshot_sql, messy_shop
    )


def test_upsert_is_idempotent(spark, messy_shop, warehouse):
    first_run_rows = collect_sorted_rows(
        queries.orders_upsert(spark, messy_shop, warehouse.location)
    )
    assert (
        collect_sorted_rows(
            queries.orders_upsert(spark, messy_shop, warehouse.location)
        )
        == first_run_rows
    )


def test_deleted_key_can_be_reinserted_and_failed_merge_leaves_table_unchanged(
    spark, warehouse
):
    def make_extract(*rows):
        return create_literal_df(spark, rows, "key long, value string")

    table = warehouse.table("keyed")
    load_full_extract(table, make_extract((1, "a"), (2, None)), "key")
    merge_extract(table, make_extract((2, "b")), "key")
    with pytest.raises(PySparkException, match="simulated failure"):
        merge_extract(
            table,
            make_extract((3, "c")).union(
                with_failing_filter(spark.range(1)).selectExpr("id", "'d'")
            ),
            "key",
        )
    assert collect_sorted_rows(table.read()) == [
        (1, "a", "deleted"),
        (2, "b", "updated"),
    ]
    merge_extract(table, make_extract((1, "a"), (2, "b")), "key")
    assert collect_sorted_rows(table.read()) == [
        (1, "a", "inserted"),
        (2, "b", "updated"),
    ]
