"""Test JDBC reads and writes against embedded Derby, which ships with Spark and runs in-process."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)
from tillhouse.definitions import sql_definition
from tillhouse.plans import queries
from tillhouse.quality.checks import QualityError
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources.database import Database
from tillhouse.sources.parquet import ParquetFolder


@pytest.fixture
def url():
    return f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("connections", [1, 2, 7])
@pytest.mark.parametrize(
    "ids", [[None, None], [5, 5, None], [1, 2], [-(2**63), -1, 0, 0, None, 2**63 - 1]]
)
def test_partitioned_read_does_not_drop_or_duplicate_rows(spark, url, connections, ids):
    rows = [(product_id, "", None) for product_id in ids]
    database = Database(spark, url, connections)
    database.replace("products", spark.range(3))
    database.replace("products", make_df(spark, "products", rows))
    assert_rows_equal(database.read("products"), rows)


@pytest.mark.parametrize("connections", [2, 7])
@pytest.mark.parametrize(
    "ids",
    [
        range(700),
        [*range(698), -(2**63), 2**63 - 1],
        [*range(350), *range(10**9, 10**9 + 35_000, 100)],
    ],
    ids=["dense", "strays", "two series"],
)
def test_partitioned_read_is_balanced_regardless_of_id_distribution(
    spark, url, connections, ids
):
    database = Database(spark, url, connections)
    database.replace(
        "products",
        make_df(spark, "products", [{"product_id": product_id} for product_id in ids]),
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            database.read("products").groupBy(F.spark_partition_id()).count()
        )
    ]
    assert partition_sizes == pytest.approx([700 / connections] * connections, abs=5)


def test_load_is_retried_after_duplicate_write(spark, url, monkeypatch):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def write_twice_on_first_call(writer, jdbc_url, table, mode, options):
        for write_mode in (mode,) if calls else (mode, "append"):
            original_jdbc(writer, jdbc_url, table, write_mode, options)
        calls.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_on_first_call)
    database = Database(spark, url)
    database.replace("numbers", spark.range(3))
    assert (collect_sorted_rows(database.read("numbers")), len(calls)) == (
        [(0,), (1,), (2,)],
        2,
    )


def test_full_refresh_reads_from_jdbc_source(spark, url, messy_shop, warehouse):
    parquet_source = ParquetFolder(spark, messy_shop)
    database = Database(spark, url)
    for table in SOURCE_TABLES:
        database.replace(table, parquet_source.read(table))
    report_df = queries.full_refresh(spark, url, warehouse.location)
    assert_matches_sql(report_df, sql_definition("full_refresh"), messy_shop)
    for table in SOURCE_TABLES:
        assert_matches_sql(warehouse.read(table), f"FROM {table}", messy_shop)
