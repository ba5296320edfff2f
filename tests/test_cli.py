import re
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    write_csv_files,
    write_shop,
)
from tests.messy_shop import generate_messy_tables
from tillhouse import cli
from tillhouse.definitions import sql_definition
from tillhouse.models.queries import stg_sessions
from tillhouse.rules import RULES_SETTING


def test_daily_workflow_end_to_end(spark, messy_shop, warehouse, tmp_path, capsys):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.location])

    assert (
        run_cli("refresh", "--source", messy_shop, "--snapshot-id", "20250301_0800")
        == 1
    )
    assert "mart_daily_orders, mart_product_items" in capsys.readouterr().err
    assert "mart_daily_orders" not in warehouse.table_names()
    assert run_cli("build") == 1
    assert run_cli("build", "--quarantine") == 0
    order_count = warehouse.read("shop_orders").count()

    csv_path = write_csv_files(
        tmp_path / "csv", generate_messy_tables(1)["export_lines"]
    )
    assert run_cli("deliver", "--source", csv_path) == 0
    assert warehouse.read("shop_orders").count() > order_count
    assert run_cli("restore", "shop_orders", "2025-03-02") == 0
    assert run_cli("compact") == 0

    assert (
        run_cli(
            "query",
            "biz_growth",
            "--source",
            warehouse.location,
            "--store-as",
            "growth",
        )
        == 0
    )
    assert run_cli("query", "order_history", "--source", warehouse.location) == 0
    assert run_cli("stream", "stream_visits", "--source", messy_shop) == 0
    assert {"growth", "order_history", "visits"} <= set(warehouse.table_names())
    assert run_cli("sql", "SELECT concat(count(*), ' orders') FROM stg_orders") == 0
    assert f"{order_count} orders" in capsys.readouterr().out


def test_seeded_warehouse_can_be_used_as_ingest_source(spark, warehouse, tmp_path):
    csv_path = write_csv_files(
        tmp_path / "csv", generate_messy_tables(1)["export_lines"]
    )
    seed_args = ["seed", "--source", csv_path, "--warehouse", str(tmp_path / "first")]
    assert cli.main([*seed_args, "--strict"]) == 1
    assert cli.main(seed_args) == 0
    assert (
        cli.main(
            [
                "ingest",
                "--source",
                str(tmp_path / "first"),
                "--warehouse",
                warehouse.location,
            ]
        )
        == 0
    )
    assert len(warehouse.snapshots("products").ids()) == 1


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.QUERIES)


def test_catalog_tables_can_be_queried_by_name_and_used_as_source(
    spark, messy_shop, warehouse
):
    cli.main(["ingest", "--source", messy_shop, "--warehouse", warehouse.location])
    orders_df = warehouse.read("shop_orders")
    warehouse.dated_table("shop_orders", "created_at").append(
        orders_df.selectExpr("*", "'new.csv' AS file_name")
    )
    warehouse.dated_table("none_yet", "created_at").replace(orders_df.limit(0))
    assert cli.main(["expose", "exposed", "--warehouse", warehouse.location]) == 0
    assert_rows_equal(
        spark.table("exposed.shop_orders"),
        collect_sorted_rows(warehouse.read("shop_orders")),
    )
    assert spark.table("exposed.none_yet").dtypes == orders_df.dtypes
    assert_matches_sql(
        stg_sessions(spark, "catalog:exposed"),
        sql_definition("stg_sessions"),
        messy_shop,
    )


def test_table_names_and_rules_can_be_overridden(spark, warehouse, tmp_path):
    order = (1, "2024-01-05 10:00:00", 1, 1, 2, 1, 9.5, 4.0)
    product = (2, "2024-01-01 08:00:00", "Tin Robot")
    shop_path = write_shop(tmp_path / "shop", products=[product])
    make_df(spark, "shop_orders", [order]).write.parquet(f"{shop_path}/orders.parquet")
    (tmp_path / "rules.json").write_text('{"product_labels": [[2, "Robot"]]}')
    spark.conf.set("spark.tillhouse.table.shop_orders", "orders")
    try:
        path_args = ["--source", shop_path, "--warehouse", warehouse.location]
        assert (
            cli.main(
                [
                    "query",
                    "build_models",
                    "--rules",
                    str(tmp_path / "rules.json"),
                    *path_args,
                ]
            )
            == 0
        )
    finally:
        spark.conf.unset("spark.tillhouse.table.shop_orders")
        spark.conf.unset(RULES_SETTING)
    assert collect_sorted_rows(
        warehouse.read("mart_daily_orders").select("product_short_name", "aov")
    ) == [("Robot", 9.5)]


def test_missing_source_prints_single_line_error(spark, tmp_path, capsys):
    assert cli.main(["query", "biz_growth", "--source", str(tmp_path)]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert "shop_orders.parquet" in message


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == {
        *cli.QUERIES,
        *cli.STREAMS,
    }
