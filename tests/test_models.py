from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_definition,
    assert_rows_equal,
    parse_datetime,
    make_df,
    collect_sorted_rows,
    write_shop,
)
from tillhouse.cli import QUERIES
from tillhouse.models import marts, queries, staging, traces
from tillhouse.models.shop import Shop
from tillhouse.rules import ShopRules
from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.sources.warehouse import Warehouse

MARCH, APRIL = date(2012, 3, 1), date(2012, 4, 1)
STAGING = [
    queries.stg_orders,
    queries.stg_order_items,
    queries.stg_order_item_refunds,
    queries.stg_products,
    queries.stg_sessions,
    queries.stg_pageviews,
]
MARTS = [
    queries.mart_daily_orders,
    queries.mart_product_items,
    queries.mart_traffic_summary,
]
TRACES = [query for query in QUERIES.values() if query.__module__ == traces.__name__]


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    search_attrs = ("gsearch", "nonbrand", "ad", "desktop", "search.example")
    return write_shop(
        tmp_path_factory.mktemp("small"),
        products=[
            (1, "2012-03-01 08:00:00", "Alpha"),
            (2, "2012-03-01 08:00:00", "Beta"),
        ],
        website_sessions=[
            (1, "2012-03-18 10:00:00", 10, 0, *search_attrs),
            (2, "2012-03-18 11:00:00", 11, 0, *search_attrs),
            (3, "2012-03-19 09:00:00", 12, 0, *search_attrs),
            (4, "2012-03-31 23:55:00", 10, 1, None, None, None, None, None),
            (
                5,
                "2012-04-02 09:00:00",
                13,
                None,
                None,
                None,
                None,
                "mobile",
                "search.example",
            ),
            (
                6,
                "2012-04-02 10:00:00",
                14,
                0,
                "NULL",
                "NULL",
                "NULL",
                "mobile",
                "search.example",
            ),
        ],
        shop_orders=[
            (100, "2012-03-18 10:10:00", 1, 10, 1, 1, 50.0, 20.0),
            (101, "2012-03-18 11:10:00", 2, 11, 1, 2, 110.0, 44.0),
            (102, "2012-04-01 00:05:00", 4, 10, 2, 1, 60.0, 24.0),
            (103, "2012-04-03 12:00:00", 99, 15, 9, 1, 0.0, 5.0),
        ],
        order_items=[
            (1, parse_datetime("2012-03-18 10:10"), 100, 1, 1, 50.0, 20.0),
            (2, parse_datetime("2012-03-18 11:10"), 101, 1, 1, 50.0, 20.0),
            (3, parse_datetime("2012-03-18 11:10"), 101, 2, 0, 60.0, 24.0),
            (4, parse_datetime("2012-04-01 00:05"), 102, 2, 1, 60.0, 24.0),
            (5, parse_datetime("2012-04-03 12:00"), 103, 9, 1, 0.0, 5.0),
        ],
        order_item_refunds=[
            (1, parse_datetime("2012-03-25 09:00"), 1, 100, 50.0),
            (2, parse_datetime("2012-04-05 09:00"), 2, 101, 50.0),
            (3, parse_datetime("2012-04-06 09:00"), 3, 101, 60.0),
            (4, parse_datetime("2012-04-07 09:00"), 77, 177, 10.0),
        ],
    )


def make_string_df(spark, table, **values):
    columns = SOURCE_SCHEMAS[table].names
    return spark.createDataFrame(
        [[values.get(name) for name in columns]],
        ", ".join(f"{n} string" for n in columns),
    )


@pytest.mark.parametrize("query", [*STAGING, *MARTS])
def test_model_matches_sql_definition(spark, any_shop, query):
    assert_matches_definition(spark, query, any_shop)


@pytest.mark.parametrize("trace", TRACES)
def test_trace_matches_sql_definition(spark, messy_shop, trace):
    assert_matches_definition(spark, trace, messy_shop)


@pytest.mark.parametrize("query", STAGING)
def test_staging_model_is_registered_as_view(spark, messy_shop, query):
    staged = query(spark, messy_shop)
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {query.__name__}")
    ) == collect_sorted_rows(staged)


def test_order_is_fully_attributed_to_primary_product(spark, small_shop):
    assert_rows_equal(
        queries.mart_daily_orders(spark, small_shop),
        [
            (
                date(2012, 3, 18),
                MARCH,
                2012,
                1,
                "Alpha",
                "Meadow Hare",
                2,
                1,
                2,
                160,
                64,
                96,
                0.6,
                80,
            ),
            (
                APRIL,
                APRIL,
                2012,
                2,
                "Beta",
                "Velvet Otter",
                1,
                0,
                1,
                60,
                24,
                36,
                0.6,
                60,
            ),
            (date(2012, 4, 3), APRIL, 2012, 9, None, None, 1, 0, 1, 0, 5, -5, None, 0),
        ],
    )


def test_refunds_count_in_refund_month_only_if_product_has_sales(spark, small_shop):
    assert_rows_equal(
        queries.mart_product_items(spark, small_shop),
        [
            (MARCH, 1, "Alpha", "Meadow Hare", 2, 100, 60, 1, 50),
            (MARCH, 2, "Beta", "Velvet Otter", 1, 60, 36, 0, 0),
            (APRIL, 2, "Beta", "Velvet Otter", 1, 60, 36, 1, 60),
            (APRIL, 9, None, None, 1, 0, -5, 0, 0),
        ],
    )


def test_orders_are_attributed_to_session_and_channels_use_raw_utm_tags(
    spark, small_shop
):
    assert_rows_equal(
        queries.mart_traffic_summary(spark, small_shop),
        [
            (
                MARCH,
                2012,
                "gsearch",
                "nonbrand",
                "gsearch_nonbrand",
                "desktop",
                "new",
                3,
                3,
                2,
                160,
                2 / 3,
            ),
            (
                MARCH,
                2012,
                "direct",
                "none",
                "direct",
                "unknown",
                "returning",
                1,
                1,
                1,
                60,
                1,
            ),
            (
                APRIL,
                2012,
                "direct",
                "none",
                "other",
                "mobile",
                "returning",
                1,
                1,
                0,
                None,
                0,
            ),
            (APRIL, 2012, "NULL", "NULL", "direct", "mobile", "new", 1, 1, 0, None, 0),
        ],
    )


def test_mart_overwrites_existing_table(spark, small_shop, messy_shop, tmp_path):
    queries.mart_product_items(spark, messy_shop, str(tmp_path))
    queries.mart_product_items(spark, small_shop, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).read("mart_product_items").count() == 4


def test_duplicate_session_id_in_both_tables_does_not_explode_join(spark):
    num_rows = 300_000
    ids = spark.range(num_rows).select(
        "id", F.lit(1).cast("long").alias("website_session_id")
    )
    sessions = make_df(spark, "website_sessions", [{"website_session_id": 1}]).join(
        ids, "website_session_id"
    )
    orders = make_df(
        spark, "shop_orders", [{"website_session_id": 1, "price_usd": 0.01}]
    )
    orders = orders.join(ids, "website_session_id").withColumn("order_id", F.col("id"))
    mart = marts.traffic_summary(
        staging.stage_sessions(sessions), staging.stage_orders(orders)
    )
    assert collect_sorted_rows(mart.select("sessions", "orders", "gross_revenue")) == [
        (1, num_rows, num_rows * num_rows / 100)
    ]


def test_marts_are_identical_under_any_partitioning(spark, usual_shop):
    shop = Shop.open(spark, usual_shop)
    results = [
        collect_sorted_rows(
            marts.daily_orders(shop.orders.repartition(n), shop.products)
        )
        for n in (1, 13)
    ]
    assert results[0] == results[1]


def test_malformed_order_values_become_null(spark):
    raw_df = make_string_df(
        spark,
        "shop_orders",
        order_id="12x",
        created_at="bad",
        price_usd="NaN",
        cogs_usd="2.5",
    )
    assert collect_sorted_rows(staging.stage_orders(raw_df)) == [
        (*[None] * 11, 2.5, None, None, 0)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("stage", "table", "column"),
    [
        (staging.stage_items, "order_items", "created_at"),
        (staging.stage_items, "order_items", "price_usd"),
        (staging.stage_refunds, "order_item_refunds", "created_at"),
        (staging.stage_refunds, "order_item_refunds", "refund_amount_usd"),
        (staging.stage_pageviews, "website_pageviews", "created_at"),
    ],
)
def test_malformed_log_values_fail_the_job(spark, ansi, stage, table, column):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match=f"{column} is not a readable"):
        stage(make_string_df(session, table, **{column: "bad"})).collect()


def test_string_log_columns_are_cast_and_malformed_ids_become_null(spark):
    values = {
        "order_item_id": "x",
        "created_at": "2024-02-29 23:59:59",
        "order_id": "5",
        "price_usd": "1.5",
    }
    staged = staging.stage_items(
        make_string_df(spark, "order_items", **values, is_primary_item="0")
    )
    created_at = parse_datetime("2024-02-29 23:59:59")
    assert collect_sorted_rows(staged) == [
        (
            None,
            created_at,
            created_at.date(),
            date(2024, 2, 1),
            5,
            None,
            0,
            1,
            1.5,
            None,
            None,
        )
    ]


def test_custom_shop_rules_override_defaults(spark, small_shop):
    rules = ShopRules(
        product_labels=((2, "Two"),),
        default_product_label="Rest",
        search_sources=("find",),
    )
    shop = Shop.open(spark, small_shop, rules)
    assert collect_sorted_rows(
        shop.products.select("product_id", "product_short_name")
    ) == [(1, "Rest"), (2, "Two")]
    assert {row.channel for row in shop.sessions.collect()} == {"direct", "other"}
