from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import parse_datetime, collect_sorted_rows
from tillhouse.functions import labels, money, times
from tillhouse.functions.casts import is_valid_for_type, safe_cast
from tillhouse.functions.ratios import two_proportion_z
from tillhouse.schemas import AMOUNT, INTEGER, TIME


def assert_expression_results(spark, schema, expression, cases):
    """Check a column expression against cases, each a tuple of input values followed by the expected result."""
    df = spark.createDataFrame(
        [(n, *case[:-1]) for n, case in enumerate(cases)], f"n int, {schema}"
    )
    result = df.select("n", expression(*map(F.col, df.columns[1:])).alias("result"))
    assert [
        (*case[:-1], value)
        for case, (_, value) in zip(cases, collect_sorted_rows(result))
    ] == cases


def test_channel_uses_first_matching_rule(spark):
    cases = [
        ("gsearch", "brand", None, "gsearch_brand"),
        ("bsearch", "nonbrand", "site", "bsearch_nonbrand"),
        ("gsearch", "promo", "site", "other"),
        ("gsearch", "promo", None, "direct"),
        ("GSearch", "brand", "site", "other"),
        ("socialbook", None, None, "socialbook"),
        ("NULL", "NULL", "site", "direct"),
        (None, None, "site", "other"),
        (None, None, "NULL", "other"),
    ]
    assert_expression_results(
        spark, "source string, campaign string, referer string", labels.channel, cases
    )


def test_funnel_steps_match_urls_exactly(spark):
    cases = [
        ("/lander-5", "landing"),
        ("/the-maple-fox", "product_detail"),
        ("/help/billing", "billing"),
        *[(url, "other") for url in ("/lander-6", "/Billing", "/cart/", "", None)],
    ]
    assert_expression_results(spark, "url string", labels.funnel_step, cases)


def test_referrer_host(spark):
    cases = [
        ("HTTPS://WWW.Shop.example:8080/a", "shop.example"),
        ("www.www.example?x=http://y", "www.example"),
        ("https://ÉTÉ.example", "ÉtÉ.example"),
        ("ftp://files.example", "ftp"),
        ("null", "null"),
        *[(referer, None) for referer in ("NULL", "", "https://www./", None)],
    ]
    assert_expression_results(spark, "referer string", labels.referrer_host, cases)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INTEGER,
            ["0", "-7", "007", str(-(2**63))],
            ["+1", "1.0", " 1", "1\n", str(2**63), "-", "١"],
        ),
        (AMOUNT, ["1", "-0.50", "9" * 30], ["1.", ".5", "1e3", "NaN", "$1", "1,5"]),
        (
            TIME,
            ["2024-02-29 23:59:59"],
            ["2023-02-29 10:00:00", "2024-01-01", "2024-01-01 24:00:00"],
        ),
    ],
)
def test_type_validation_accepts_only_strict_formats(spark, data_type, fitting, unfit):
    cases = [
        (None, None),
        *[(text, True) for text in fitting],
        *[(text, False) for text in unfit],
    ]
    assert_expression_results(
        spark, "text string", lambda text: is_valid_for_type(text, data_type), cases
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("2024-03-10 02:30:00", parse_datetime("2024-03-10 02:30")),
        ("2024-03-10T02:30:00.25", parse_datetime("2024-03-10 02:30:00.25")),
        ("2024-03-10 04:30:00+02:00", parse_datetime("2024-03-10 02:30")),
        ("2024-03-10T02:30:00Z", parse_datetime("2024-03-10 02:30")),
        (datetime(2024, 3, 10, 2, 30, tzinfo=UTC), parse_datetime("2024-03-10 02:30")),
        ("2024", None),
        ("0000-00-00 00:00:00", None),
    ],
)
def test_timestamps_are_parsed_as_utc(spark, value, expected):
    df = spark.createDataFrame([(value,)], ["created_at"])
    assert collect_sorted_rows(
        df.select(safe_cast(df.schema[0], TIME).alias("time"))
    ) == [(expected,)]


def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    start, end = (
        F.lit(text).cast(TIME)
        for text in ("2024-03-10 01:59:59.75", "2024-03-10 02:30:00")
    )
    result = spark.range(1).select(
        times.seconds_between(start, end).cast("double"),
        times.whole_seconds_between(start, end),
        times.hour_start(end),
    )
    assert collect_sorted_rows(result) == [
        (1800.25, 1800, parse_datetime("2024-03-10 02:00"))
    ]


def test_money_sums_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (None,)], "amount double")
    assert collect_sorted_rows(df.agg(money.money_sum("amount"))) == [(0.0,)]
    nulls_df = df.where("amount IS NULL")
    assert collect_sorted_rows(
        nulls_df.agg(money.money_sum("amount"), money.money_total("amount"))
    ) == [(None, 0.0)]


def test_half_cents_round_away_from_zero(spark):
    assert_expression_results(
        spark,
        "amount double",
        money.to_the_cent,
        [(1.005, 1.01), (-1.005, -1.01), (1.0049, 1.0)],
    )


def test_z_statistic(spark):
    cases = [
        (30, 100, 20, 100, pytest.approx(1.632993)),
        (0, 10, 0, 10, None),
        (1, 5, 0, 0, None),
    ]
    assert_expression_results(
        spark, "a int, of_a int, b int, of_b int", two_proportion_z, cases
    )
