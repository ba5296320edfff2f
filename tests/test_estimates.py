"""Test that approximate results are within their stated error bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, collect_sorted_rows, run_sql_to_pandas
from tillhouse.analyses import estimates, queries, sampling
from tillhouse.models.shop import Shop
from tillhouse.sources.warehouse import Warehouse

FACTS_SQL = "-- uses: session_facts\nSELECT *, date_trunc('month', started_at) AS month FROM session_facts"


def test_unique_users_are_within_five_percent(spark, any_shop, warehouse):
    exact_pdf = run_sql_to_pandas(
        """-- uses: stg_sessions
        SELECT grain, period_start::VARCHAR, channel, count(DISTINCT user_id)
        FROM (
            SELECT user_id, channel, unnest(['month', 'year', 'all']) AS grain,
                unnest([session_month, date_trunc('year', session_month)::DATE, NULL]) AS period_start
            FROM (SELECT * REPLACE (unnest([channel, 'all']) AS channel) FROM stg_sessions)
            WHERE user_id IS NOT NULL AND created_at IS NOT NULL
        ) GROUP BY ALL""",
        any_shop,
    )
    result = queries.approx_unique_users(spark, any_shop, warehouse.location)
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            result.withColumn("period_start", F.expr("string(period_start)"))
        )
    }
    expected = {row[:3]: row[3] for row in exact_pdf.itertuples(index=False, name=None)}
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)
    assert all(
        len(row.sketch) < 9_000
        for row in warehouse.read("daily_user_sketches").collect()
    )


def test_session_quantiles_are_observed_values_within_rank_error(spark, any_shop):
    facts_pdf = run_sql_to_pandas(FACTS_SQL, any_shop).dropna(
        subset=["month", "duration_seconds"]
    )
    sessions_by_month = {
        month.date(): sessions for month, sessions in facts_pdf.groupby("month")
    }
    result = queries.approx_session_quantiles(spark, any_shop).collect()
    assert {row.session_month: row.sessions for row in result} == {
        m: len(s) for m, s in sessions_by_month.items()
    }
    for row in result:
        for name in (
            "p50_seconds",
            "p90_seconds",
            "p99_seconds",
            "p50_pageviews",
            "p90_pageviews",
        ):
            values = sessions_by_month[row.session_month][
                "pageviews" if "pageviews" in name else "duration_seconds"
            ]
            assert (values == row[name]).any()
            assert (
                (values < row[name]).mean() - 0.005
                <= int(name[1:3]) / 100
                <= (values <= row[name]).mean() + 0.005
            )


def assert_heavy_hitters(pageviews_df):
    estimated = {
        (dimension, item): count
        for dimension, item, count in collect_sorted_rows(
            estimates.heavy_hitters(pageviews_df)
        )
    }
    total, exact = pageviews_df.count(), {}
    for dimension in ("pageview_url", "website_session_id"):
        counts_df = (
            pageviews_df.groupBy(dimension)
            .count()
            .dropna()
            .where(F.col("count") >= 0.004 * total)
        )
        exact |= {
            (dimension, str(item)): count
            for item, count in collect_sorted_rows(counts_df)
        }
    assert (
        {key for key, count in exact.items() if count >= 0.005 * total}
        <= set(estimated)
        <= set(exact)
    )
    assert all(
        abs(count - exact[key]) <= 0.001 * total for key, count in estimated.items()
    )


def test_heavy_hitters_on_shop_pageviews(spark, any_shop):
    assert_heavy_hitters(Shop.open(spark, any_shop).pageviews)


@pytest.mark.parametrize("tasks", [3, 1_100])
def test_heavy_hitters_at_thresholds_with_long_tail(spark, tasks):
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 500, bucket % 100)
        .when(bucket < 520, 100 + bucket % 5)
        .when(bucket > 600, F.col("id") + 1000)
    )
    pageviews_df = spark.range(0, 400_000, numPartitions=tasks).select(
        item.alias("website_session_id")
    )
    assert_heavy_hitters(
        pageviews_df.withColumn(
            "pageview_url", F.concat(F.lit("/"), "website_session_id")
        )
    )


def test_revenue_intervals_match_normal_approximation(spark, usual_shop):
    facts_pdf = run_sql_to_pandas(FACTS_SQL, usual_shop)
    channels_checked = 0
    for row in queries.approx_revenue_intervals(spark, usual_shop).collect():
        revenue = facts_pdf[facts_pdf.channel == row.channel].revenue
        if (revenue != 0).sum() >= 100:
            std_error = revenue.std(ddof=0) / math.sqrt(len(revenue))
            channels_checked = channels_checked + 1
            assert row.ci_low == pytest.approx(
                revenue.mean() - 1.96 * std_error, abs=0.4 * std_error
            )
            assert row.ci_high == pytest.approx(
                revenue.mean() + 1.96 * std_error, abs=0.4 * std_error
            )
    assert channels_checked >= 4


def test_revenue_intervals_have_exact_mean_and_are_deterministic(spark, any_shop):
    shop = Shop.open(spark, any_shop)
    result = queries.approx_revenue_intervals(spark, any_shop)
    expected_means = (
        run_sql_to_pandas(FACTS_SQL, any_shop)
        .groupby("channel")
        .revenue.mean()
        .to_dict()
    )
    assert {
        row.channel: row.revenue_per_session for row in result.collect()
    } == pytest.approx(expected_means)
    assert all(row.ci_low <= row.ci_high for row in result.collect())
    assert collect_sorted_rows(
        estimates.revenue_intervals(shop.sessions.repartition(5), shop.orders)
    ) == collect_sorted_rows(result)


def test_sample_includes_all_rows_for_sampled_users(spark, any_shop, warehouse):
    result = queries.sample_users(spark, any_shop, warehouse.location)
    sessions_sql = f"(FROM website_sessions WHERE list_contains({[row.user_id for row in result.collect()]}, user_id))"
    sample_warehouse = Warehouse(spark, f"{warehouse.location}/sample")
    assert_matches_sql(
        sample_warehouse.read("website_sessions"), sessions_sql, any_shop
    )
    for table in ("website_pageviews", "shop_orders"):
        assert_matches_sql(
            sample_warehouse.read(table),
            f"FROM {table} SEMI JOIN {sessions_sql} USING (website_session_id)",
            any_shop,
        )
    user_filter = "website_session_id IN (SELECT website_session_id FROM website_sessions WHERE user_id = chosen.user_id)"
    counts_sql = f"""SELECT user_id, count(*) AS session_rows,
        (SELECT count(*) FROM website_pageviews WHERE {user_filter}) AS pageview_rows,
        (SELECT count(*) FROM shop_orders WHERE {user_filter}) AS order_rows FROM {sessions_sql} chosen GROUP BY user_id"""
    assert_matches_sql(result, counts_sql, any_shop)


def test_sample_has_expected_size_and_is_subset_of_larger_sample(spark):
    in_small_sample, in_large_sample = (
        sampling.is_sampled(F.col("id"), fraction) for fraction in (0.1, 0.2)
    )
    sample_size, small_only_count = (
        spark.range(90_000)
        .agg(
            F.count_if(in_small_sample), F.count_if(in_small_sample & ~in_large_sample)
        )
        .first()
    )
    assert abs(sample_size - 9_000) < 300
    assert small_only_count == 0
