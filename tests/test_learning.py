"""Evaluate each model on held-out data against a simple baseline."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql_to_pandas,
    write_shop,
)
from tillhouse.definitions import inline_dependencies
from tillhouse.learning import add_ons, buyers, conversion, forecast, queries, refunds
from tillhouse.learning.queries import DEFAULT_CUTOFF
from tillhouse.models.shop import Shop

SESSIONS_SQL = """-- uses: session_leads, session_outcomes
SELECT website_session_id, converted IS TRUE AS converted, device_type, started_at >= '2024-09-01' AS is_scored
FROM session_leads LEFT JOIN session_outcomes USING (website_session_id) WHERE started_at IS NOT NULL"""
ITEMS_SQL = """
SELECT order_item_id, product_id,
    EXISTS (FROM order_item_refunds refund WHERE refund.order_item_id = item.order_item_id
        AND refund.created_at BETWEEN sold_at AND sold_at + INTERVAL 30 DAY) AS refunded, sold_at
FROM (SELECT order_item_id, min(product_id) AS product_id, min(created_at) AS sold_at FROM order_items
    WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL) item"""
BUYERS_SQL = """-- uses: stg_orders
SELECT user_id, DATE '2024-09-01' - max(order_date) FILTER (order_date < '2024-09-01') AS recency_days,
    bool_or(order_date BETWEEN '2024-09-01' AND DATE '2024-09-01' + 179) AS repurchased
FROM stg_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING recency_days IS NOT NULL"""
BASKETS_SQL = """-- uses: stg_orders
SELECT order_id, primary_id, is_scored,
    ifnull(list(DISTINCT product_id) FILTER (
        is_primary_item = 0 AND product_id IS NOT NULL AND product_id IS DISTINCT FROM primary_id), []) AS add_ons
FROM (SELECT order_id, min(primary_product_id) AS primary_id, min(created_at) >= '2024-09-01' AS is_scored
    FROM stg_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
LEFT JOIN order_items USING (order_id) GROUP BY ALL"""


def roc_auc(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels.to_numpy()].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def predict_group_means(train_pdf, scored_pdf, group_col, label_col):
    return (
        scored_pdf[group_col]
        .map(train_pdf.groupby(group_col)[label_col].mean())
        .astype(float)
        .fillna(train_pdf[label_col].mean())
    )


def assert_scores_cover(result, expected_sql, shop_path):
    assert_matches_sql(
        result.drop("score"), inline_dependencies(expected_sql), shop_path
    )
    assert result.toPandas().score.between(0, 1).all()


def test_all_post_cutoff_sessions_are_scored(spark, any_shop):
    expected_sql = (
        f"SELECT website_session_id, converted FROM (\n{SESSIONS_SQL}) WHERE is_scored"
    )
    assert_scores_cover(
        queries.learn_conversion(spark, any_shop), expected_sql, any_shop
    )


def test_all_post_cutoff_items_are_scored(spark, any_shop):
    expected_sql = (
        f"SELECT * EXCLUDE (sold_at) FROM ({ITEMS_SQL}) WHERE sold_at >= '2024-09-01'"
    )
    assert_scores_cover(
        queries.learn_refund_risk(spark, any_shop), expected_sql, any_shop
    )


def test_all_pre_cutoff_buyers_are_scored(spark, any_shop):
    assert_scores_cover(
        queries.learn_repeat_purchase(spark, any_shop), BUYERS_SQL, any_shop
    )


def test_conversion_model_outperforms_device_baseline(spark, large_shop):
    sessions_pdf = run_sql_to_pandas(SESSIONS_SQL, large_shop)
    train_pdf = sessions_pdf[~sessions_pdf.is_scored]
    scored_pdf = (
        queries.learn_conversion(spark, large_shop).toPandas().merge(sessions_pdf)
    )
    baseline_auc = roc_auc(
        scored_pdf.converted,
        predict_group_means(train_pdf, scored_pdf, "device_type", "converted"),
    )
    assert roc_auc(scored_pdf.converted, scored_pdf.score) > baseline_auc + 0.02
    assert ((scored_pdf.score - scored_pdf.converted) ** 2).mean() < (
        (train_pdf.converted.mean() - scored_pdf.converted) ** 2
    ).mean()


def test_refund_model_is_comparable_to_product_baseline(spark, large_shop):
    items_pdf = run_sql_to_pandas(ITEMS_SQL, large_shop)
    train_pdf = items_pdf[items_pdf.sold_at < "2024-08-01"]
    scored_pdf = queries.learn_refund_risk(spark, large_shop).toPandas()
    baseline_auc = roc_auc(
        scored_pdf.refunded,
        predict_group_means(train_pdf, scored_pdf, "product_id", "refunded"),
    )
    assert roc_auc(scored_pdf.refunded, scored_pdf.score) > baseline_auc - 0.01
    assert ((scored_pdf.score - scored_pdf.refunded) ** 2).mean() < (
        (train_pdf.refunded.mean() - scored_pdf.refunded) ** 2
    ).mean()


def test_repeat_purchase_model_outperforms_recency_baseline(spark, large_shop):
    scored_pdf = queries.learn_repeat_purchase(spark, large_shop).toPandas()
    baseline_auc = roc_auc(scored_pdf.repurchased, -scored_pdf.recency_days)
    assert roc_auc(scored_pdf.repurchased, scored_pdf.score) > baseline_auc + 0.02


def test_scores_have_no_post_cutoff_data_leakage(spark, usual_shop):
    shop = Shop.open(spark, usual_shop)

    def filter_before_cutoff(df):
        return df.where(F.col("created_at") < DEFAULT_CUTOFF)

    def assert_scores_equal(key, full_scores_df, truncated_scores_df):
        assert_rows_equal(
            truncated_scores_df.select(key, "score"),
            collect_sorted_rows(full_scores_df.select(key, "score")),
        )

    assert_scores_equal(
        "user_id",
        queries.learn_repeat_purchase(spark, usual_shop),
        buyers.score_repeat_purchase(
            filter_before_cutoff(shop.orders),
            filter_before_cutoff(shop.sessions),
            DEFAULT_CUTOFF,
        ),
    )
    assert_scores_equal(
        "order_item_id",
        queries.learn_refund_risk(spark, usual_shop),
        refunds.score_refund_risk(
            shop.items, filter_before_cutoff(shop.refunds), DEFAULT_CUTOFF
        ),
    )
    train_orders_df = shop.orders.join(
        filter_before_cutoff(shop.sessions), "website_session_id", "left_semi"
    )
    assert_scores_equal(
        "website_session_id",
        queries.learn_conversion(spark, usual_shop),
        conversion.score_conversion(
            shop.sessions, shop.pageviews, train_orders_df, DEFAULT_CUTOFF
        ),
    )


def test_segments_are_compact_and_ordered_by_spend(spark, usual_shop):
    result = queries.learn_customer_segments(spark, usual_shop).toPandas()
    features = np.log1p(result[["recency_days", "frequency", "monetary"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), result.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.monetary.is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.97
    assert assigned_sq_distances.sum() < 0.4 * (features**2).to_numpy().sum()


def test_every_buyer_is_assigned_a_segment(spark, any_shop):
    result = queries.learn_customer_segments(spark, any_shop)
    rfm_sql = "-- uses: customer_rfm\nSELECT user_id, recency_days, frequency, monetary FROM customer_rfm"
    assert_matches_sql(result.drop("segment"), inline_dependencies(rfm_sql), any_shop)
    assert result.toPandas().segment.between(1, 5).all()


def test_identical_buyers_share_a_segment(spark, tmp_path):
    shop_path = write_shop(
        tmp_path,
        shop_orders=[
            (n, "2024-01-01 10:00:00", n, n, 1, 1, 0.1, 0.0) for n in range(7)
        ],
    )
    assert {
        row.segment
        for row in queries.learn_customer_segments(spark, shop_path).collect()
    } == {1}


@pytest.mark.parametrize(
    ("spends", "used"),
    [([10.0, 50.0], 2), ([0.0, *[1000 + n / 100 for n in range(150)]], 5)],
)
def test_segment_count_is_maximized_for_few_or_near_identical_buyers(
    spark, tmp_path, spends, used
):
    orders = [
        (n, "2024-01-01 10:00:00", n, n, 1, 1, spend, 0.0)
        for n, spend in enumerate(spends)
    ]
    result = queries.learn_customer_segments(
        spark, write_shop(tmp_path, shop_orders=orders)
    )
    segments_by_spend = [
        segment
        for _, segment in collect_sorted_rows(result.select("monetary", "segment"))
    ]
    assert segments_by_spend == sorted(segments_by_spend)
    assert set(segments_by_spend) == set(range(1, used + 1))


def test_post_cutoff_orders_get_distinct_add_ons_seen_in_training(spark, any_shop):
    baskets_pdf = run_sql_to_pandas(BASKETS_SQL, any_shop)
    candidates = {
        product_id
        for add_on_ids in baskets_pdf[~baskets_pdf.is_scored].add_ons
        for product_id in add_on_ids
    }
    recommendations = {}
    for order_id, rank, product_id in collect_sorted_rows(
        queries.learn_cross_sell(spark, any_shop)
    ):
        recommendations.setdefault(order_id, {})[rank] = product_id
    assert set(recommendations) == set(baskets_pdf[baskets_pdf.is_scored].order_id)
    for order in baskets_pdf[baskets_pdf.is_scored].itertuples():
        eligible = candidates - {order.primary_id}
        assert list(recommendations[order.order_id]) == [1, 2, 3][: len(eligible)]
        assert len(set(recommendations[order.order_id].values()) & eligible) == min(
            3, len(eligible)
        )


def test_add_ons_are_not_repeated_when_candidates_are_exhausted(spark, tmp_path):
    orders = [
        (1, "2024-01-01 10:00:00", 1),
        (2, "2024-10-01 10:00:00", 5),
        (3, "2024-10-01 10:00:00", None),
    ]
    shop_path = write_shop(
        tmp_path,
        shop_orders=[
            dict(zip(("order_id", "created_at", "primary_product_id"), order))
            for order in orders
        ],
        order_items=[
            {"order_id": order_id, "product_id": product_id, "is_primary_item": 0}
            for order_id, product_id in ((1, 1), (1, 5), (1, 6), (2, 9))
        ],
    )
    shop = Shop.open(spark, shop_path)
    recommendations_df = add_ons.recommend_add_ons(
        shop.orders, shop.items, DEFAULT_CUTOFF
    )
    assert collect_sorted_rows(recommendations_df) == [(2, 1, 6), (3, 1, 5), (3, 2, 6)]


def test_add_on_recommendations_outperform_popularity_baseline(spark, large_shop):
    baskets_pdf = run_sql_to_pandas(BASKETS_SQL, large_shop)
    popular_add_ons = list(
        baskets_pdf[~baskets_pdf.is_scored].add_ons.explode().value_counts().index
    )
    recommendations = (
        queries.learn_cross_sell(spark, large_shop)
        .toPandas()
        .groupby("order_id")
        .product_id.agg(set)
    )
    model_hits = baseline_hits = 0
    for order in (
        baskets_pdf[baskets_pdf.is_scored].fillna({"primary_id": -1}).itertuples()
    ):
        model_hits += not recommendations[order.order_id].isdisjoint(order.add_ons)
        baseline_hits += not set(order.add_ons).isdisjoint(
            [p for p in popular_add_ons if p != order.primary_id][:3]
        )
    assert model_hits > baseline_hits


@pytest.mark.parametrize(
    "last_day",
    [date(2024, 6, 30), date(2024, 11, 30), date(2025, 1, 28), date(2025, 2, 28)],
)
def test_forecast_is_comparable_to_weekday_mean_baseline(spark, large_shop, last_day):
    orders_df = Shop.open(spark, large_shop).orders.where(
        F.col("order_date") <= last_day
    )
    backtest_pdf = forecast.backtest_revenue_forecast(orders_df).toPandas()
    assert (backtest_pdf.forecast - backtest_pdf.actual).abs().mean() < 1.1 * (
        backtest_pdf.baseline - backtest_pdf.actual
    ).abs().mean()


def test_forecast_covers_last_28_days(spark, any_shop):
    holdout_sql = """-- uses: stg_orders
    WITH calendar AS (
        SELECT last_day - unnest(range(28))::INTEGER AS forecast_date, last_day
        FROM (SELECT max(order_date) AS last_day FROM stg_orders) WHERE last_day IS NOT NULL
    )
    SELECT forecast_date, ifnull(sum(gross_revenue) FILTER (order_date = forecast_date), 0) AS actual,
        ifnull(sum(gross_revenue) FILTER (last_day - order_date BETWEEN 28 AND 55), 0) / 4 AS baseline
    FROM calendar LEFT JOIN stg_orders ON dayofweek(order_date) = dayofweek(forecast_date) GROUP BY ALL"""
    result = queries.learn_revenue_forecast(spark, any_shop)
    assert_matches_sql(
        result.drop("forecast"), inline_dependencies(holdout_sql), any_shop
    )
    assert result.toPandas().forecast.between(0, 1e9).all()


@pytest.mark.parametrize("days_before", [[0], [0, 28], [0, 28, 29], [0, 400_000]])
def test_forecast_handles_sparse_history(spark, tmp_path, days_before):
    timestamps = [
        str(datetime(2024, 5, 1) - timedelta(days)).zfill(19) for days in days_before
    ]
    shop_path = write_shop(
        tmp_path,
        shop_orders=[
            {"created_at": timestamp, "price_usd": 9.0} for timestamp in timestamps
        ],
    )
    forecast_pdf = queries.learn_revenue_forecast(spark, shop_path).toPandas()
    assert len(forecast_pdf) == 28
    assert forecast_pdf.forecast.between(0, 20).all()


def test_forecast_ignores_holdout_revenue(spark, usual_shop):
    orders_df = Shop.open(spark, usual_shop).orders
    inflated_revenue = F.when(F.col("order_date") >= date(2025, 2, 1), 999.0).otherwise(
        F.col("gross_revenue")
    )
    forecasts = [
        forecast.backtest_revenue_forecast(df).select("forecast_date", "forecast")
        for df in (orders_df, orders_df.withColumn("gross_revenue", inflated_revenue))
    ]
    assert_rows_equal(forecasts[0], collect_sorted_rows(forecasts[1]))


def test_uplift_finds_best_page_per_device_and_controls_for_seasonality(
    spark, tmp_path
):
    rng = random.Random(5)
    sessions = []
    pageviews = []
    orders = []
    uplift_pairs = {("/lander-1", "mobile"), ("/lander-2", "desktop")}
    for session_id in range(24_000):
        is_peak = rng.random() < 0.5
        device = rng.choice(["mobile", "desktop"])
        # /lander-3 has no true effect, but is only served in the peak week, when conversion is higher on every page.
        page = rng.choice(
            ["/home", "/lander-3"] if is_peak else ["/home", "/lander-1", "/lander-2"]
        )
        created_at = datetime(2023, 12, 12) if is_peak else datetime(2023, 6, 6)
        sessions.append(
            (session_id, str(created_at), session_id, 0, None, None, None, device, None)
        )
        pageviews.append((session_id, created_at, session_id, page))
        if rng.random() < (
            0.4 if is_peak else 0.2 if (page, device) in uplift_pairs else 0.1
        ):
            orders.append({"website_session_id": session_id})
    shop_path = write_shop(
        tmp_path,
        website_sessions=sessions,
        website_pageviews=pageviews,
        shop_orders=orders,
    )
    result = queries.learn_landing_uplift(spark, shop_path).toPandas()
    assert (
        set(zip(result[result.is_best].entry_url, result[result.is_best].device_type))
        == uplift_pairs
    )
    seasonal_pdf = result[result.entry_url == "/lander-3"]
    assert (seasonal_pdf.observed_rate > 0.35).all()
    assert (seasonal_pdf.uplift.abs() < 0.03).all()


def test_uplift_selects_one_best_page_per_device_and_visitor_type(spark, any_shop):
    result = queries.learn_landing_uplift(spark, any_shop).toPandas()
    assert (result.groupby(["device_type", "visitor_type"]).is_best.sum() == 1).all()
    assert (result[result.entry_url == "/home"].uplift == 0).all()
