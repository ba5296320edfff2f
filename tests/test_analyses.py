import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_definition,
    assert_matches_sql,
    assert_rows_equal,
    parse_datetime,
    collect_sorted_rows,
    run_sql_to_pandas,
    write_shop,
)
from tillhouse.analyses import attribution, funnel, pages, products, queries
from tillhouse.analyses.sessions import filter_valid_pageviews, pageview_sort_keys
from tillhouse.definitions import sql_definition
from tillhouse.models.marts import traffic_summary
from tillhouse.models.shop import Shop
from tillhouse.operators.sequences import split_long_sequences
from tillhouse.rules import DEFAULT_RULES
from tillhouse.schemas import SESSION_ID

EXACT_REPORTS = [
    queries.biz_revenue_profit,
    queries.biz_growth,
    queries.biz_revenue_bridge,
    queries.biz_refund_health,
    queries.biz_refund_curve,
    queries.biz_daily_anomalies,
    queries.product_mix,
    queries.product_aov_drivers,
    queries.product_cross_sell,
    queries.product_attach_rate,
    queries.product_next_purchase,
    queries.product_price_history,
    queries.product_launch_impact,
    queries.product_basket_rules,
    queries.customer_repeat,
    queries.customer_purchase_patterns,
    queries.customer_retention,
    queries.customer_growth_accounting,
    queries.customer_profile,
    queries.customer_cohort_value,
    queries.customer_rfm,
    queries.customer_time_to_purchase,
    queries.customer_active_users,
    queries.customer_identity,
    queries.channel_traffic_sources,
    queries.channel_campaign_efficiency,
    queries.channel_return_on_spend,
    queries.channel_device_performance,
    queries.channel_traffic_cube,
    queries.channel_referrer_hosts,
    queries.channel_acquisition_value,
    queries.channel_attribution,
    queries.session_facts,
    queries.session_bot_flags,
    queries.funnel_conversion,
    queries.funnel_monthly_trend,
    queries.funnel_drop_off,
    queries.funnel_step_timing,
    queries.funnel_product_pages,
    queries.funnel_landing_ab,
    queries.funnel_billing_ab,
    queries.page_transitions,
    queries.page_top_paths,
]


@pytest.mark.parametrize("query", EXACT_REPORTS)
def test_report_matches_sql_definition(spark, any_shop, query):
    assert_matches_definition(spark, query, any_shop)


@pytest.mark.parametrize("limit", [0, 3, 12])
def test_splitting_skewed_sessions_and_users_preserves_reports(
    spark, messy_shop, limit
):
    shop = Shop.open(spark, messy_shop)
    reports = {
        "page_transitions": pages.transitions(shop.pageviews, limit),
        "page_top_paths": pages.top_paths(shop.pageviews, shop.orders, limit=limit),
        "funnel_step_timing": funnel.step_timing(shop.pageviews, limit),
        "product_next_purchase": products.next_purchases(shop.orders, limit),
        "channel_attribution": attribution.touch_attribution(
            shop.sessions, shop.orders, limit
        ),
    }
    for name, report_df in reports.items():
        assert_matches_sql(report_df, sql_definition(name), messy_shop)


def test_splitting_bot_sessions_preserves_transitions(spark, usual_shop):
    report_df = pages.transitions(Shop.open(spark, usual_shop).pageviews, limit=250)
    assert_matches_sql(report_df, sql_definition("page_transitions"), usual_shop)


def test_top_paths_groups_long_and_short_sessions_with_same_path(spark, tmp_path):
    pageviews = [
        (
            i,
            parse_datetime("2024-01-01") + timedelta(seconds=i),
            2 * length + has_duplicates,
            ("/home", "/cart")[i % 2],
        )
        for length in range(290, 311)
        for has_duplicates in (0, 1)
        for i in [*range(length), *range(15 * has_duplicates)]
    ]
    shop = Shop.open(spark, write_shop(tmp_path, website_pageviews=pageviews))
    paths_df = pages.top_paths(shop.pageviews, shop.orders, limit=300)
    assert collect_sorted_rows(paths_df.select("sessions")) == [(2,)] * 21


def test_does_not_materialize_paths_for_long_sessions_with_reordered_transitions(
    spark, tmp_path
):
    cart_loop = ["/home", "/cart"] * 20
    shipping_loop = ["/home", "/shipping"] * 20
    urls_by_session = {
        1: cart_loop + shipping_loop + cart_loop,
        2: cart_loop + cart_loop + shipping_loop,
        3: shipping_loop + cart_loop + cart_loop,
        4: shipping_loop + cart_loop + cart_loop,
    }
    pageviews = [
        (i, parse_datetime("2024-01-01") + timedelta(seconds=i), session_id, url)
        for session_id, urls in urls_by_session.items()
        for i, url in enumerate(urls + ["/home"] * session_id)
    ]
    shop = Shop.open(spark, write_shop(tmp_path, website_pageviews=pageviews))
    _, long_sessions = split_long_sequences(
        filter_valid_pageviews(shop.pageviews),
        [SESSION_ID],
        pageview_sort_keys(),
        limit=10,
    )
    paths_df, unique_path_sessions_df = pages._routes_of_long_sessions(
        long_sessions, DEFAULT_RULES, limit=10
    )
    assert collect_sorted_rows(unique_path_sessions_df.select(SESSION_ID)) == [
        (1,),
        (2,),
    ]
    assert [
        (session_id, path.count(">"))
        for session_id, path in collect_sorted_rows(paths_df)
    ] == [(3, 120), (4, 120)]


def test_revenue_bridge_effects_sum_to_revenue_change(spark, usual_shop):
    monthly_pdf = queries.biz_revenue_bridge(spark, usual_shop).dropna().toPandas()
    assert len(monthly_pdf) == 35
    total_effects = (
        monthly_pdf.traffic_effect
        + monthly_pdf.conversion_effect
        + monthly_pdf.order_value_effect
    )
    assert list(total_effects) == pytest.approx(list(monthly_pdf.revenue_change))


def test_right_censored_items_do_not_lower_refund_curve(spark, tmp_path):
    sales = [
        (1, "2024-01-01"),
        (2, "2024-01-01"),
        *[(item_id, "2024-03-01") for item_id in range(3, 9)],
    ]
    shop_dir = write_shop(
        tmp_path,
        order_items=[
            {
                "order_item_id": item_id,
                "created_at": parse_datetime(sale_date),
                "product_id": 1,
            }
            for item_id, sale_date in sales
        ],
        order_item_refunds=[
            {"order_item_id": 1, "created_at": parse_datetime("2024-01-11")}
        ],
    )
    assert collect_sorted_rows(queries.biz_refund_curve(spark, shop_dir)) == [
        (1, 10, 2, 1, 0.5)
    ]


def iterate_absorption_probabilities(transition_counts, target_state):
    """Compute Markov chain absorption probabilities by fixed-point iteration. ``transition_counts`` maps each state to its next-state counts."""
    probs = defaultdict(float, {target_state: 1.0})
    max_delta = 1
    while max_delta > 1e-15:
        max_delta = 0
        for state, next_counts in transition_counts.items():
            if state != target_state:
                prob = (
                    sum(
                        probs[next_state] * count
                        for next_state, count in next_counts.items()
                    )
                    / next_counts.total()
                )
                max_delta, probs[state] = max(max_delta, prob - probs[state]), prob
    return probs


def test_conversion_probabilities_match_fixed_point_iteration(spark, any_shop):
    transition_counts = defaultdict(Counter)
    for row in run_sql_to_pandas(
        "-- uses: page_transitions\nFROM page_transitions", any_shop
    ).itertuples():
        transition_counts[row.from_url][row.to_url] = row.transitions
    expected_probs = iterate_absorption_probabilities(
        transition_counts, "/thank-you-for-your-order"
    )
    result_df = pages.conversion_probabilities(Shop.open(spark, any_shop).pageviews)
    assert_rows_equal(
        result_df,
        [
            (page, next_counts.total(), expected_probs[page])
            for page, next_counts in transition_counts.items()
        ],
    )
    assert {page for page, _, prob in collect_sorted_rows(result_df) if prob == 0} == {
        p for p in transition_counts if expected_probs[p] == 0
    }


def test_removal_effects_match_fixed_point_iteration(spark, any_shop):
    transition_counts = defaultdict(Counter)
    for touch in run_sql_to_pandas(
        "-- uses: journey_touches\nFROM journey_touches", any_shop
    ).itertuples():
        transition_counts["start"][touch.channel] += touch.touch_no == 1
        transition_counts[touch.channel][
            touch.next_channel or ("won" if touch.converted else "lost")
        ] += 1
    baseline_prob = iterate_absorption_probabilities(transition_counts, "won")["start"]
    probs_after_removal = {
        channel: iterate_absorption_probabilities(
            {**transition_counts, channel: Counter(lost=1)}, "won"
        )["start"]
        for channel in transition_counts
        if channel != "start"
    }
    effects = {
        channel: 1 - prob / baseline_prob
        for channel, prob in probs_after_removal.items()
    }
    assert_rows_equal(
        queries.channel_removal_effect(spark, any_shop),
        [
            (
                channel,
                baseline_prob,
                probs_after_removal[channel],
                effect,
                effect / sum(effects.values()),
            )
            for channel, effect in effects.items()
        ],
    )


def test_removal_effects_are_null_without_conversions(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        website_sessions=[
            {"website_session_id": 1, "created_at": "2024-01-01 10:00:00"}
        ],
    )
    assert collect_sorted_rows(queries.channel_removal_effect(spark, shop_dir)) == [
        ("direct", 0.0, 0.0, None, None)
    ]


@pytest.mark.parametrize(("baskets", "rules"), [(7_000, 2), (7_001, 0)])
def test_basket_rules_min_support_is_inclusive(spark, baskets, rules):
    single_items_df = spark.range(baskets).select(
        F.col("id").alias("order_id"), F.lit(1).alias("product_id")
    )
    items_df = single_items_df.union(
        single_items_df.where("order_id < 7").withColumn("product_id", F.lit(2))
    )
    assert products.basket_rules(items_df).count() == rules


@pytest.mark.parametrize("query", EXACT_REPORTS)
def test_report_plan_avoids_cross_joins_and_row_at_a_time_udfs(
    spark, messy_shop, query, capsys, monkeypatch
):
    # Also capture the plans of intermediate checkpoints and table writes.
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    query(spark, messy_shop).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


def test_funnel_scan_prunes_columns_and_pushes_down_null_filter(
    spark, messy_shop, capsys
):
    queries.funnel_conversion(spark, messy_shop).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<website_session_id:bigint,pageview_url:string>"
    ]
    assert "IsNotNull(website_session_id)" in plan


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_traffic_reports_scan_sessions_once(spark, messy_shop, capsys, broadcast_bytes):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    shop = Shop.open(spark_session, messy_shop)
    for report_df in (
        traffic_summary(shop.sessions, shop.orders),
        queries.channel_referrer_hosts(spark_session, messy_shop),
    ):
        report_df.explain("formatted")
        assert (
            len(re.findall("ReadSchema: .*http_referer", capsys.readouterr().out)) == 1
        )
