"""Test reports and audits against hand-calculated results on small datasets."""

from datetime import date, timedelta

import pytest

from tests.helpers import assert_rows_equal, parse_datetime, write_shop
from tillhouse.analyses import queries as reports
from tillhouse.history import queries as history
from tillhouse.quality import queries as audits

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
FUNNEL = [
    "/products",
    "/the-maple-fox",
    "/cart",
    "/shipping",
    "/billing-2",
    "/thank-you-for-your-order",
]
STEPS = list(
    enumerate(
        [
            "landing",
            "products",
            "product_detail",
            "cart",
            "shipping",
            "billing",
            "converted",
        ],
        start=1,
    )
)


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    """Three users and five sessions. User 1 orders twice and is refunded for the ribbon; user 3 orders once."""
    paid = ("gsearch", "brand", "ad", "desktop", "https://search.test")
    unpaid = (None, None, None, "mobile", None)
    session_paths = {
        1: ("2024-01-07", ["/home", *FUNNEL]),
        2: ("2024-01-07", ["/home"]),
        3: ("2024-01-07", ["/lander-1", *FUNNEL]),
        4: ("2024-02-06", ["/home", "/products", "/cart"]),
        5: ("2024-04-10", ["/home", *FUNNEL[:3]]),
    }
    return write_shop(
        tmp_path_factory.mktemp("small"),
        products=[
            (1, "2023-01-01 00:00:00", "Hare"),
            (2, "2023-01-01 00:00:00", "Otter"),
            (9, None, "Ribbon"),
        ],
        website_sessions=[
            (1, "2024-01-07 09:00:00", 1, 0, *paid),
            (2, "2024-01-07 09:00:00", 2, 0, *paid),
            (3, "2024-01-07 09:00:00", 3, 0, *unpaid),
            (4, "2024-02-06 09:00:00", 1, 1, *unpaid),
            (5, "2024-04-10 09:00:00", 2, 0, *unpaid),
        ],
        website_pageviews=[
            (
                10 * session_id + step,
                parse_datetime(f"{day} 09:0{step}"),
                session_id,
                url,
            )
            for session_id, (day, urls) in session_paths.items()
            for step, url in enumerate(urls)
        ],
        shop_orders=[
            (1, "2024-01-07 10:00:00", 1, 1, 1, 2, 60.0, 24.0),
            (2, "2024-01-07 10:30:00", 3, 3, 1, 1, 40.0, 20.0),
            (3, "2024-02-06 22:00:00", 4, 1, 2, 1, 150.0, 30.0),
        ],
        order_items=[
            (1, parse_datetime("2024-01-07 10:00"), 1, 1, 1, 50.0, 20.0),
            (2, parse_datetime("2024-01-07 10:00"), 1, 9, 0, 10.0, 4.0),
            (3, parse_datetime("2024-01-07 10:30"), 2, 1, 1, 40.0, 20.0),
            (4, parse_datetime("2024-02-06 22:00"), 3, 2, 1, 150.0, 30.0),
        ],
        order_item_refunds=[(1, parse_datetime("2024-02-01 08:00"), 2, 1, 10.0)],
        ad_spend=[
            (
                1,
                parse_datetime("2024-01-08"),
                parse_datetime("2024-01-07"),
                "gsearch",
                "brand",
                "ad",
                3,
                99.0,
            ),
            (
                1,
                parse_datetime("2024-01-09"),
                parse_datetime("2024-01-07"),
                "GSearch ",
                "brand",
                "ad",
                3,
                45.0,
            ),
            (
                2,
                parse_datetime("2024-01-09"),
                parse_datetime("2024-01-07"),
                "gsearch",
                "brand",
                "ad",
                None,
                -5.0,
            ),
            (
                3,
                parse_datetime("2024-03-02"),
                parse_datetime("2024-03-01"),
                "bsearch",
                None,
                "ad",
                1,
                2.0,
            ),
        ],
    )


SMALL_SHOP_RESULTS = {
    reports.biz_revenue_profit: [
        (JANUARY, 2, 100.0, 44.0, 56.0, 0.56, 0, 0.0, 100.0),
        (FEBRUARY, 1, 150.0, 30.0, 120.0, 0.8, 1, 10.0, 140.0),
    ],
    reports.biz_growth: [
        (JANUARY, 100.0, None, None, 100.0),
        (FEBRUARY, 150.0, 0.5, None, 250.0),
    ],
    reports.biz_refund_health: [
        (JANUARY, 1, 2, 0, 0.0, 0.0, None),
        (JANUARY, 9, 1, 1, 1.0, 10.0, 25.0),
        (FEBRUARY, 2, 1, 0, 0.0, 0.0, None),
    ],
    reports.biz_refund_curve: [(9, 25, 1, 1, 1.0)],
    # Revenue goes from 100 to 33.33 (a third of the traffic), to 50 (half the orders), to 150 (higher order value).
    reports.biz_revenue_bridge: [
        (JANUARY, 3, 2, 100.0, None, None, None, None),
        (FEBRUARY, 1, 1, 150.0, 50.0, -200 / 3, 50 / 3, 100.0),
        (APRIL, 1, 0, 0.0, None, None, None, None),
    ],
    reports.product_mix: [
        (JANUARY, 1, "Hare", 2, 90.0, 2 / 3, 0.9, 1),
        (JANUARY, 9, "Ribbon", 1, 10.0, 1 / 3, 0.1, 2),
        (FEBRUARY, 2, "Otter", 1, 150.0, 1.0, 1.0, 1),
    ],
    reports.product_aov_drivers: [
        (JANUARY, 2, 3, 100.0, 50.0, 1.5, 100 / 3, 45.0, 5.0),
        (FEBRUARY, 1, 1, 150.0, 150.0, 1.0, 150.0, 150.0, 0.0),
    ],
    reports.product_cross_sell: [(1, 9, 1, 10.0, 2, 0.5)],
    reports.product_attach_rate: [(JANUARY, 1, 2, 1, 0.5), (FEBRUARY, 2, 1, 0, 0.0)],
    reports.product_next_purchase: [
        (1, 2, 1, 30.5, 0.5),
        (1, None, 1, None, 0.5),
        (2, None, 1, None, 1.0),
    ],
    reports.customer_repeat: [(1, 1, 0.5, 40.0, None), (2, 1, 0.5, 210.0, 30.5)],
    reports.customer_purchase_patterns: [
        (1, 10, 2, 100.0, 50.0, 0.5),
        (3, 22, 1, 150.0, 150.0, 0.0),
    ],
    reports.customer_retention: [
        (JANUARY, 0, 3, 3, 1.0),
        (JANUARY, 1, 1, 3, 1 / 3),
        (JANUARY, 3, 1, 3, 1 / 3),
    ],
    reports.customer_growth_accounting: [
        (JANUARY, 3, 3, 0, 0, 0, None),
        (FEBRUARY, 1, 0, 1, 0, 2, 0.0),
        (MARCH, 0, 0, 0, 0, 1, 0.0),
        (APRIL, 1, 0, 0, 1, 0, None),
    ],
    reports.channel_traffic_sources: [
        (JANUARY, "gsearch_brand", 2, 2 / 3, 1, 0.5),
        (JANUARY, "direct", 1, 1 / 3, 1, 1.0),
        (FEBRUARY, "direct", 1, 1.0, 1, 1.0),
        (APRIL, "direct", 1, 1.0, 0, 0.0),
    ],
    reports.channel_campaign_efficiency: [
        ("gsearch", "brand", "ad", 2, 1, 60.0, 36.0, 0.5, 30.0, 18.0),
        ("direct", "none", "none", 3, 2, 190.0, 140.0, 2 / 3, 190 / 3, 140 / 3),
    ],
    reports.channel_return_on_spend: [
        (JANUARY, "gsearch", "brand", 40.0, 3, 2, 1, 60.0, 36.0, -4.0, 40.0, 1.5),
        (JANUARY, "direct", "none", 0.0, 0, 1, 1, 40.0, 20.0, 20.0, 0.0, None),
        (FEBRUARY, "direct", "none", 0.0, 0, 1, 1, 150.0, 120.0, 120.0, 0.0, None),
        (MARCH, "bsearch", "none", 2.0, 1, 0, 0, 0.0, 0.0, -2.0, None, 0.0),
        (APRIL, "direct", "none", 0.0, 0, 1, 0, 0.0, 0.0, 0.0, None, None),
    ],
    reports.channel_device_performance: [
        ("desktop", "new", 2, 1, 60.0, 0.5, 60.0, 30.0),
        ("mobile", "new", 2, 1, 40.0, 0.5, 40.0, 20.0),
        ("mobile", "returning", 1, 1, 150.0, 1.0, 150.0, 150.0),
    ],
    # User 1's second order falls on day 31, outside the 30-day window.
    reports.channel_acquisition_value: [
        ("gsearch_brand", 30, 2, 1, 30.0, 18.0),
        ("gsearch_brand", 90, 2, 1, 105.0, 78.0),
        ("direct", 30, 1, 1, 40.0, 20.0),
        ("direct", 90, 1, 1, 40.0, 20.0),
    ],
    # Session 4 skips the product detail page, so its cart step is not counted.
    reports.funnel_conversion: [
        (*step, sessions, sessions / 5, rate)
        for step, sessions, rate in zip(
            STEPS, [5, 4, 3, 3, 2, 2, 2], [None, 0.8, 0.75, 1.0, 2 / 3, 1.0, 1.0]
        )
    ],
    reports.funnel_drop_off: [
        (device, *step, sessions, dropped, dropped / sessions)
        for device, session_counts, drop_off_counts in (
            ("desktop", [2, 1, 1, 1, 1, 1, 1], [1, 0, 0, 0, 0, 0, 0]),
            ("mobile", [3, 3, 2, 2, 1, 1, 1], [0, 1, 0, 1, 0, 0, 0]),
        )
        for step, sessions, dropped in zip(STEPS, session_counts, drop_off_counts)
    ],
    reports.funnel_monthly_trend: [
        (month, *step, sessions, rate)
        for month, session_counts, rates in (
            (JANUARY, [3, 2, 2, 2, 2, 2, 2], [None, 2 / 3, 1.0, 1.0, 1.0, 1.0, 1.0]),
            (FEBRUARY, [1, 1, 0, 0, 0, 0, 0], [None, 1.0, 0.0, None, None, None, None]),
            (APRIL, [1, 1, 1, 1, 0, 0, 0], [None, 1.0, 1.0, 1.0, 0.0, None, None]),
        )
        for step, sessions, rate in zip(STEPS, session_counts, rates)
    ],
    # The pooled rate is 2/3, so the variance is 2/9 * (1 + 1/2) = 1/3.
    reports.funnel_landing_ab: [
        ("/lander-1", 1, 1, 0.0, 1.0, 2, 0.5, 0.5, 1.0, 0.5 * 3**0.5)
    ],
    audits.reconcile_repeat_flags: [
        (JANUARY, 3, 3, 0, 0, 0.0),
        (FEBRUARY, 1, 0, 0, 0, 0.0),
        (APRIL, 1, 0, 1, 0, 1.0),
    ],
    audits.reconcile_checkouts: [(JANUARY, 2, 0, 0, 0.0), (FEBRUARY, 0, 0, 1, 150.0)],
    audits.reconcile_orders_items: [],
    audits.reconcile_refunds: [],
    audits.dq_offending_rows: [],
    audits.dq_spelling_variants: [],
}


@pytest.mark.parametrize("query", SMALL_SHOP_RESULTS)
def test_small_shop(spark, small_shop, query):
    assert_rows_equal(query(spark, small_shop), SMALL_SHOP_RESULTS[query])


@pytest.fixture(scope="module")
def faulty_shop(tmp_path_factory):
    """Deliberately corrupted rows, with one data quality issue of each type."""
    first_order = (1, "2024-01-03 10:00:00", 1, 1, 1, 1, 10.0, 4.0)
    return write_shop(
        tmp_path_factory.mktemp("faulty"),
        products=[(1, None, "Hare")] * 2,
        website_sessions=[{"website_session_id": 1, "created_at": "n/a"}],
        shop_orders=[
            first_order,
            first_order,
            (2, "2024-01-01 10:00:00", None, 2, 7, 1, -5.0, 1.0),
        ],
        order_items=[
            (1, parse_datetime("2024-01-03 10:00"), 1, 1, 1, 9.0, 4.0),
            (None, parse_datetime("2024-01-03 10:00"), 8, 7, 1, 3.0, 1.0),
        ],
        order_item_refunds=[
            (1, parse_datetime("2024-01-02 10:00"), 1, 2, 12.0),
            (1, parse_datetime("2024-01-02 10:00"), 6, 1, 2.0),
        ],
    )


FAULTY_SHOP_RESULTS = {
    audits.dq_key_audit: [
        ("products", 2, 0, 1, 1, 0, 1),
        ("website_sessions", 1, 0, 1, 0, 0, 0),
        ("website_pageviews", 0, 0, 0, 0, 0, 0),
        ("shop_orders", 3, 0, 2, 1, 0, 1),
        ("order_items", 2, 1, 1, 0, 0, 0),
        ("order_item_refunds", 2, 0, 1, 1, 1, 0),
    ],
    audits.dq_relationships: [
        ("website_pageviews", "website_session_id", "website_sessions", 0, 0, 0, 0),
        ("shop_orders", "website_session_id", "website_sessions", 3, 1, 0, 0),
        ("shop_orders", "primary_product_id", "products", 3, 0, 1, 1),
        ("order_items", "product_id", "products", 2, 0, 1, 1),
        ("order_items", "order_id", "shop_orders", 2, 0, 1, 1),
        ("order_item_refunds", "order_id", "shop_orders", 2, 0, 0, 0),
        ("order_item_refunds", "order_item_id", "order_items", 2, 0, 1, 1),
    ],
    audits.dq_freshness: [
        ("website_sessions", 1, None, None, 0, 0, 0),
        ("website_pageviews", 0, None, None, 0, 0, 0),
        (
            "shop_orders",
            0,
            parse_datetime("2024-01-01 10:00"),
            parse_datetime("2024-01-03 10:00"),
            1,
            1,
            2 * 86_400,
        ),
        (
            "order_items",
            0,
            parse_datetime("2024-01-03 10:00"),
            parse_datetime("2024-01-03 10:00"),
            0,
            0,
            0,
        ),
        (
            "order_item_refunds",
            0,
            parse_datetime("2024-01-02 10:00"),
            parse_datetime("2024-01-02 10:00"),
            0,
            0,
            0,
        ),
    ],
    audits.dq_offending_rows: [
        (
            "mart_daily_orders",
            "gross_revenue",
            "accepted_range",
            JANUARY,
            7,
            None,
            -5.0,
        ),
        ("mart_product_items", "product_name", "not_null", JANUARY, 7, None, 3.0),
    ],
    audits.reconcile_orders_items: [
        (1, "price", 1, 1, 10.0, 9.0, 4.0, 4.0),
        (2, "no_items", 1, None, -5.0, None, 1.0, None),
        (8, "no_order", None, 1, None, 3.0, None, 1.0),
    ],
    audits.reconcile_refunds: [
        (1, 1, 12.0, 9.0, False, True, True, True),
        (6, 1, 2.0, None, True, False, False, False),
    ],
    # Join fan-out doubles the duplicate product's sales. Refunds are joined after aggregation, so they aren't doubled.
    audits.reconcile_mart_totals: [
        ("mart_daily_orders", "gross_revenue", 15.0, 0.0, 20.0, 35.0),
        ("mart_traffic_summary", "gross_revenue", 15.0, -5.0, 0.0, 20.0),
        ("mart_product_items", "item_gross_revenue", 12.0, 0.0, 9.0, 21.0),
        ("mart_product_items", "refund_amount", 14.0, 2.0, 0.0, 12.0),
    ],
}


@pytest.mark.parametrize("query", FAULTY_SHOP_RESULTS)
def test_faulty_shop(spark, faulty_shop, query):
    assert_rows_equal(query(spark, faulty_shop), FAULTY_SHOP_RESULTS[query])


def test_price_history_ignores_one_off_discount_and_omits_demand_for_low_volume(
    spark, tmp_path
):
    # Each tuple is (product ID, days since January 1, price, quantity).
    sales = [
        (1, 0, 50.0, 5),
        (1, 3, 35.0, 1),
        (1, 6, 50.0, 4),
        (1, 20, 40.0, 12),
        (1, 24, 55.0, 3),
        (2, 29, 9.0, 1),
    ]
    items = [
        {
            "product_id": product_id,
            "created_at": parse_datetime("2024-01-01") + timedelta(day_offset),
            "price_usd": price,
        }
        for product_id, day_offset, price, quantity in sales
        for _ in range(quantity)
    ]
    assert_rows_equal(
        reports.product_price_history(spark, write_shop(tmp_path, order_items=items)),
        [
            (1, 50.0, date(2024, 1, 1), date(2024, 1, 20), 10, 0.5, None, None),
            (1, 40.0, date(2024, 1, 21), date(2024, 1, 24), 12, 3.0, -0.2, 5.0),
            (1, 55.0, date(2024, 1, 25), date(2024, 1, 30), 3, None, 0.375, None),
        ],
    )


def test_spelling_variants_reported_only_when_funnel_step_or_channel_changes(
    spark, tmp_path
):
    urls = [
        "/cart",
        "/Cart",
        "/Cart",
        "/search?q=a",
        "/search?q=b",
        "/search?q=billing",
        "/billing/",
        "/Help",
        None,
    ]
    utm_tags = [
        ("gsearch", "brand"),
        ("GSearch", "brand"),
        ("gsearch", "brand "),
        ("NULL", "x"),
        ("Newsletter", None),
    ]
    shop_path = write_shop(
        tmp_path,
        website_pageviews=[{"pageview_url": url} for url in urls],
        website_sessions=[
            {"utm_source": source, "utm_campaign": campaign, "http_referer": "a"}
            for source, campaign in utm_tags
        ],
    )
    assert_rows_equal(
        audits.dq_spelling_variants(spark, shop_path),
        [
            ("pageview_url", "/Cart", "/cart", "other", "cart", 2),
            ("pageview_url", "/search?q=billing", "/search", "billing", "other", 1),
            ("utm_source", "GSearch", "gsearch", "other", "gsearch_brand", 1),
            ("utm_campaign", "brand ", "brand", "other", "gsearch_brand", 1),
        ],
    )


def test_snapshot_health_flags_missing_data_that_reappears_later(spark, tmp_path):
    prices = {"a": {1: 5.0, 2: 6.0, 3: 7.0}, "b": {2: None}, "c": {1: 5.0, 2: 6.0}}
    snapshot_rows = [
        {"snapshot_id": snapshot_id, "order_id": n, "price_usd": p}
        for snapshot_id in prices
        for n, p in prices[snapshot_id].items()
    ]
    health_df = history.snapshot_health(
        spark, write_shop(tmp_path, order_snapshots=snapshot_rows)
    )
    assert_rows_equal(
        health_df.select(health_df.columns[:4]),
        [("a", 3, 0, 0), ("b", 1, 1, 1), ("c", 2, 0, 0)],
    )
