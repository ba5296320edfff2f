"""Report entry points. Each reads the raw tables at ``location``: a Parquet directory, a warehouse or a database."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analyses import (
    attribution,
    business,
    channels,
    cohorts,
    customers,
    estimates,
    experiments,
    funnel,
    pages,
    products,
    sampling,
    sessions,
)
from tillhouse.models.marts import monthly_item_sales
from tillhouse.models.shop import Shop
from tillhouse.sources.locations import open_source
from tillhouse.sources.warehouse import Warehouse


def biz_revenue_profit(spark: SparkSession, location: str) -> DataFrame:
    """Monthly orders, revenue, cost, profit, refunds and net revenue."""
    shop = Shop.open(spark, location)
    return business.revenue_and_profit(shop.orders, shop.refunds)


def biz_growth(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue with its growth and running total."""
    return business.growth(Shop.open(spark, location).orders)


def biz_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Month-over-month revenue change, decomposed into traffic, conversion and order value effects."""
    shop = Shop.open(spark, location)
    return business.revenue_bridge(shop.sessions, shop.orders)


def biz_refund_health(spark: SparkSession, location: str) -> DataFrame:
    """Refund rate, refund amount and time to refund by sale month and product."""
    shop = Shop.open(spark, location)
    return business.refund_health(shop.items, shop.refunds)


def biz_refund_curve(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative refund rate per product by days since sale."""
    shop = Shop.open(spark, location)
    return business.refund_curve(shop.items, shop.refunds)


def biz_daily_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Daily sessions and orders, with anomalies flagged against the recent baseline for the same weekday."""
    shop = Shop.open(spark, location)
    return business.daily_anomalies(shop.sessions, shop.orders)


def product_mix(spark: SparkSession, location: str) -> DataFrame:
    """Each product's monthly share of units and revenue."""
    shop = Shop.open(spark, location)
    return products.mix(monthly_item_sales(shop.items, shop.products))


def product_aov_drivers(spark: SparkSession, location: str) -> DataFrame:
    """Monthly average order value, broken down by driver."""
    return products.order_value_drivers(Shop.open(spark, location).items)


def product_cross_sell(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue for each pair of primary and cross-sell products."""
    shop = Shop.open(spark, location)
    return products.cross_sell_matrix(shop.orders, shop.items)


def product_attach_rate(spark: SparkSession, location: str) -> DataFrame:
    """The monthly share of each primary product's orders that include a cross-sell item."""
    shop = Shop.open(spark, location)
    return products.attach_rate(shop.orders, shop.items)


def product_next_purchase(spark: SparkSession, location: str) -> DataFrame:
    """What the buyers of each primary product order next."""
    return products.next_purchases(Shop.open(spark, location).orders)


def product_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Each product's list price changes and the corresponding changes in demand."""
    return products.price_history(Shop.open(spark, location).items)


def product_launch_impact(spark: SparkSession, location: str) -> DataFrame:
    """Shop-wide metrics for the 30 days before and after each product launch."""
    shop = Shop.open(spark, location)
    return products.launch_impact(shop.products, shop.sessions, shop.orders)


def product_basket_rules(spark: SparkSession, location: str) -> DataFrame:
    """Association rules for products bought together, with support, confidence and lift."""
    return products.basket_rules(Shop.open(spark, location).items)


def customer_repeat(spark: SparkSession, location: str) -> DataFrame:
    """Buyers, revenue and days between orders by lifetime number of orders."""
    return customers.repeat_behaviour(Shop.open(spark, location).orders)


def customer_purchase_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Orders and their value by weekday and hour."""
    return customers.purchase_patterns(Shop.open(spark, location).orders)


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    """Monthly retention rate by first-visit cohort."""
    return cohorts.retention(Shop.open(spark, location).sessions)


def customer_growth_accounting(spark: SparkSession, location: str) -> DataFrame:
    """Each month's new, retained, reactivated and lapsed visitors."""
    return cohorts.growth_accounting(Shop.open(spark, location).sessions)


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    """One row of lifetime metrics per visitor."""
    shop = Shop.open(spark, location)
    return customers.build_customer_profiles(shop.sessions, shop.orders, shop.refunds)


def customer_cohort_value(spark: SparkSession, location: str) -> DataFrame:
    """Cumulative revenue per buyer of each first-order cohort."""
    return cohorts.cohort_value(Shop.open(spark, location).orders)


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return customers.rfm_scores(Shop.open(spark, location).orders)


def customer_time_to_purchase(spark: SparkSession, location: str) -> DataFrame:
    """Visits and days until a first order, by acquisition channel."""
    shop = Shop.open(spark, location)
    return customers.time_to_purchase(shop.sessions, shop.orders)


def customer_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Exact daily, 7-day and 28-day active visitors."""
    return cohorts.active_users(Shop.open(spark, location).sessions)


def customer_identity(spark: SparkSession, location: str) -> DataFrame:
    """Identity resolution mapping from each visitor ID to a person."""
    shop = Shop.open(spark, location)
    return customers.resolve_identities(shop.sessions, shop.orders)


def channel_traffic_sources(spark: SparkSession, location: str) -> DataFrame:
    """Each channel's monthly traffic and conversion."""
    shop = Shop.open(spark, location)
    return channels.traffic_sources(shop.sessions, shop.orders)


def channel_campaign_efficiency(spark: SparkSession, location: str) -> DataFrame:
    """Conversion, revenue and profit per session of each ad."""
    shop = Shop.open(spark, location)
    return channels.campaign_efficiency(shop.sessions, shop.orders)


def channel_return_on_spend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly ad spend and return on ad spend per campaign."""
    shop = Shop.open(spark, location)
    return channels.return_on_spend(shop.raw("ad_spend"), shop.sessions, shop.orders)


def channel_device_performance(spark: SparkSession, location: str) -> DataFrame:
    """Conversion and order value by device and visitor type."""
    shop = Shop.open(spark, location)
    return channels.device_performance(shop.sessions, shop.orders)


def channel_traffic_cube(spark: SparkSession, location: str) -> DataFrame:
    """Traffic metrics aggregated for every combination of dashboard dimensions."""
    shop = Shop.open(spark, location)
    return channels.traffic_cube(shop.sessions, shop.orders)


def channel_referrer_hosts(spark: SparkSession, location: str) -> DataFrame:
    """Tagged and organic traffic per referring site."""
    shop = Shop.open(spark, location)
    return channels.referrer_hosts(
        shop.raw("website_sessions"), shop.orders, shop.rules
    )


def channel_acquisition_value(spark: SparkSession, location: str) -> DataFrame:
    """Value per visitor after 30, 90 and 365 days, by acquisition channel."""
    shop = Shop.open(spark, location)
    return cohorts.acquisition_value(shop.sessions, shop.orders)


def channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per channel under first-touch, last-touch and linear attribution."""
    shop = Shop.open(spark, location)
    return attribution.touch_attribution(shop.sessions, shop.orders)


def channel_removal_effect(spark: SparkSession, location: str) -> DataFrame:
    """Each channel's removal effect: how much conversion would be lost without it."""
    shop = Shop.open(spark, location)
    return attribution.removal_effects(shop.sessions, shop.orders)


def session_facts(spark: SparkSession, location: str) -> DataFrame:
    """Wide fact table with one row per session."""
    shop = Shop.open(spark, location)
    return sessions.build_session_facts(shop.sessions, shop.pageviews, shop.orders)


def session_bot_flags(spark: SparkSession, location: str) -> DataFrame:
    """Crawler and scraper sessions."""
    return sessions.flag_bot_sessions(Shop.open(spark, location).pageviews)


def funnel_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Sessions that reach each funnel step from landing to purchase."""
    return funnel.conversion(Shop.open(spark, location).pageviews)


def funnel_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Funnel conversion by landing month."""
    return funnel.monthly_trend(Shop.open(spark, location).pageviews)


def funnel_drop_off(spark: SparkSession, location: str) -> DataFrame:
    """Session drop-off by funnel step and device type."""
    shop = Shop.open(spark, location)
    return funnel.drop_off(shop.pageviews, shop.raw("website_sessions"))


def funnel_step_timing(spark: SparkSession, location: str) -> DataFrame:
    """Sessions that reach each funnel step in order, and the time between steps."""
    return funnel.step_timing(Shop.open(spark, location).pageviews)


def funnel_product_pages(spark: SparkSession, location: str) -> DataFrame:
    """Monthly cart and order rates for each product page."""
    shop = Shop.open(spark, location)
    return funnel.product_pages(shop.pageviews, shop.orders)


def funnel_landing_ab(spark: SparkSession, location: str) -> DataFrame:
    """A/B test results for each landing page against the home page."""
    shop = Shop.open(spark, location)
    return experiments.landing_page_tests(shop.pageviews, shop.orders, shop.rules)


def funnel_billing_ab(spark: SparkSession, location: str) -> DataFrame:
    """A/B test results for the billing page variant against the control."""
    shop = Shop.open(spark, location)
    return experiments.billing_page_test(shop.pageviews, shop.orders, shop.rules)


def page_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Page-to-page transition counts, probabilities and average dwell time."""
    return pages.transitions(Shop.open(spark, location).pageviews)


def page_top_paths(spark: SparkSession, location: str) -> DataFrame:
    """The 50 most common paths through the funnel."""
    shop = Shop.open(spark, location)
    return pages.top_paths(shop.pageviews, shop.orders, rules=shop.rules)


def page_conversion_chance(spark: SparkSession, location: str) -> DataFrame:
    """Probability of reaching the order confirmation page from each page."""
    shop = Shop.open(spark, location)
    return pages.conversion_probabilities(shop.pageviews, shop.rules)


def approx_unique_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Approximate unique visitors per channel and period, from daily sketches that are stored for reuse."""
    sketches = estimates.daily_user_sketches(Shop.open(spark, location).sessions)
    return estimates.unique_users(
        Warehouse(spark, output).store("daily_user_sketches", sketches)
    )


def approx_session_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Monthly percentiles of session length and depth."""
    shop = Shop.open(spark, location)
    return estimates.session_quantiles(shop.sessions, shop.pageviews)


def approx_heavy_hitters(spark: SparkSession, location: str) -> DataFrame:
    """The most frequent URLs and sessions in the pageview log."""
    return estimates.heavy_hitters(Shop.open(spark, location).pageviews)


def approx_revenue_intervals(spark: SparkSession, location: str) -> DataFrame:
    """95% confidence intervals of each channel's revenue per session."""
    shop = Shop.open(spark, location)
    return estimates.revenue_intervals(shop.sessions, shop.orders)


def sample_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of users to a separate ``sample`` warehouse and return row counts per user."""
    sample_warehouse = Warehouse(spark, f"{Warehouse(spark, output).location}/sample")
    sampling.write_sample(open_source(spark, location), sample_warehouse)
    return sampling.count_rows_per_user(sample_warehouse)
