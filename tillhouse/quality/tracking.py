"""Audits of the web tracking data behind all channel, visitor and funnel metrics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analyses.sessions import deduplicate_sessions
from tillhouse.functions.labels import ascii_lower, channel, funnel_step
from tillhouse.functions.money import money_total
from tillhouse.functions.times import month_start
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import full_outer_join, union_by_name
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import SESSION_ID


def find_spelling_variants(
    raw_sessions: DataFrame, raw_pageviews: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Find spelling variants that put pageviews in the wrong funnel step or sessions in the wrong channel.

    The rules use exact string matching. The ``normal_form`` of a URL, source or campaign is lowercased and stripped
    of surrounding spaces, trailing slashes and the query string, then mapped to the rules' spelling if that differs.
    Returns one row per ``spelling``, actual step or channel (``classified_as``) and expected one after
    normalization (``should_be``), with the number of ``affected_rows``.
    """
    known_tags = (
        *rules.search_sources,
        *rules.social_sources,
        *rules.direct_sources,
        *rules.search_campaigns,
    )
    known_pages = (
        *(rules.home_page, *rules.landers, rules.catalog_page, *rules.product_pages),
        *(
            rules.cart_page,
            rules.shipping_page,
            rules.billing_page,
            rules.billing_variant,
            rules.confirmation_page,
        ),
    )
    source = F.col("utm_source")
    campaign = F.col("utm_campaign")
    url = F.col("pageview_url")
    referer = F.when(F.col("has_referer"), "any")
    session_counts = raw_sessions.groupBy(
        source, campaign, F.isnotnull("http_referer").alias("has_referer")
    ).count()
    canonical_tags = {
        name: _canonical_spelling(F.col(name), known_tags)
        for name in ("utm_source", "utm_campaign")
    }
    canonical_url = _canonical_spelling(url, known_pages)

    def unpivot_spellings(
        counts: DataFrame,
        canonical_cols: dict[str, Column],
        actual: Column,
        expected: Column,
    ) -> DataFrame:
        spellings = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("spelling"),
                canonical.alias("normal_form"),
            )
            for name, canonical in canonical_cols.items()
        ]
        labels = actual.alias("classified_as"), expected.alias("should_be")
        return counts.select(F.inline(F.array(*spellings)), *labels, "count")

    channels = channel(source, campaign, referer, rules), channel(
        *canonical_tags.values(), referer, rules
    )
    steps = funnel_step(url, rules), funnel_step(canonical_url, rules)
    url_counts = raw_pageviews.groupBy(url).count()
    candidates = union_by_name(
        [
            unpivot_spellings(session_counts, canonical_tags, *channels),
            unpivot_spellings(url_counts, {"pageview_url": canonical_url}, *steps),
        ]
    )
    # Aggregate before filtering so Spark evaluates the predicate per distinct spelling instead of per raw row.
    misclassified_count = F.when(
        F.expr("spelling <> normal_form AND classified_as <> should_be"), F.col("count")
    )
    return filter_not_null(
        candidates.groupBy(*candidates.columns[:-1]).agg(
            F.sum(misclassified_count).alias("affected_rows")
        ),
        "affected_rows",
    )


def repeat_flags_against_history(sessions: DataFrame) -> DataFrame:
    """Count sessions per month whose new/returning flag contradicts the user's history.

    Sessions are deduplicated and must have a user and a start time. Only each user's first session needs to be
    identified, since all other sessions are return visits.
    """
    visits = deduplicate_sessions(sessions).dropna(subset=["user_id", "started_at"])
    first_visit = F.min(F.struct("started_at", SESSION_ID, "visitor_type")).alias(
        "first"
    )
    first_visits = visits.groupBy("user_id").agg(first_visit).select("first.*")

    def count_by_month(df: DataFrame, total_alias: str, new_alias: str) -> DataFrame:
        return df.groupBy(month_start("started_at").alias("session_month")).agg(
            F.count("*").alias(total_alias),
            F.count_if(F.col("visitor_type") == "new").alias(new_alias),
        )

    monthly_counts = full_outer_join(
        ["session_month"],
        count_by_month(visits, "sessions", "marked_new"),
        count_by_month(first_visits, "first_visits", "agreed"),
    )
    falsely_new = F.expr("marked_new - agreed")
    falsely_returning = F.expr("first_visits - agreed")
    return monthly_counts.fillna(0).select(
        "session_month",
        "sessions",
        "first_visits",
        falsely_new.alias("falsely_new"),
        falsely_returning.alias("falsely_returning"),
        ((falsely_new + falsely_returning) / F.col("sessions")).alias("error_rate"),
    )


def reconcile_confirmations_with_orders(
    pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count sessions per month that have a confirmation pageview, an order, or both.

    Funnel reports use pageviews and sales reports use orders, so this explains the gap between them. Each
    session is assigned to the month of its earliest confirmation or order.
    """
    confirmations = pageviews.where(F.col("funnel_step") == "converted")
    conversion_events = union_by_name(
        [
            confirmations.select(
                SESSION_ID, "created_at", F.lit(True).alias("is_view")
            ),
            orders.select(
                SESSION_ID, "created_at", F.lit(False).alias("is_view"), "gross_revenue"
            ),
        ]
    )
    confirmed = F.col("confirmed")
    ordered = F.col("ordered")
    return (
        filter_not_null(conversion_events, SESSION_ID)
        .groupBy(SESSION_ID)
        .agg(
            month_start(F.min("created_at")).alias("report_month"),
            F.bool_or("is_view").alias("confirmed"),
            F.bool_or(~F.col("is_view")).alias("ordered"),
            money_total("gross_revenue").alias("revenue"),
        )
        .groupBy("report_month")
        .agg(
            F.count_if(confirmed & ordered).alias("matched"),
            F.count_if(~ordered).alias("confirmed_only"),
            F.count_if(~confirmed).alias("ordered_only"),
            money_total(F.when(~confirmed, F.col("revenue"))).alias(
                "untracked_revenue"
            ),
        )
    )


def _canonical_spelling(text: Column, known_spellings: Iterable[str]) -> Column:
    normalized = _normalize_spelling(text)
    overrides = [
        spelling
        for spelling in known_spellings
        if spelling != spelling.partition("?")[0].lower().strip().rstrip("/")
    ]
    return F.coalesce(
        *[
            F.when(normalized == _normalize_spelling(F.lit(spelling)), spelling)
            for spelling in overrides
        ],
        normalized
    )


def _normalize_spelling(text: Column) -> Column:
    return ascii_lower(F.rtrim(F.ltrim(F.substring_index(text, "?", 1)), F.lit(" /")))
