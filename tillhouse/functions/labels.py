"""Column expressions that map raw IDs, UTM tags and URLs to business labels."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.rules import DEFAULT_RULES, FUNNEL_STEPS, ShopRules


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up the key in a literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(x) for entry in mapping.items() for x in entry]), key
    )


def visitor_type(is_repeat_session: Column) -> Column:
    """Return ``new`` if ``is_repeat_session`` is 0, and ``returning`` for any other value, including null."""
    return F.when(is_repeat_session == 0, "new").otherwise("returning")


def product_label(product_id: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Map a product ID to its short display name for dashboards."""
    return F.coalesce(
        map_lookup(product_id, dict(rules.product_labels)),
        F.lit(rules.default_product_label),
    )


def channel(
    source: Column, campaign: Column, referer: Column, rules: ShopRules = DEFAULT_RULES
) -> Column:
    """Classify a session's marketing channel.

    Pass the raw UTM tags, before nulls are filled with defaults, so that an untagged referral is classified
    as ``other`` rather than ``direct``.
    """
    is_paid_search = source.isin(*rules.search_sources) & campaign.isin(
        *rules.search_campaigns
    )
    return (
        F.when(is_paid_search, F.concat_ws("_", source, campaign))
        .when(source.isin(*rules.social_sources), source)
        .when(source.isin(*rules.direct_sources) | referer.isNull(), "direct")
        .otherwise("other")
    )


def funnel_step(url: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Map a page URL to its funnel step, defaulting to ``other``."""
    step_by_url = {
        **dict.fromkeys((rules.home_page, *rules.landers), "landing"),
        rules.catalog_page: "products",
        **dict.fromkeys(rules.product_pages, "product_detail"),
        rules.cart_page: "cart",
        rules.shipping_page: "shipping",
        rules.confirmation_page: "converted",
    }
    fallback_step = F.when(url.contains(rules.billing_keyword), "billing").otherwise(
        "other"
    )
    return F.coalesce(map_lookup(url, step_by_url), fallback_step)


def step_number(step: Column) -> Column:
    """Return the 1-based position of a funnel step, or null for ``other``."""
    return map_lookup(
        step, {name: number for number, name in enumerate(FUNNEL_STEPS, start=1)}
    )


def ascii_lower(col: Column) -> Column:
    """Lowercase ASCII letters only.

    Hosts and tags are case-insensitive only for A-Z, whereas ``lower()`` also converts non-ASCII letters.
    """
    return F.when(
        col.rlike("[A-Z]"), F.translate(col, ascii_uppercase, ascii_lowercase)
    ).otherwise(col)


def referrer_host(referer: Column) -> Column:
    """Extract the lowercase host from a referrer URL, without scheme, port or ``www.``. Return null if absent."""
    host = F.regexp_extract(
        ascii_lower(referer), r"\A(?:https?://)?(?:www\.)?([^/:?#]*)", 1
    )
    return F.when(referer != "NULL", F.nullif(host, F.lit("")))
