"""Shop-specific configuration: product labels, marketing tags and funnel pages."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

RULES_SETTING = "spark.tillhouse.rules"
FUNNEL_STEPS = (
    "landing",
    "products",
    "product_detail",
    "cart",
    "shipping",
    "billing",
    "converted",
)


@dataclass(frozen=True)
class ShopRules:
    """Business rules that the models use for classification. All strings are matched exactly."""

    # Short labels by product ID, and the default label for all other products.
    product_labels: Sequence[tuple[int, str]] = (
        (1, "Meadow Hare"),
        (2, "Velvet Otter"),
        (3, "Maple Fox"),
    )
    default_product_label: str = "Pocket Owl"

    # utm_source and utm_campaign values that identify a channel. Exports encode a missing tag as the string "NULL".
    search_sources: Sequence[str] = ("gsearch", "bsearch")
    search_campaigns: Sequence[str] = ("brand", "nonbrand")
    social_sources: Sequence[str] = ("socialbook",)
    direct_sources: Sequence[str] = ("direct", "NULL")

    # Purchase funnel pages, in the order a buyer visits them.
    home_page: str = "/home"
    landers: Sequence[str] = (
        "/lander-1",
        "/lander-2",
        "/lander-3",
        "/lander-4",
        "/lander-5",
    )
    catalog_page: str = "/products"
    product_pages: Sequence[str] = (
        "/the-meadow-hare",
        "/the-velvet-otter",
        "/the-maple-fox",
        "/the-pocket-owl",
    )
    cart_page: str = "/cart"
    shipping_page: str = "/shipping"
    billing_keyword: str = "billing"
    billing_page: str = "/billing"
    billing_variant: str = "/billing-2"
    confirmation_page: str = "/thank-you-for-your-order"

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Load the session's rules, overriding the defaults with the JSON object in ``spark.tillhouse.rules``."""
        return cls(**json.loads(spark.conf.get(RULES_SETTING, "{}")))


DEFAULT_RULES = ShopRules()
