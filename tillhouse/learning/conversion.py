"""Conversion prediction from features known at session start, and landing page uplift estimation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.experiments import get_session_entries
from tillhouse.analyses.sessions import deduplicate_sessions, with_outcome
from tillhouse.functions.labels import funnel_step
from tillhouse.functions.times import month_number
from tillhouse.learning.logistic import fit_logistic
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.reuse import materialize
from tillhouse.rules import DEFAULT_RULES, ShopRules
from tillhouse.schemas import SESSION_ID

VISITOR_SEGMENT_COLUMNS = ["device_type", "visitor_type"]


def score_conversion(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    cutoff: date,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the conversion probability of each session on or after ``cutoff``, training on sessions before it."""
    url = F.col("entry_url")
    months_before = F.greatest(
        month_number(F.lit(cutoff)) - month_number(F.col("started_at").cast("date")),
        F.lit(0),
    )
    derived_features = {
        "entry_page": F.when(funnel_step(url, rules) == "other", "other").otherwise(
            url
        ),
        # Conversion rates drift over the years. This trend is 0 for scored sessions, giving the baseline at the cutoff.
        "years_before": F.floor(months_before / 3) / 4,
    }
    feature_cols = [
        *VISITOR_SEGMENT_COLUMNS,
        "channel",
        "utm_content",
        *derived_features,
    ]
    session_features = materialize(
        _build_session_features(sessions, pageviews, orders)
        .withColumns(derived_features)
        .select(
            SESSION_ID,
            "converted",
            (F.col("started_at") < cutoff).alias("is_past"),
            *feature_cols,
        )
    )
    score = fit_logistic(
        session_features.where("is_past"), feature_cols, "converted", prior_sd=0.3
    )
    return score(session_features.where("NOT is_past")).select(
        SESSION_ID, "converted", "score"
    )


def estimate_landing_uplift(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the counterfactual conversion rate for each visitor segment and landing page.

    Observed rates are confounded because landing pages ran in different weeks and channels. The model controls
    for both, then scores all of a segment's traffic against every page. ``uplift`` is the rate difference from
    the home page, and ``is_best`` flags the best page among those the segment has been shown.
    """
    pages = (rules.home_page, *rules.landers)
    covariates = [*VISITOR_SEGMENT_COLUMNS, "channel", "week"]
    landings = materialize(
        _build_session_features(sessions, pageviews, orders)
        .where(F.col("entry_url").isin(*pages))
        .withColumn(
            "week", F.trunc(F.col("started_at").cast("date"), "week").cast("string")
        )
        .groupBy(*covariates, "entry_url", "converted")
        .agg(F.count("*").alias("sessions"))
    )
    interactions = {
        f"page_for_{name}": F.concat_ws(" ", "entry_url", name)
        for name in VISITOR_SEGMENT_COLUMNS
    }
    feature_cols = [*covariates, "entry_url", *interactions]
    score = fit_logistic(
        landings.withColumns(interactions),
        feature_cols,
        "converted",
        prior_sd=0.3,
        weight="sessions",
    )

    counterfactuals = landings.withColumnRenamed("entry_url", "shown").withColumn(
        "entry_url", F.explode(F.array(*map(F.lit, pages)))
    )
    exposures = F.when(
        F.col("shown") == F.col("entry_url"), F.col("sessions")
    ).otherwise(0)
    rates = (
        score(counterfactuals.withColumns(interactions))
        .groupBy(*VISITOR_SEGMENT_COLUMNS, "entry_url")
        .agg(
            F.sum(exposures).alias("sessions"),
            F.try_divide(
                F.sum(exposures * F.col("converted").cast("int")), F.sum(exposures)
            ).alias("observed_rate"),
            (F.sum(F.col("score") * F.col("sessions")) / F.sum("sessions")).alias(
                "expected_rate"
            ),
        )
    )
    segment_window = Window.partitionBy(*VISITOR_SEGMENT_COLUMNS)
    baseline_rate = F.max(
        F.when(F.col("entry_url") == rules.home_page, F.col("expected_rate"))
    ).over(segment_window)
    rank_window = segment_window.orderBy(
        F.col("sessions") == 0, F.desc("expected_rate"), "entry_url"
    )
    return rates.withColumns(
        {
            "uplift": F.col("expected_rate") - baseline_rate,
            "is_best": F.row_number().over(rank_window) == 1,
        }
    )


def _build_session_features(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    valid_sessions = deduplicate_sessions(
        filter_not_null(sessions, "created_at"), "utm_content"
    )
    enriched = valid_sessions.join(
        get_session_entries(pageviews).select(SESSION_ID, "entry_url"),
        SESSION_ID,
        "left",
    )
    return with_outcome(enriched, orders)
