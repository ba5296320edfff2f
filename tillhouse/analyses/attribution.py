"""Marketing channel attribution.

A journey is a sequence of one user's sessions that ends with a converting session or the user's last session.
Each anonymous session is treated as a separate journey.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.sessions import deduplicate_sessions, with_outcome
from tillhouse.functions.money import money_total
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.markov import solve_absorbing_chain
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import MAX_SEQUENCE_ROWS, with_next_value
from tillhouse.schemas import SESSION_ID


def touch_attribution(
    sessions: DataFrame, orders: DataFrame, max_rows: int = MAX_SEQUENCE_ROWS
) -> DataFrame:
    """Attribute revenue to each channel using first-touch, last-touch and linear models."""
    conversion = F.when(
        F.col("converted"), F.struct(F.col(SESSION_ID).alias("journey"), "revenue")
    )
    sort_key = F.struct("started_at", SESSION_ID)
    # Sessions that lead to no conversion share a null journey key, which also aggregates to one row per channel.
    journey_channels = (
        _build_touchpoints(sessions, orders, conversion, max_rows)
        .withColumn("sale", F.coalesce(conversion, "following"))
        .groupBy("sale.journey", "channel")
        .agg(
            F.count("*").alias("sessions"),
            F.max("sale.revenue").alias("worth"),
            F.min(sort_key).alias("first_touch"),
            F.max("converted").alias("ends"),
        )
    )
    journey_window = Window.partitionBy("journey")
    return (
        journey_channels.withColumn(
            "begins", F.col("first_touch") == F.min("first_touch").over(journey_window)
        )
        .withColumn("share", F.col("sessions") / F.sum("sessions").over(journey_window))
        .groupBy("channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            money_total(F.when(F.col("begins"), F.col("worth"))).alias(
                "first_touch_revenue"
            ),
            money_total(F.when(F.col("ends"), F.col("worth"))).alias(
                "last_touch_revenue"
            ),
            F.sum(F.zeroifnull("worth") * F.col("share")).alias("linear_revenue"),
        )
    )


def removal_effects(
    sessions: DataFrame, orders: DataFrame, max_rows: int = MAX_SEQUENCE_ROWS
) -> DataFrame:
    """Compute each channel's removal effect: the share of conversions lost if no journey through it converts.

    Journeys are modelled as a Markov chain (Anderl et al., "Mapping the customer journey", 2016). Spark counts
    the transitions. The channel rules allow only a few states, so the matrix is small enough to solve on the driver.
    """
    converted = F.col("converted")
    transitions = (
        _build_touchpoints(sessions, orders, F.col("channel"), max_rows)
        .groupBy(
            "channel",
            converted,
            F.when(~converted, F.col("following")).alias("next_channel"),
        )
        .agg(F.count("*").alias("moves"))
    )
    schema = "channel string, base_probability double, probability_without double"
    effect = 1 - F.try_divide("probability_without", "base_probability")
    return (
        sessions.sparkSession.createDataFrame(
            _compute_removal_probabilities(transitions.toPandas()), schema
        )
        .withColumn("removal_effect", effect)
        .withColumn(
            "credit_share",
            F.try_divide(effect, F.sum(effect).over(Window.partitionBy())),
        )
    )


def _build_touchpoints(
    sessions: DataFrame, orders: DataFrame, value: Column, max_rows: int
) -> DataFrame:
    """Return each timestamped session with its outcome and the user's next non-null ``value`` as ``following``."""
    valid_sessions = deduplicate_sessions(filter_not_null(sessions, "created_at"))
    touchpoints = with_outcome(valid_sessions, orders).select(
        F.col("user_id").isNull().alias("anonymous"),
        F.coalesce("user_id", SESSION_ID).alias("traveller"),
        *("started_at", SESSION_ID, "channel", "converted", "revenue"),
    )
    order_by = [F.col("started_at"), F.col(SESSION_ID)]
    return with_next_value(
        materialize(touchpoints), ["traveller", "anonymous"], order_by, value, max_rows
    )


def _compute_removal_probabilities(transitions: pd.DataFrame) -> pd.DataFrame:
    touch_counts = transitions.groupby("channel").moves.sum()
    channels = touch_counts.index
    num_channels = len(touch_counts)
    edges = transitions.dropna(subset="next_channel")
    transition_counts = np.zeros((num_channels, num_channels))
    transition_counts[
        channels.get_indexer(edges.channel), channels.get_indexer(edges.next_channel)
    ] = edges.moves
    conversions = (
        (transitions.moves * transitions.converted)
        .groupby(transitions.channel)
        .sum()
        .to_numpy(float)
    )
    # A session starts a journey unless it has an incoming transition from another session.
    outgoing_counts = touch_counts.to_numpy(float)
    starts = outgoing_counts - transition_counts.sum(axis=0)

    def conversion_probability(channel_mask: np.ndarray) -> float:
        scale = (channel_mask / outgoing_counts)[:, None]
        return (
            starts
            @ solve_absorbing_chain(
                transition_counts * scale, conversions[:, None] * scale
            )
        ).item() / starts.sum()

    return pd.DataFrame(
        [
            (
                name,
                conversion_probability(np.ones(num_channels)),
                conversion_probability(channels != name),
            )
            for name in channels
        ],
        columns=["channel", "base_probability", "probability_without"],
    )
