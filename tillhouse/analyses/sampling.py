"""User-level sampling for development datasets, keeping all sessions, pageviews and orders of each sampled user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, full_outer_join
from tillhouse.schemas import SESSION_ID
from tillhouse.session import run_concurrently
from tillhouse.sources import Source
from tillhouse.sources.warehouse import Warehouse


def is_sampled(user_id: Column, fraction: float, seed: int = 0) -> Column:
    """Return whether a user is in the sample, based on a deterministic hash of the user ID.

    For a given seed, a larger fraction yields a superset of a smaller one.
    """
    normalized_hash = F.xxhash64(F.lit(seed), user_id) / 2.0**64 + 0.5
    return user_id.isNotNull() & (normalized_hash < fraction)


def write_sample(
    source: Source, target: Warehouse, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write the sampled users' sessions, and the pageviews and orders that reference them, to ``target``."""
    sampled_sessions = source.read("website_sessions").where(
        is_sampled(F.col("user_id"), fraction, seed)
    )
    session_ids = (
        target.store("website_sessions", sampled_sessions).select(SESSION_ID).distinct()
    )

    def write_related_rows(table_name: str) -> None:
        df = source.read(table_name)
        target.table(table_name).replace(
            join_lookup(df, session_ids, [SESSION_ID]).select(*df.columns)
        )

    run_concurrently(
        target.spark, write_related_rows, ["website_pageviews", "shop_orders"]
    )


def count_rows_per_user(sample: Source) -> DataFrame:
    """Count each user's session rows, and the pageview and order rows that reference those sessions."""
    activity_counts = full_outer_join(
        [SESSION_ID],
        sample.read("website_pageviews")
        .groupBy(SESSION_ID)
        .agg(F.count("*").alias("pageview_rows")),
        sample.read("shop_orders")
        .groupBy(SESSION_ID)
        .agg(F.count("*").alias("order_rows")),
    )
    count_cols = ("session_rows", "pageview_rows", "order_rows")
    session_counts = (
        sample.read("website_sessions")
        .groupBy("user_id", SESSION_ID)
        .agg(F.count("*").alias("session_rows"))
    )
    return (
        join_lookup(session_counts, activity_counts, [SESSION_ID], "left")
        .groupBy("user_id")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )
