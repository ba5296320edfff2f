"""Streaming pageview jobs: deduplication and hourly funnel aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import hour_start
from tillhouse.models.staging import stage_pageviews
from tillhouse.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from tillhouse.operators.reuse import cached
from tillhouse.rules import FUNNEL_STEPS
from tillhouse.schemas import SESSION_ID
from tillhouse.sources.dated import collect_days
from tillhouse.sources.tables import Batch
from tillhouse.streaming.job import StreamJob

_STEPS = (*FUNNEL_STEPS, "other")


class CleanPageviews(StreamJob):
    """Deduplicates and stages pageviews. Rows with a null ID or timestamp go to ``quarantine_pageviews``.

    Duplicates share a timestamp, so only the days present in the batch need to be checked for existing rows.
    """

    name = "clean_pageviews"

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        is_valid = (
            F.col("website_pageview_id").isNotNull() & F.col("created_at").isNotNull()
        )
        self.warehouse.table("quarantine_pageviews").append(
            batch_df.where(~is_valid), batch
        )
        table = self.warehouse.dated_table(self.name, "created_at")
        new_views = batch_df.where(is_valid).distinct()
        if table.exists():
            existing_views = table.read_days(
                collect_days(new_views, "created_at")
            ).select(*new_views.columns)
            # The semi join lets Spark broadcast a small batch, so the table is scanned but not shuffled.
            new_views = null_safe_anti_join(
                new_views, null_safe_semi_join(existing_views, new_views)
            )
        table.append(stage_pageviews(new_views, self.rules), batch)


class HourlyFunnel(StreamJob):
    """Counts pageviews and exact distinct sessions per clock hour and funnel step.

    Pageview counts per session and hour are kept as state, so each batch only adds deltas to the stored totals.
    """

    name = "hourly_funnel"

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        funnel_table = self.warehouse.summary_table(self.name, "hour_start")
        state_table = self.warehouse.dated_table(f"{self.name}_sessions", "hour_start")
        activity = (
            stage_pageviews(batch_df, self.rules)
            .where(F.col("created_at").isNotNull())
            .groupBy(hour_start("created_at").alias("hour_start"), SESSION_ID)
            .agg(
                *[
                    F.count_if(F.col("funnel_step") == step).alias(step)
                    for step in _STEPS
                ]
            )
        )
        with cached(activity) as new_activity:
            affected_days = collect_days(new_activity, "hour_start")
            existing_activity = (
                state_table.read_days(affected_days)
                if state_table.exists()
                else new_activity.limit(0)
            )
            totals = (
                union_by_name(
                    [
                        _compute_funnel_deltas(new_activity, existing_activity),
                        *(
                            [funnel_table.read_days(affected_days)]
                            if funnel_table.exists()
                            else []
                        ),
                    ]
                )
                .groupBy("hour_start", "funnel_step")
                .agg(
                    F.sum("pageviews").alias("pageviews"),
                    F.sum("sessions").alias("sessions"),
                )
            )
            # Write the totals before the state, or a replayed batch would treat its sessions as already counted.
            funnel_table.replace_days(totals, affected_days, batch)
            state_table.append(new_activity, batch)


def _compute_funnel_deltas(
    new_activity: DataFrame, existing_activity: DataFrame
) -> DataFrame:
    """Count the new pageviews and previously unseen sessions for each hour and funnel step."""
    join_keys = ["hour_start", SESSION_ID]
    previous_counts = (
        null_safe_semi_join(existing_activity, new_activity.select(*join_keys))
        .groupBy(*join_keys)
        .agg(F.struct(*[F.sum(step).alias(step) for step in _STEPS]).alias("earlier"))
    )

    def build_step_delta(step: str) -> Column:
        is_new_session = (
            F.col(SESSION_ID).isNotNull()
            & (F.col(step) > 0)
            & (F.zeroifnull(F.col("earlier")[step]) == 0)
        )
        return F.struct(F.lit(step), F.sum(step), F.count_if(is_new_session))

    return (
        new_activity.join(previous_counts, join_keys, "left")
        .groupBy("hour_start")
        .agg(F.array(*map(build_step_delta, _STEPS)).alias("gains"))
        .select(
            "hour_start",
            F.inline("gains").alias("funnel_step", "pageviews", "sessions"),
        )
        .where("pageviews > 0")
    )
