"""Sessionization: splits each session's pageviews into visits at inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import seconds_interval, time_bucket
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import filter_by_ids
from tillhouse.operators.reuse import cached
from tillhouse.schemas import SESSION_ID
from tillhouse.sources.dated import Days, collect_days, date_filter
from tillhouse.sources.tables import Batch, StoredTable
from tillhouse.streaming.job import StreamJob


class Visits(StreamJob):
    """Maintains one row per visit. A late pageview may extend an existing visit or merge two.

    Raw pageviews are not stored. A session's views in one ``silence_seconds`` time bucket belong to the same visit, so
    each batch is pre-aggregated into partial visits and merged with nearby stored ones. This limits even crawler
    sessions to one row per bucket.

    Visits are partitioned by end date. A small index of the days spanned by visits identifies which later days
    can hold a visit affected by a late pageview, so all other days are pruned.
    """

    name = "visits"
    silence_seconds = 30 * 60

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        table = self.warehouse.dated_table(self.name, "visit_end")
        with cached(self._pieces(batch_df)) as partial_visits:
            candidate_visits = (
                table.read_days(self._end_days_near(partial_visits))
                if table.exists()
                else None
            )
            affected_visits = (
                partial_visits.limit(0)
                if candidate_visits is None
                else filter_by_ids(candidate_visits, partial_visits, SESSION_ID)
            )
            with cached(
                self._merged(partial_visits.unionByName(affected_visits))
            ) as merged_visits:
                self._spans.append(_explode_visit_days(merged_visits), batch)
                table.replace_keys(
                    merged_visits,
                    affected_visits.select(SESSION_ID, "visit_end"),
                    batch,
                )

    @property
    def _spans(self) -> StoredTable:
        return self.warehouse.table(f"{self.name}_spans")

    def _end_days_near(self, partial_visits: DataFrame) -> Days:
        inactivity_gap = seconds_interval(self.silence_seconds)
        merge_bounds = F.explode(
            F.array(
                F.col("visit_start") - inactivity_gap,
                F.col("visit_end") + inactivity_gap,
            )
        )
        days = collect_days(partial_visits.select(merge_bounds.alias("reach")), "reach")
        return days | collect_days(
            self._spans.read().where(date_filter("day", days)), "end_day"
        )

    def _pieces(self, pageviews: DataFrame) -> DataFrame:
        return (
            filter_not_null(pageviews, SESSION_ID, "created_at")
            .groupBy(
                SESSION_ID,
                time_bucket("created_at", self.silence_seconds).alias("slot"),
            )
            .agg(
                F.min("created_at").alias("visit_start"),
                F.max("created_at").alias("visit_end"),
                F.count("*").alias("pageviews"),
                F.bool_or(
                    F.col("pageview_url").eqNullSafe(self.rules.confirmation_page)
                ).alias("converted"),
            )
            .drop("slot")
        )

    def _merged(self, partial_visits: DataFrame) -> DataFrame:
        session_window = Window.partitionBy(SESSION_ID).orderBy("visit_start")
        previous_max_end = F.max("visit_end").over(
            session_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_visits.withColumn(
                "follows_silence",
                F.col("visit_start")
                > previous_max_end + seconds_interval(self.silence_seconds),
            )
            .withColumn("visit", F.count_if("follows_silence").over(session_window))
            .groupBy(SESSION_ID, "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("pageviews").alias("pageviews"),
                F.bool_or("converted").alias("converted"),
            )
            .drop("visit")
        )


def _explode_visit_days(visits: DataFrame) -> DataFrame:
    """Explode each distinct multi-day visit span into one row per ``day`` before its ``end_day``."""
    spans = visits.selectExpr(
        "CAST(visit_start AS DATE) AS day", "CAST(visit_end AS DATE) AS end_day"
    )
    multi_day_spans = spans.where("day < end_day").distinct()
    return multi_day_spans.withColumn(
        "day", F.explode(F.sequence("day", F.col("end_day") - 1))
    )
