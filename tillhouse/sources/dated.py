"""Date-partitioned tables for incremental jobs that read and rewrite only the days that changed."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, column
from tillhouse.functions.casts import safe_cast
from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.schemas import TEXT, TIME
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import SINGLE_PARTITION, Batch, StoredTable

# A set of calendar days, where None represents rows with a null date.
Days = Collection[date | None]

UNDATED = "undated"
# Partition labels are ISO date prefixes.
_LABEL_LENGTHS = {
    "year": len("yyyy"),
    "month": len("yyyy-MM"),
    "day": len("yyyy-MM-dd"),
}
_GRAINS = {length: grain for grain, length in _LABEL_LENGTHS.items()}
# Spark's placeholder for null in partition directory names.
_NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"


def collect_days(df: DataFrame, time: ColumnOrName) -> set[date | None]:
    """Collect the distinct dates in ``time``. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column(time).cast("date")).distinct().collect()}


def expand_days(days: Days, before: int = 0, after: int = 0) -> set[date]:
    """Expand each non-null date by ``before`` days back and ``after`` days forward, within the valid date range."""
    ordinals = {
        day.toordinal() + offset
        for day in filter(None, days)
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def expand_months_to_days(month_starts: Days) -> set[date | None]:
    """Expand month start dates to every day in those months."""
    days = {
        day
        for start in filter(None, month_starts)
        for day in expand_days([start], after=30)
        if day.month == start.month
    }
    return days | set(month_starts)


def date_filter(time: str, days: Days) -> Column:
    """Build a predicate for ``time`` falling on one of the days. The range bounds enable Parquet row group skipping."""
    null_predicate = F.col(time).isNull() & F.lit(None in days)
    literals = [f"DATE '{day}'" for day in sorted(filter(None, days))]
    if not literals:
        return null_predicate
    range_predicate = f"{time} >= {literals[0]} AND {time} < {literals[-1]} + 1"
    in_predicate = f"CAST({time} AS DATE) IN ({', '.join(literals)})"
    return null_predicate | F.expr(
        f"{time} IS NOT NULL AND {range_predicate} AND {in_predicate}"
    )


class DatePartitionedTable(StoredTable):
    """A table with one partition per ``grain`` (day, month or year) of its ``time`` column.

    Partitions are rewritten in full, so choose the grain based on table size. The grain is fixed by the first
    write with non-null dates. An existing unpartitioned table is partitioned on its first rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, time: str, grain: str = "month"):
        super().__init__(spark, path)
        self.time = self.partitioned_by = time
        partitions = (
            label
            for label in self.current().folders
            if label not in (UNDATED, SINGLE_PARTITION)
        )
        self.grain = _GRAINS.get(len(next(partitions, "")), grain)

    def read_around(self, days: Days) -> DataFrame:
        """Read all rows of the partitions that contain the given days."""
        return self.read(self._labels(days))

    def read_days(self, days: Days) -> DataFrame:
        """Read the rows for the given days, scanning only their partitions."""
        return self.read_around(days).where(date_filter(self.time, days))

    def replace_days(
        self, df: DataFrame, days: Days, batch: Batch | None = None
    ) -> None:
        """Overwrite the given days with ``df``. Days with no replacement rows are deleted."""
        partitions = self._labels(days)
        if self.exists():
            df = (
                self.read(partitions)
                .where(~date_filter(self.time, days))
                .unionByName(df)
            )
        self.change(df, dropped=partitions, batch=batch)

    def replace_keys(
        self, df: DataFrame, stale_keys: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete rows matching ``stale_keys`` and insert ``df``. The keys must include the time column."""
        partitions = self._labels(collect_days(stale_keys, self.time))
        if partitions:
            df = null_safe_anti_join(self.read(partitions), stale_keys).unionByName(df)
        self.change(df, dropped=partitions, batch=batch)

    def _labels(self, days: Days) -> set[str]:
        """Return the labels of the partitions that may contain rows for the given days."""
        return {SINGLE_PARTITION, *map(self._label, days)} if days else set()

    def _label(self, day: date | str | None) -> str:
        return str(day)[: _LABEL_LENGTHS[self.grain]] if day else UNDATED

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        time_field = df.schema[self.time]
        day = (
            safe_cast(time_field, TIME)
            if time_field.dataType == TEXT
            else F.col(self.time)
        ).cast("date")
        output_df = df.withColumn(
            "period", day if self.grain == "day" else F.trunc(day, self.grain)
        )
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        output_df.hint("rebalance", "period").write.partitionBy("period").parquet(
            f"{self.path}/{folder}"
        )
        periods = [
            name.removeprefix("period=")
            for name in Folder(self.spark, self.path).names(folder)
        ]
        return {
            self._label(
                None if period == _NULL_PERIOD else period
            ): f"{folder}/period={period}"
            for period in periods
        }
