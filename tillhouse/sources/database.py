"""JDBC access to a relational database. Executors read and write it directly."""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegralType

from tillhouse.sources import resolve_source_name

MAX_LOAD_ATTEMPTS = 3

_JDBC_CONF_PREFIX = "spark.tillhouse.jdbc."
_NUM_BUCKETS = 256
# By default, Connector/J buffers the entire result set in memory, inserts row by row and fails on zero dates.
_MYSQL_OPTIONS = {
    "useCursorFetch": "true",
    "rewriteBatchedStatements": "true",
    "zeroDateTimeBehavior": "CONVERT_TO_NULL",
}


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class Database:
    """Reads and writes full tables in the database at ``url``, with at most ``connections`` open per table.

    ``options`` and the session's ``spark.tillhouse.jdbc.<option>`` settings are passed to Spark's JDBC source.
    Use them to keep credentials out of the URL.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections or int(
            spark.conf.get("spark.tillhouse.connections", "8")
        )
        self._quote = "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        settings = spark.conf.getAll.items()
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **(_MYSQL_OPTIONS if url.startswith("jdbc:mysql") else {}),
            **{
                key.removeprefix(_JDBC_CONF_PREFIX): value
                for key, value in settings
                if key.startswith(_JDBC_CONF_PREFIX)
            },
            **(options or {}),
        }

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop the table and recreate it with the DataFrame's schema and rows.

        A task that loses its executor just after committing is retried and inserts duplicate rows.
        The row count is therefore verified, and the load is retried on a mismatch.
        """
        source_name = resolve_source_name(self.spark, table)
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            df.write.jdbc(
                self.url,
                source_name,
                "overwrite",
                {**self._options, "numPartitions": str(self.connections)},
            )
            ((actual_count,),) = self._ask(
                f"SELECT COUNT(*) AS row_count FROM {source_name}"
            )
            if actual_count == expected_count:
                return
        raise OSError(
            f"{source_name} holds {actual_count} rows instead of {expected_count} after {MAX_LOAD_ATTEMPTS} loads"
        )

    def read(self, table: str) -> DataFrame:
        """Read the full table in parallel, range-partitioned on its first column into similarly sized partitions.

        The first and last ranges are open-ended and the first includes null keys, so no row is missed.
        """
        source_name = resolve_source_name(self.spark, table)
        unpartitioned_df = self.spark.read.jdbc(
            self.url, source_name, properties=self._options
        )
        if self.connections == 1 or not isinstance(
            unpartitioned_df.schema[0].dataType, IntegralType
        ):
            return unpartitioned_df
        key = f"{self._quote}{unpartitioned_df.columns[0]}{self._quote}"
        boundaries = self._cuts(source_name, key)
        if not boundaries:
            return unpartitioned_df
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        ]
        predicates = [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, source_name, predicates=predicates, properties=self._options
        )

    def _cuts(self, table: str, key: str) -> list[int]:
        """Compute partition boundaries that split the rows roughly evenly across connections."""
        full_range = _KeyRange(
            *self._ask(f"SELECT {_key_range_sql(key)} FROM {table}")[0]
        )
        if full_range.low == full_range.high:
            return []
        ranks = [
            full_range.rows * i // self.connections for i in range(1, self.connections)
        ]
        boundaries, rows_seen = set(), 0
        for low, high, row_count in self._even_ranges(
            table, key, full_range, full_range.rows / self.connections
        ):
            offsets = (
                rank - rows_seen
                for rank in ranks
                if rows_seen <= rank < rows_seen + row_count
            )
            boundaries.update(
                low + (high - low + 1) * offset // row_count for offset in offsets
            )
            rows_seen += row_count
        return sorted(boundaries)

    def _even_ranges(
        self, table: str, key: str, key_range: _KeyRange, target_rows: float
    ) -> Iterator[_KeyRange]:
        """Recursively split the key range until each subrange is dense or has at most ``target_rows`` rows.

        With equal-width ranges between the min and max key, one outlier ID could skew all rows into one partition.
        """
        if (
            key_range.rows <= target_rows
            or key_range.high - key_range.low < 2 * key_range.rows
        ):
            yield key_range
            return
        bucket_expr = (
            f"FLOOR({key} / {(key_range.high - key_range.low) // _NUM_BUCKETS + 1})"
        )
        subquery = f"SELECT {key}, {bucket_expr} AS key_bucket FROM {table} WHERE {key} BETWEEN {key_range.low} AND {key_range.high}"
        for subrange in sorted(
            self._ask(
                f"SELECT {_key_range_sql(key)} FROM ({subquery}) bucketed GROUP BY key_bucket"
            )
        ):
            yield from self._even_ranges(table, key, _KeyRange(*subrange), target_rows)

    def _ask(self, query: str) -> list[Row]:
        """Push an aggregate query down to the database and collect its small result set."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options
        ).collect()


def _key_range_sql(key: str) -> str:
    return f"MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT({key}) AS key_rows"
