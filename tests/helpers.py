"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import sql_definition, inline_dependencies
from tillhouse.schemas import SCHEMAS
from tillhouse.sources.tables import StoredTable

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def parse_datetime(text):
    return datetime.fromisoformat(text)


def make_arrow_table(table, rows):
    """Build an Arrow table. Each row is a tuple of all columns, or a dict in which omitted columns are null."""
    column_names = SCHEMAS[table].names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(SCHEMAS[table]))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_shop(data_dir, **tables):
    """Write the given tables as Parquet and return the directory. All other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def write_csv_files(output_dir, lines):
    """Write ``export_lines`` rows to ``<output_dir>/<table>/<file>``."""
    for file_name, _, table, text in sorted(lines):
        (output_dir / table).mkdir(parents=True, exist_ok=True)
        with open(output_dir / table / file_name, "a", encoding="utf-8") as file:
            print(text, file=file)
    return str(output_dir)


def write_files(output_dir, text_by_path):
    """Write each text to its relative path under ``output_dir``."""
    for path, text in text_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(text.encode())
    return str(output_dir)


def with_failing_filter(df):
    """Add a filter that fails any job that evaluates the DataFrame's rows."""
    return df.where(F.raise_error(F.lit("simulated failure")).isNull())


@contextmanager
def crash_before_publishing(table):
    """Simulate a crash just before a job publishes its write to the given table."""
    original_publish = StoredTable.publish

    def publish_or_crash(self, version):
        if self.path.endswith(f"/{table}"):
            raise RuntimeError("simulated crash")
        original_publish(self, version)

    with patch.object(StoredTable, "publish", publish_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows):
    def sort_key(row):
        return [
            (0,) if v is None else (1, float(f"{v:.7g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df, expected):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def run_sql_to_pandas(sql, data_dir):
    with _connect_duckdb(data_dir) as conn:
        return conn.execute(inline_dependencies(sql)).df()


def assert_matches_sql(df, sql, data_dir):
    with _connect_duckdb(data_dir) as conn:
        cursor = conn.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        assert df.dtypes == expected_dtypes
        assert_rows_equal(df, cursor.fetchall())


def assert_matches_definition(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), sql_definition(query.__name__), data_dir)


def _connect_duckdb(data_dir):
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return conn


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
