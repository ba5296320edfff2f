import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.samples import table
from tillhouse.llm.repeats import salt_repeated_rows

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("partitions", [1, 5])
def test_salts_only_duplicates_of_hot_rows(spark, partitions):
    hot_row_counts = {(None, None): 50, (1, "a"): 9, (1, ""): 6}
    other_rows = [(1, "b")] * 5 + [(2, "a"), (None, "a")]
    df = table(
        spark,
        other_rows
        + [row for row, count in hot_row_counts.items() for _ in range(count)],
        SCHEMA,
    )
    salted_df, total_load = salt_repeated_rows(
        df.repartition(partitions), F.lit(1), load_per_part=100
    )
    expected_hot_rows = [
        (*row, salt) for row, count in hot_row_counts.items() for salt in range(count)
    ]
    assert_rows_equal(salted_df, expected_hot_rows + [(*row, 0) for row in other_rows])
    assert total_load == 72


def test_skips_shuffle_without_hot_rows(spark):
    df = table(spark, [(1, "a" * 1000), (2, "b"), (2, "b")], SCHEMA)
    salted_df, total_load = salt_repeated_rows(df, F.length("text"), load_per_part=100)
    assert "Exchange" not in salted_df._jdf.queryExecution().executedPlan().toString()
    assert total_load == 1002


def test_empty_input_has_zero_load(spark):
    salted_df, total_load = salt_repeated_rows(
        table(spark, [], SCHEMA), F.lit(1), load_per_part=100
    )
    assert (salted_df.collect(), total_load) == ([], 0)
