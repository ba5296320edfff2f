"""Test distinct counts at every rollup level against Spark's built-in cube."""

import random
import re

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tillhouse.operators.cube import distinct_cube
from tillhouse.operators.reports import create_literal_df


def test_distinct_cube_is_exact_without_grouping_by_member_and_rollup_level(
    spark, capsys
):
    rng = random.Random(4)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.randrange(40), n)
        for n in range(90)
    ]
    df = create_literal_df(spark, rows, "x string, y long, member long, amount long")
    membership_df = df.groupBy("x", "y", "member").agg(
        F.lit(1).alias("members"), F.sum("amount").alias("amount")
    )
    cube_df = distinct_cube(
        [membership_df], ["x", "y"], counts=["members"], sums=["amount"]
    )
    cube_df.explain()
    assert not re.search(
        r"keys=\[(?=[^\]]*\bmember#)[^\]]*rollup_level#", capsys.readouterr().out
    )

    agg_exprs = F.grouping_id().alias("rollup_level"), F.count_distinct("member").alias(
        "members"
    )
    expected_df = df.cube("x", "y").agg(*agg_exprs, F.sum("amount").alias("amount"))
    assert_rows_equal(
        cube_df, collect_sorted_rows(expected_df.select(*cube_df.columns))
    )
