"""Filters that support predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this is pushed down to the source."""
    return df.where(reduce(and_, [F.col(name).isNotNull() for name in columns]))
