"""Monetary sums that are deterministic regardless of partitioning.

Dollar amounts are inexact doubles, so their sum changes with the order of addition. Whole cents are
integers, which doubles add exactly up to 90 trillion dollars, at a fraction of the cost of decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, column


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to cents, rounded to four decimal places to remove floating-point error."""
    return F.rint(column(amount) * 1e6) / 1e4


def round_amount(amount: ColumnOrName) -> Column:
    """Round a computed dollar amount to six decimal places to remove floating-point error."""
    return cents(amount) / 100


def to_the_cent(amount: ColumnOrName) -> Column:
    """Round a dollar amount to the nearest cent, with ties rounded away from zero."""
    return F.round(cents(amount)) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum dollar amounts exactly, returning null if the group has no non-null values."""
    return F.sum(cents(amount)) / 100


def money_total(amount: ColumnOrName) -> Column:
    """Sum dollar amounts exactly, returning 0 if the group has no non-null values."""
    return F.coalesce(money_sum(amount), F.lit(0.0))
