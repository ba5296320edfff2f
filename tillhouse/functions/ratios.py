"""Ratios and test statistics. All return null on division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, column


def share_within(value: ColumnOrName, *partition_cols: str) -> Column:
    """Divide the value by its group total. Use only on report-sized data, as each group is summed in a single task."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the change from ``old`` to ``new`` as a fraction of ``old``."""
    return F.try_divide(new, old) - 1


def two_proportion_z(
    hits: ColumnOrName,
    trials: ColumnOrName,
    control_hits: ColumnOrName,
    control_trials: ColumnOrName,
) -> Column:
    """Compute the pooled two-proportion z-statistic for a variant's success rate against the control."""
    hits, trials, control_hits, control_trials = map(
        column, (hits, trials, control_hits, control_trials)
    )
    pooled_rate = F.try_divide(hits + control_hits, trials + control_trials)
    sample_size_factor = F.try_divide(F.lit(1), trials) + F.try_divide(
        F.lit(1), control_trials
    )
    rate_diff = F.try_divide(hits, trials) - F.try_divide(control_hits, control_trials)
    return F.try_divide(
        rate_diff, F.sqrt(pooled_rate * (1 - pooled_rate) * sample_size_factor)
    )
