"""Data quality checks that every row must pass before a table is published."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_the_cent
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.reports import aggregate_report_rows


class QualityError(ValueError):
    """Raised when data fails validation and must not be loaded or published."""


@dataclass(frozen=True)
class Check:
    """A named check on a single column. A row fails when the ``offends`` predicate is true."""

    model: str
    column_name: str
    test: str
    offends: Callable[[Column], Column]

    @property
    def condition(self) -> Column:
        return self.offends(F.col(self.column_name))

    @property
    def label(self) -> dict[str, str]:
        return {"model": self.model, "column_name": self.column_name, "test": self.test}


def not_null(model: str, column_name: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(model, column_name, "not_null", F.isnull)


def accepted_range(
    model: str,
    column_name: str,
    minimum: float = float("-inf"),
    maximum: float = float("inf"),
) -> Check:
    """Build a check that the amount, rounded to cents, is within the inclusive bounds. Nulls pass."""
    return Check(
        model,
        column_name,
        "accepted_range",
        lambda value: ~to_the_cent(value).between(minimum, maximum),
    )


MART_CHECKS = (
    not_null("mart_daily_orders", "order_date"),
    accepted_range("mart_daily_orders", "gross_revenue", minimum=0),
    not_null("mart_product_items", "product_name"),
    accepted_range("mart_product_items", "item_gross_revenue", minimum=0),
    not_null("mart_traffic_summary", "device_type"),
)


def get_model_checks(model: str, checks: Sequence[Check] = MART_CHECKS) -> list[Check]:
    """Return the checks that apply to a model."""
    return [check for check in checks if check.model == model]


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = MART_CHECKS
) -> DataFrame:
    """Return each check's ``failures`` count and ``passed`` flag, scanning each model only once."""
    results = [
        aggregate_report_rows(
            df,
            [
                {**check.label, "failures": F.count_if(check.condition)}
                for check in model_checks
            ],
        )
        for model, df in models.items()
        if (model_checks := get_model_checks(model, checks))
    ]
    return union_by_name(results).withColumn("passed", F.col("failures") == 0)


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, prefixed with the check's model, column and test."""
    failure_labels = [
        F.when(
            check.condition,
            F.struct(
                *[F.lit(value).alias(name) for name, value in check.label.items()]
            ),
        )
        for check in checks
    ]
    return df.select(F.inline(F.array_compact(F.array(*failure_labels))), "*")


def require_passed(results: DataFrame) -> None:
    """Raise ``QualityError`` listing all failed checks if the :func:`run_checks` results contain any."""
    failures = [
        f"{row.test} of {row.model}.{row.column_name} ({row.failures} rows)"
        for row in results.where(~F.col("passed")).collect()
    ]
    if failures:
        raise QualityError(f"Failed data tests: {', '.join(failures)}")


def require_non_empty(table: str, df: DataFrame) -> None:
    """Raise ``QualityError`` if the extract is empty, so a broken extract cannot overwrite good data."""
    if df.isEmpty():
        raise QualityError(f"Source table {table} is empty")


def require_columns(table: str, df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``QualityError`` if a column is missing, before the extract overwrites a table that still has it."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise QualityError(f"Source table {table} lacks {', '.join(missing)}")
