"""Casts for typed or string input columns, independent of the session's ANSI mode and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampType

from tillhouse.functions.times import epoch
from tillhouse.schemas import AMOUNT, INTEGER, TEXT, TIME

# Expected string format of each type in a well-formed export.
STRICT_FORMAT_PATTERNS = {
    INTEGER: r"\A-?[0-9]+\z",
    AMOUNT: r"\A-?[0-9]+(\.[0-9]+)?\z",
    TIME: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
_TIMEZONE_SUFFIX_PATTERN = r":[0-9.]+ ?(Z|UTC|[+-][0-9:]+)\z"
_TRAILING_DIGIT_PATTERN = r"[0-9]\.?\s*\z"


def is_valid_for_type(col: Column, data_type: DataType) -> Column:
    """Check that a string matches the type's strict format and can be cast to it. Null input returns null."""
    return F.when(
        col.rlike(STRICT_FORMAT_PATTERNS[data_type]),
        col.try_cast(data_type).isNotNull(),
    ).when(col.isNotNull(), False)


def safe_cast(field: StructField, data_type: DataType) -> Column:
    """Cast the column to the given type, returning null for invalid values."""
    value = F.col(field.name)
    if field.dataType == data_type:
        return value
    if field.dataType == TimestampType() and data_type == TIME:
        return _to_utc_ntz(value)
    if field.dataType == TEXT and data_type == TIME:
        return _parse_timestamp(value)
    if field.dataType == TEXT and data_type == AMOUNT:
        # Spark's cast also accepts NaN, Infinity and Java literals such as 12d, which are not valid amounts.
        return F.when(value.rlike(_TRAILING_DIGIT_PATTERN), value.try_cast(AMOUNT))
    return value.try_cast(data_type)


def strict_cast(field: StructField, data_type: DataType) -> Column:
    """Cast the column to the given type. An invalid value fails the job and is included in the error message."""
    value = F.col(field.name)
    cast_value = safe_cast(field, data_type)
    if field.dataType == data_type:
        return value
    error_prefix = F.lit(f"{field.name} is not a readable {data_type.simpleString()}: ")
    cast_error = F.raise_error(F.concat(error_prefix, value.cast(TEXT)))
    return F.when(value.isNotNull(), F.coalesce(cast_value, cast_error))


def _to_utc_ntz(timestamp: Column) -> Column:
    return epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def _parse_timestamp(col: Column) -> Column:
    """Parse a string as a UTC ``TIMESTAMP_NTZ``.

    Strings shorter than a full date return null, since Spark would parse a bare number as a year.
    """
    length = F.octet_length(col)
    has_timezone = (length > len("yyyy-MM-dd HH:mm:ss")) & col.rlike(
        _TIMEZONE_SUFFIX_PATTERN
    )
    return F.when(has_timezone, _to_utc_ntz(col.try_cast(TimestampType()))).when(
        length >= len("yyyy-MM-dd"), col.try_cast(TIME)
    )
