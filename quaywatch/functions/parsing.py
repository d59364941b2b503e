"""Strict parsers that return null for strings that do not match the expected format.

Spark's casts alone are too lenient for validation, as they accept "2024" as a date and " 7 " as a
number. The format is therefore checked first, and the cast only rejects out-of-range values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_PATTERNS_BY_TYPE = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)",
}


def parse(text: Column, target_type: DataType) -> Column:
    """Parse an ISO date, an ISO timestamp without a time zone, an integer or a plain decimal."""
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[target_type]}\z"), text.try_cast(target_type)
    )


def coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a column from `source_type` to `target_type`. Invalid values become null."""
    if source_type == target_type:
        return value
    if source_type == StringType() and target_type in _PATTERNS_BY_TYPE:
        return parse(value, target_type)
    return value.try_cast(target_type)
