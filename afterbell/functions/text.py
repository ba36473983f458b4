"""Strict parsing of raw feed strings. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, ltrim, split, substring
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# Accepted feed formats. Spark's casts alone would also accept partial dates, time zones and more.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_MANTISSA_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = rf" *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *"
# Numbers that round to 0 but whose exponent would make the cast fail or run for minutes.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf" *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}) *"
)

_PATTERNS_BY_TYPE = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
}


def strict_cast(column: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for malformed, invalid or out-of-range values."""
    if isinstance(data_type, StringType):
        return col(column)
    exprs_by_pattern = {_PATTERNS_BY_TYPE[type(data_type)]: column}
    if isinstance(data_type, DecimalType):
        exprs_by_pattern[_ZERO_OR_UNDERFLOW_PATTERN] = "0"
    branches = [
        rf"IF({column} RLIKE r'\A{pattern}\z', try_cast({expr} AS {data_type.simpleString()}), NULL)"
        for pattern, expr in exprs_by_pattern.items()
    ]
    return F.expr(f"coalesce({', '.join(branches)})")


def first_non_space_character(text: Column) -> Column:
    """Return the first non-space character, or an empty string if there is none."""
    return substring(ltrim(text), 1, 1)


def path_segment(path: Column, index: int) -> Column:
    """Return the slash-separated path segment at the zero-based `index`, or null if it is out of range."""
    return get(split(path, "/"), index)
