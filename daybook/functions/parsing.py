"""Strict string parsers that return null for malformed input and never raise.

Spark's casts are lenient (they accept '2026-4-1' and '2026-04-01 junk' as dates), so each parser
validates the format first and relies on the cast only for calendar and range checks. Leading and
trailing spaces are allowed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from daybook.functions.columns import ColumnOrName, as_column

# In Java regexes \d is an ASCII digit, and \z, unlike $, does not allow a trailing newline.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"-?\d+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.\d+)?"
_EXPONENT_PATTERN = r"([eE][+-]?\d+)?"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 0001 to 9999."""
    return _read(text, _DATE_PATTERN, "date")


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss as `timestamp_ntz`, unaffected by time zone settings."""
    return _read(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def strict_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer written as digits with an optional minus sign."""
    return _read(text, _INTEGER_PATTERN, "bigint")


def strict_number(text: ColumnOrName, *, exponent: bool = False) -> Column:
    """Parse a finite number with an optional fraction. `exponent` allows scientific notation."""
    return finite_or_null(
        _read(
            text,
            _DECIMAL_PATTERN + _EXPONENT_PATTERN if exponent else _DECIMAL_PATTERN,
            "double",
        )
    )


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null, so they do not propagate through sums."""
    return when(F.abs(number) < math.inf, as_column(number))


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"^ *{pattern} *\z"), text.try_cast(data_type))
