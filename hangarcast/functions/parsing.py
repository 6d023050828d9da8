"""Strict string parsers that return null for invalid input instead of raising an error.

Spark's casts are lenient: they trim spaces and accept ``NaN``, ``1d`` or ``2024-3``. The format
is therefore validated with a regex first, and the cast only checks that the value is valid.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Fast path for common formats. These are too short to overflow, which avoids a second cast.
SHORT_NUMBER_PATTERN = r"-?[0-9]{1,99}(?:\.[0-9]+)?"
SHORT_COUNT_PATTERN = r"[0-9]{1,9}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    value = text.try_cast("double")
    is_finite_number = is_full_match(text, NUMBER_PATTERN) & (F.abs(value) < math.inf)
    return F.when(is_full_match(text, SHORT_NUMBER_PATTERN) | is_finite_number, value)


def parse_count(text: Column) -> Column:
    """Parse an integer within the int range, accepting both ``3`` and ``3.0``."""
    value = text.try_cast("double")
    fast_path = F.when(is_full_match(text, SHORT_COUNT_PATTERN), text.try_cast("int"))
    return fast_path.when(
        is_full_match(text, NUMBER_PATTERN) & (value % 1 == 0), value.try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
