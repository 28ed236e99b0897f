"""Strict parsers for string values in input files. Each returns null for invalid input.

Spark's casts accept values that the file format does not allow, such as `1d`, `Infinity` or `2024-1`, so
each value is validated against a regex first.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.schema import MISSING_MARKERS

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_NON_FINITE_PATTERN = r"\A(?i:[+-]?inf(inity)?|nan)\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return F.expr(
        f"CASE WHEN `{column}` NOT IN ({_MISSING_MARKERS_SQL}) THEN `{column}` END"
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. A sign, an exponent and surrounding spaces are allowed."""
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers also print and hash identically.
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number + 0.0,
    )


def is_double(text: Column) -> Column:
    """Check whether the text represents a double: a decimal number, infinity or NaN."""
    return text.rlike(f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}")


def parse_whole_number(text: Column) -> Column:
    """Parse a number as a 32-bit integer, truncating toward zero. Return null on overflow."""
    return parse_number(text).try_cast("int")


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
