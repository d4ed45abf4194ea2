"""Parse numbers and dates from raw strings; invalid values become null.

Spark's casts accept values that are invalid in the exports (``12d``, ``0x1p3``, ``NaN``, five-digit
years), so each cast is guarded by a regex of the accepted formats.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
FULL_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?(?:[ T].*)?"
_PARTIAL_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def number(text: Column) -> Column:
    """Parse a finite double, allowing a decimal point, sign, exponent and whitespace padding."""
    value = when(matches(text, rf"\s*{NUMBER_PATTERN}\s*"), text.try_cast("double"))
    # The modulo turns only overflows into NaN; an explicit check would parse the string twice.
    return nanvl(value % math.inf, lit(None))


def whole(text: Column) -> Column:
    """Parse a number and truncate it to an integer; null on 32-bit overflow."""
    return number(text).try_cast("int")


def date(text: Column) -> Column:
    """Parse a year-month-day date, ignoring any time. A missing month or day defaults to 1."""
    is_valid = matches(text, rf"\s*(?:{FULL_DATE_PATTERN}|{_PARTIAL_DATE_PATTERN})\s*")
    return when(is_valid, text.try_cast("date"))
