"""Expressions for parsing, rounding and formatting numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, isnan, lit, try_divide, when

_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_GUARD_DIGITS = 6
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(number), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. Unlike a cast, rejects ``NaN``, ``inf`` and ``30d``."""
    return when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def round_statistic(number: Column, decimals: int) -> Column:
    """Round a computed statistic using half-even rounding.

    Floating-point error is rounded off first. Otherwise ties would round up or down depending on the order in
    which partitions were summed.
    """
    return bround(bround(number, decimals + _GUARD_DIGITS), decimals)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is zero."""
    return round_statistic(try_divide(part * 100.0, total), 2)


def format_plain_decimal(number: Column) -> Column:
    """Format a number as the shortest string with at least one decimal place and no exponent."""
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))
