"""Expressions for parsing and validating the date strings in source feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, lit

from carestrata.functions.quoting import identifier, to_sql_literals

# Accepted formats in priority order, so 01/02/2023 is parsed as January 2.
DATE_FORMATS = ("Y-M-D", "M/D/Y", "D-M-Y", "D/M/Y")

DAYS_PER_YEAR = 365.25

_ISO_FORMAT = "Y-M-D"
_PART_PATTERNS = {
    "Y": "((?!0000)[0-9]{4})",
    "M": "(0?[1-9]|1[0-2])",
    "D": "([0-9]{1,2})",
}


def parse_feed_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the entire string with the first of ``formats`` that yields a valid date, or return null."""
    return expr(
        f"coalesce({', '.join(_parse_date_sql(column, fmt) for fmt in formats)})"
    )


def detect_date_format(column: str) -> Column:
    """Return the format that ``parse_feed_date`` would use for the string, or null if none matches."""
    branches = [
        f"WHEN {_parse_date_sql(column, fmt)} IS NOT NULL THEN {to_sql_literals(fmt)}"
        for fmt in DATE_FORMATS
    ]
    return expr(f"CASE {' '.join(branches)} END")


def _parse_date_sql(column: str, fmt: str) -> str:
    """Build SQL that matches one date format with a regex and casts the value to a date.

    ``try_to_date`` would raise and catch a JVM exception for every value in another format, and what it accepts
    depends on the session's time parser policy.
    """
    column_sql = identifier(column)
    pattern = to_sql_literals(
        r"\A" + "".join(_PART_PATTERNS.get(symbol, symbol) for symbol in fmt) + r"\z"
    )
    parts = [symbol for symbol in fmt if symbol in _PART_PATTERNS]
    replacement = "-".join(f"${parts.index(part) + 1}" for part in "YMD")
    iso_sql = (
        column_sql
        if fmt == _ISO_FORMAT
        else f"regexp_replace({column_sql}, {pattern}, '{replacement}')"
    )
    return (
        f"CASE WHEN {column_sql} RLIKE {pattern} THEN try_cast({iso_sql} AS DATE) END"
    )


def null_if_before_start(start: str, end: str) -> Column:
    """Return the end date, or null if it precedes the start date."""
    return expr(f"IF({identifier(end)} < {identifier(start)}, NULL, {identifier(end)})")


def years_until(start_date: Column | str, as_of: date) -> Column:
    """Return fractional years from ``start_date`` to ``as_of``, negative if ``start_date`` is later."""
    return datediff(lit(as_of), start_date) / DAYS_PER_YEAR
