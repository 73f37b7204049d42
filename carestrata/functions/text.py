"""Expressions for normalizing and matching text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, nullif, regexp_replace

from carestrata.functions.quoting import identifier, to_sql_literals

# Missing-value markers that spreadsheets and statistics packages write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only ASCII spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase free text for comparison."""
    return lower(trim_whitespace(text))


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def missing_as_null(column: str) -> Column:
    """Replace CSV values that exactly match one of ``MISSING_MARKERS`` with null."""
    column_sql = identifier(column)
    return expr(
        f"CASE WHEN {column_sql} NOT IN ({to_sql_literals(*MISSING_MARKERS)}) THEN {column_sql} END"
    )


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def first_matching_label(
    column: str, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``keywords`` with a substring match in the text, or ``default``."""
    branches = [
        f"WHEN contains({identifier(column)}, {to_sql_literals(word)}) THEN {to_sql_literals(label)}"
        for label, words in keywords.items()
        for word in words
    ]
    return (
        expr(f"CASE {' '.join(branches)} ELSE {to_sql_literals(default)} END")
        if branches
        else lit(default)
    )
