"""Quoting and escaping of identifiers and string literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count


def identifier(name: str) -> str:
    """Quote a column name so it resolves literally, since source headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return ``name``, adding a numeric suffix if it is already in use. Case-insensitive, like Spark."""
    used_names = {existing.lower() for existing in existing_names}
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        if candidate.lower() not in used_names
    )


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
