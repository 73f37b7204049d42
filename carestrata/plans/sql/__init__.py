"""Reference implementations of the jobs in DuckDB SQL.

They are written for clarity rather than scale and share no code with the jobs, so tests can cross-check the
results. A SQL file can select from any other file by name, and can call the macros in ``SQL_MACROS`` as
``$name(column)``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TRIM_SQL = r"regexp_replace(@, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
_NULL_MARKERS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',"
    " '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

SQL_MACROS = {
    "trim": _TRIM_SQL,
    "present": f"CASE WHEN @ NOT IN ({_NULL_MARKERS}) THEN @ END",
    "cell": f"CASE WHEN @ NOT IN ({_NULL_MARKERS}) THEN {_TRIM_SQL} END",
    "date": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d?-\d\d?') THEN try_strptime(@, '%Y-%m-%d')"
        r" WHEN regexp_full_match(@, '\d\d?[-/]\d\d?[-/]\d{4}')"
        r" THEN try_strptime(@, ['%m/%d/%Y', '%d-%m-%Y', '%d/%m/%Y']) END::DATE"
    ),
    "exact": "@::VARCHAR::DECIMAL(24, 10)",
    "whole": "(@::VARCHAR::DECIMAL(24, 10) * 10000000000)::HUGEINT",
    **{
        f"round{n}": f"round_even(round(@ * 1e{n}, 6), 0) / 1e{n}" for n in (1, 2, 4, 6)
    },
}


def names() -> set[str]:
    """Return the names of all reference queries, including intermediate ones."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_query(name: str) -> str:
    """Build the named query with its dependencies as CTEs. Feed tables are referenced by their own names."""
    query_names = names()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in query_names and table not in ctes:
                add_cte(table)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
