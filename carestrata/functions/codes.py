"""Expressions for coded clinical values: sex, ICD-10 codes and variant significance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    startswith,
    upper,
)

from carestrata.functions.quoting import identifier, to_sql_literals
from carestrata.functions.text import empty_as_null

# Canonical sex codes, mapped to the spellings used by the sites.
SEX_SPELLINGS = {"M": ("m", "male"), "F": ("f", "female")}
UNKNOWN_SEX = "Unknown"

# The five clinical significance classes that curators assign to variants.
PATHOGENIC = ("Pathogenic", "Likely Pathogenic")
UNCERTAIN = ("Uncertain Significance",)
BENIGN = ("Likely Benign", "Benign")
SIGNIFICANCE_CLASSES = PATHOGENIC + UNCERTAIN + BENIGN

# The ICD-10 category of type 2 diabetes.
TYPE_2_DIABETES = "E11"


def standardize_sex(column: str) -> Column:
    """Map already trimmed text to ``M``, ``F`` or ``Unknown``, ignoring case. Never returns null."""
    branches = [
        f"WHEN lower({identifier(column)}) IN ({to_sql_literals(*spellings)}) THEN {to_sql_literals(code)}"
        for code, spellings in SEX_SPELLINGS.items()
    ]
    return expr(f"CASE {' '.join(branches)} ELSE {to_sql_literals(UNKNOWN_SEX)} END")


def standard_icd10(code: Column | str) -> Column:
    """Uppercase a code, remove spaces and add a dot after the category if missing: ``e 119`` becomes ``E11.9``."""
    compact_code = replace(upper(code), lit(" "))
    return regexp_replace(compact_code, r"\A([^.]{3})([^.]++)\z", "$1.$2")


def icd10_category(code: Column | str) -> Column:
    """Extract the three-character category of a standardized code, or null. There are at most 9,360 categories."""
    return empty_as_null(regexp_extract(code, r"\A[A-Z][0-9][0-9A-Z]", 0))


def is_type_2_diabetes(column: str = "icd10_code") -> Column:
    return startswith(column, lit(TYPE_2_DIABETES))


def is_pathogenic(column: str = "clinical_significance") -> Column:
    """Check for an exact match with a ``PATHOGENIC`` label. Padded or lowercase labels do not match."""
    return col(column).isin(*PATHOGENIC)


def is_benign(column: str = "clinical_significance") -> Column:
    return col(column).isin(*BENIGN)
