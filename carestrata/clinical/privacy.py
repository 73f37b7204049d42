"""Pseudonymized analytics tables with tokenized contact details and patient ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    floor,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from carestrata.clinical.identity import normalize_contacts
from carestrata.clinical.notes import classify
from carestrata.clinical.records import FACT_TABLES, NOTE_FACTS, CleanRecords, FactTable
from carestrata.functions.nulls import not_null
from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import unpivot_expressions, union_all
from carestrata.workspace import materialize, small_table

MIN_K_ANONYMITY = 5
"""Minimum number of patients who must share a sex and age combination for it to be published."""
MAX_PUBLISHED_AGE = 90

# For each fact table, a mapping from research extract columns to their cleaned source columns.
_EXTRACT_COLUMNS = {
    "lab_results": {"concept": "test_name", "value": "test_value"},
    "diagnoses": {"concept": "icd10_code"},
    "medications": {"concept": "medication_name"},
    "clinical_notes": {"concept": "predicted_category"},
    "genomics_reliable": {
        "concept": "gene",
        "value": "allele_frequency",
        "significance": "clinical_significance",
    },
}

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


class Tokens:
    """Tokenizes strings using HMAC-SHA256 with a secret key.

    Tokens are deterministic, so they can still be counted and joined. An unkeyed hash would be insecure because
    phone numbers and patient ids can be brute-forced in minutes.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("Tokens need a secret that is not empty.")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        padded_key = key.ljust(_BLOCK_BYTES, b"\0")
        pads = [
            bytes(byte ^ pad for byte in padded_key) for pad in (_INNER_PAD, _OUTER_PAD)
        ]
        # Pass the key in a DataFrame, since a literal would be exposed in query plans and event logs.
        self._pads = small_table(spark, "inner binary, outer binary", [pads])

    def token(self, text: Column) -> Column:
        """Return the hex-encoded token, or null if ``text`` is null."""
        inner_pad, outer_pad = (
            self._pads.select(name).scalar() for name in ("inner", "outer")
        )
        inner_digest = unhex(sha2(concat(inner_pad, text.cast("binary")), 256))
        return sha2(concat(outer_pad, inner_digest), 256)


class ContactTokenizer(Tokens):
    """Tokenizes phone numbers and email addresses to keep the raw values out of the analytics zone."""

    def analytics_table(self, patients: DataFrame) -> DataFrame:
        """Return patients with contact tokens, excluding names, birth dates and raw contact details."""
        contacts = normalize_contacts()
        return patients.select(
            "site_id",
            "patient_id",
            "sex",
            "age_years",
            *[
                value.isNotNull().alias(f"has_{kind}")
                for kind, value in contacts.items()
            ],
            *[
                self.token(value).alias(f"{kind}_token")
                for kind, value in contacts.items()
            ],
        )

    def vault_table(self, patients: DataFrame) -> DataFrame:
        """Return the token-to-contact mapping. Access to this table is restricted because it allows detokenization."""
        return (
            patients.select(
                unpivot_expressions(normalize_contacts(), "kind", "contact")
            )
            .filter(not_null("contact"))
            .distinct()
            .withColumn("token", self.token(col("contact")))
        )


def build_research_extract(
    records: CleanRecords, tokenizer: Tokens, min_group_size: int = MIN_K_ANONYMITY
) -> DataFrame:
    """Return all facts that have a patient id, stripped of ids, names, contact details, calendar dates and free text.

    ``study_day`` is the offset from the patient's earliest fact. Sex and age come from the patient's first site
    alphabetically, and both are suppressed if fewer than ``min_group_size`` exported patients share the combination.
    """

    def select_extract_columns(table: FactTable) -> DataFrame:
        df = records.cleaned(table.cleaner).filter(not_null("patient_id"))
        return (classify(df) if table is NOTE_FACTS else df).select(
            "patient_id",
            lit(table.name).alias("table_name"),
            col(table.event_date).alias("day"),
            *[
                col(source).alias(name)
                for name, source in _EXTRACT_COLUMNS[table.name].items()
            ],
        )

    facts = materialize(
        union_all(map(select_extract_columns, FACT_TABLES)), "identified-facts"
    )
    age_years = min_by("age_years", "site_id")
    demographics = records.patients.groupBy("patient_id").agg(
        min_by("sex", "site_id").alias("sex"),
        when(age_years >= 0, least(floor(age_years), lit(MAX_PUBLISHED_AGE)))
        .cast("int")
        .alias("age"),
    )
    subjects = materialize(
        facts.groupBy("patient_id")
        .agg(F.min("day").alias("first_day"))
        .join(demographics, "patient_id", "left")
        .select("patient_id", "first_day", struct("sex", "age").alias("traits")),
        "subjects",
    )
    tokenized_subjects = join_skewed(
        subjects, subjects.groupBy("traits").count(), ["traits"]
    ).select(
        "patient_id",
        # The prefix prevents a patient token from colliding with the token of an identical contact value.
        tokenizer.token(concat(lit("Patient "), "patient_id")).alias("subject_token"),
        "first_day",
        when(col("count") >= min_group_size, col("traits")).alias("traits"),
    )
    return join_skewed(facts, tokenized_subjects, ["patient_id"]).select(
        "subject_token",
        "table_name",
        datediff("day", "first_day").alias("study_day"),
        "concept",
        "value",
        col("significance").alias("clinical_significance"),
        "traits.*",
    )
