"""Consolidate each person's patient ids across sites into a single master record."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from carestrata.clinical.cohorts import is_diabetic_reading
from carestrata.clinical.records import LAB_FACTS, VARIANT_FACTS
from carestrata.functions.codes import UNKNOWN_SEX, is_pathogenic
from carestrata.functions.nulls import not_null
from carestrata.functions.quoting import identifier, make_unique_name
from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import unpivot_expressions, union_all

PERSON_ID = "person_id"

# Master record fields, mapped to the placeholder that sites enter for an unknown value.
PLACEHOLDERS = {
    "first_name": "",
    "last_name": "",
    "date_of_birth": date(1900, 1, 1),
    "sex": UNKNOWN_SEX,
    "blood_group": "",
}


def person_index(clusters: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to its ``person_id``, the minimum id in its identity cluster."""
    return clusters.select("patient_id", col("cluster_id").alias(PERSON_ID))


def with_person_id(facts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add ``person_id`` after ``patient_id``, with null for orphan records. No rows are dropped or duplicated.

    An existing ``person_id`` column is kept and renamed with a numeric suffix.
    """
    facts = facts.withColumnRenamed(
        PERSON_ID, make_unique_name(PERSON_ID, facts.columns)
    )
    columns = list(map(identifier, facts.columns))
    columns.insert(facts.columns.index("patient_id") + 1, PERSON_ID)
    return join_skewed(facts, id_mapping, ["patient_id"], "left").select(*columns)


def select_surviving_values(patients: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Select the most frequent value of each field across a person's registrations, ignoring placeholders.

    Ties are broken by latest admission, then by smallest value. Counts are pre-aggregated per value before grouping
    by person, so a person's registrations are never collected in memory.
    """
    field_exprs = {
        name: nullif(name, lit(placeholder)).cast("string")
        for name, placeholder in PLACEHOLDERS.items()
    }
    latest_admission = F.max("admission_dt")
    sort_key = struct(
        -count("*"), latest_admission.isNull(), -unix_date(latest_admission), "value"
    )
    candidates = (
        patients.join(id_mapping, "patient_id")
        .select(
            PERSON_ID,
            "admission_dt",
            unpivot_expressions(field_exprs, "field", "value"),
        )
        .filter(not_null("value"))
        .groupBy(PERSON_ID, "field", "value")
        .agg(sort_key.alias("standing"))
    )
    surviving_values = {
        name: F.min(when(col("field") == name, col("standing")))["value"]
        for name in PLACEHOLDERS
    }
    typed_columns = [
        value.cast(patients.schema[name].dataType).alias(name)
        for name, value in surviving_values.items()
    ]
    return candidates.groupBy(PERSON_ID).agg(*typed_columns)


def build_master_records(
    patients: DataFrame, id_mapping: DataFrame, facts_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one record per person from ``select_surviving_values`` and aggregates over the fact tables.

    ``high_risk`` applies the cohort rule across all of a person's records. ``newly_high_risk`` flags people the
    cohort misses because their diabetic reading and pathogenic variant are recorded under different patient ids.
    """
    risk_flags = {LAB_FACTS.name: [is_diabetic_reading().alias("diabetic")]}
    risk_flags[VARIANT_FACTS.name] = [is_pathogenic().alias("carrier")]
    is_diabetic, is_carrier = (count_if(name) > 0 for name in ("diabetic", "carrier"))
    patient_summary = (
        union_all(
            df.select("patient_id", *risk_flags.get(name, []))
            for name, df in facts_by_table.items()
        )
        .groupBy("patient_id")
        .agg(
            count("*").alias("records"),
            is_diabetic.alias("diabetic"),
            is_carrier.alias("carrier"),
        )
    )
    has_high_risk_id = count_if(col("diabetic") & col("carrier")) > 0
    person_summary = (
        id_mapping.join(patient_summary, "patient_id", "left")
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("id_count"),
            zeroifnull(F.sum("records")).alias("record_count"),
            (is_diabetic & is_carrier).alias("high_risk"),
            (is_diabetic & is_carrier & ~has_high_risk_id).alias("newly_high_risk"),
        )
    )
    return person_summary.join(
        select_surviving_values(patients, id_mapping), PERSON_ID, "left"
    ).select(
        PERSON_ID,
        "id_count",
        *PLACEHOLDERS,
        "record_count",
        "high_risk",
        "newly_high_risk",
    )
