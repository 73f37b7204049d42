"""At-risk patient cohorts built from lab results, variant calls and diagnoses.

Patients without demographics are retained in every cohort, since their clinical evidence still applies. Evidence
is aggregated to one row per patient before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    product,
    when,
)

from carestrata import feeds
from carestrata.clinical.cleaning import PATIENT_CLEANERS
from carestrata.clinical.genomics import pathogenic_calls
from carestrata.clinical.labs import HBA1C, readings
from carestrata.clinical.patients import flag_orphans
from carestrata.feeds import SEQ
from carestrata.functions.codes import is_pathogenic, is_type_2_diabetes
from carestrata.functions.nulls import not_null
from carestrata.operators.joins import join_as_of, join_skewed
from carestrata.operators.reshape import union_all

DIABETIC_HBA1C = 7.0
"""HbA1c threshold, in percent, above which a reading is in the diabetic range."""


def is_diabetic_reading(threshold: float = DIABETIC_HBA1C) -> Column:
    return (col("test_name") == HBA1C) & (col("test_value") > threshold)


def find_high_risk_patients(
    labs: DataFrame,
    variants: DataFrame,
    patients: DataFrame,
    threshold: float = DIABETIC_HBA1C,
) -> DataFrame:
    """Return patients with both a diabetic-range HbA1c and a pathogenic variant, one row per patient and site."""
    max_hba1c = (
        labs.filter(is_diabetic_reading(threshold))
        .groupBy("patient_id")
        .agg(bround(F.max("test_value"), 2).alias("max_hba1c"))
    )
    variant_counts = (
        pathogenic_calls(variants)
        .groupBy("patient_id")
        .agg(count("variant_id").alias("pathogenic_variant_count"))
    )
    demographics = patients.select(
        "patient_id",
        lit(False).alias("demographics_missing"),
        "sex",
        "age_years",
        "site_id",
    )
    return (
        max_hba1c.join(variant_counts, "patient_id")
        .join(demographics, "patient_id", "left")
        .fillna(True, ["demographics_missing"])
    )


def build_high_risk_cohort(
    labs: DataFrame,
    variants: DataFrame,
    patients: DataFrame,
    threshold: float = DIABETIC_HBA1C,
) -> DataFrame:
    """Return the result of ``find_high_risk_patients``, sorted by maximum HbA1c in descending order."""
    return find_high_risk_patients(labs, variants, patients, threshold).orderBy(
        desc("max_hba1c"), "patient_id", "site_id"
    )


def high_risk_lineage(
    cohort: DataFrame, labs: DataFrame, variants: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return the source rows that qualify each patient for ``cohort``, identified by feed and sequence number."""

    def select_evidence(
        df: DataFrame, evidence_type: str, dataset: Column, id_column: str
    ) -> DataFrame:
        return df.select(
            "patient_id",
            lit(evidence_type).alias("evidence"),
            dataset.alias("dataset"),
            SEQ,
            col(id_column).alias("record_id"),
        )

    site_feed = coalesce(
        *[
            when(col("site_id") == cleaner.site_id, cleaner.feed.name)
            for cleaner in PATIENT_CLEANERS
        ]
    )
    source_records = union_all(
        [
            select_evidence(
                labs.filter(is_diabetic_reading()),
                "hba1c",
                lit(feeds.LAB_RESULTS.name),
                "lab_result_id",
            ),
            select_evidence(
                pathogenic_calls(variants),
                "variant",
                lit(feeds.VARIANTS.name),
                "variant_id",
            ),
            select_evidence(registrations, "demographics", site_feed, "patient_id"),
        ]
    )
    return join_skewed(
        source_records, cohort.select("patient_id").distinct(), ["patient_id"]
    )


def compute_risk_signal_overlap(
    labs: DataFrame, variants: DataFrame, threshold: float = DIABETIC_HBA1C
) -> DataFrame:
    """Return patients with either risk signal, showing who has both and who has not been tested or sequenced."""
    pathogenic = is_pathogenic()
    signals = union_all(
        [
            labs.filter(col("test_name") == HBA1C).select("patient_id", "test_value"),
            variants.select(
                "patient_id",
                pathogenic.alias("pathogenic"),
                isnotnull("variant_id").alias("named"),
            ),
        ]
    )
    is_diabetic = F.max("test_value") > threshold
    is_carrier = bool_or("pathogenic")
    evidence = (
        when(is_diabetic & is_carrier, "both")
        .when(is_diabetic, "hba1c_only")
        .when(is_carrier, "variant_only")
    )
    return (
        signals.filter(not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            evidence.alias("evidence"),
            F.max("test_value").alias("max_hba1c"),
            count_if(col("pathogenic") & col("named")).alias(
                "pathogenic_variant_count"
            ),
            (count("named") > 0).alias("sequenced"),
        )
        .filter(not_null("evidence"))
    )


def undiagnosed_diabetes(
    labs: DataFrame, diagnoses: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return patients with a diabetic-range HbA1c but no type 2 diabetes diagnosis on record."""
    diabetes_diagnoses = diagnoses.filter(is_type_2_diabetes()).select(
        "patient_id", "icd10_code"
    )
    high_readings = labs.filter(is_diabetic_reading()).select(
        "patient_id", "test_value", "collection_date"
    )
    undiagnosed = (
        union_all([high_readings, diabetes_diagnoses])
        .filter(not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            count("icd10_code").alias("diagnoses"),
            count("test_value").alias("high_readings"),
            F.max("test_value").alias("max_hba1c"),
            F.min("collection_date").alias("first_high_date"),
            F.max("collection_date").alias("last_high_date"),
        )
        .filter(col("diagnoses") == 0)
        .drop("diagnoses")
    )
    return flag_orphans(undiagnosed, patients, flag="demographics_missing")


def get_hba1c_at_diagnosis(diagnoses: DataFrame, labs: DataFrame) -> DataFrame:
    """Return each type 2 diabetes diagnosis with the latest HbA1c as of its date, with no lookback limit."""
    cases = diagnoses.filter(is_type_2_diabetes()).select(
        SEQ, "patient_id", "diagnosis_date"
    )
    return with_latest_hba1c(cases, labs, "diagnosis_date").select(
        *cases.columns,
        "hba1c_value",
        "hba1c_date",
        datediff("diagnosis_date", "hba1c_date").alias("days_before"),
    )


def with_latest_hba1c(
    events: DataFrame, labs: DataFrame, date_column: str
) -> DataFrame:
    """Add ``hba1c_value`` and ``hba1c_date`` from the patient's latest reading on or before ``date_column``."""
    hba1c_readings = readings(labs, HBA1C).select(
        "patient_id",
        SEQ,
        col("test_value").alias("hba1c_value"),
        col("collection_date").alias("hba1c_date"),
    )
    return join_as_of(
        events, hba1c_readings, ["patient_id"], date_column, "hba1c_date", tie_break=SEQ
    )


def estimate_onset_curve(
    labs: DataFrame, variants: DataFrame, threshold: float = DIABETIC_HBA1C
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of time to first diabetic-range HbA1c, stratified by carrier status.

    Follow-up starts at a patient's first HbA1c and ends at their first diabetic-range reading, or is censored at
    their last reading. Patients already in the range on the first day, or with no later reading, are excluded.
    The windows run over one row per group and day, so their size is bounded by the length of follow-up.
    """
    collection_date = col("collection_date")
    onset_date = col("onset")
    entry_date = col("entered")
    follow_ups = (
        readings(labs, HBA1C)
        .groupBy("patient_id")
        .agg(
            F.min(collection_date).alias("entered"),
            F.max(collection_date).alias("last_seen"),
            F.min(when(is_diabetic_reading(threshold), collection_date)).alias("onset"),
        )
        .withColumn(
            "follow_up_day", datediff(coalesce(onset_date, "last_seen"), entry_date)
        )
        .filter("follow_up_day > 0")
    )
    carrier_status = variants.groupBy("patient_id").agg(
        (count_if(is_pathogenic()) > 0).alias("carries")
    )
    variant_group = (
        when(col("carries"), "carrier")
        .when(~col("carries"), "non_carrier")
        .otherwise("unsequenced")
    )
    group_window = Window.partitionBy("variant_group")
    at_risk = F.sum(col("event_count") + col("censored_count")).over(
        group_window.orderBy(desc("follow_up_day"))
    )
    survival_prob = product(1 - col("event_count") / col("at_risk")).over(
        group_window.orderBy("follow_up_day")
    )
    return (
        follow_ups.join(carrier_status, "patient_id", "left")
        .groupBy(variant_group.alias("variant_group"), "follow_up_day")
        .agg(
            count(onset_date).alias("event_count"),
            count_if(onset_date.isNull()).alias("censored_count"),
        )
        .select(
            "variant_group",
            "follow_up_day",
            at_risk.alias("at_risk"),
            "event_count",
            "censored_count",
        )
        .withColumn("event_free_share", survival_prob)
    )
