"""Jobs that identify at-risk patient cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import cohorts
from carestrata.clinical.labs import HBA1C
from carestrata.plans.context import open_records, output_zone


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with both a diabetic-range HbA1c and a pathogenic variant, sorted by HbA1c descending."""
    records = open_records(spark, data_dir)
    return cohorts.build_high_risk_cohort(
        records.results_of(HBA1C), records.variants, records.patients
    )


def high_risk_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the high-risk cohort and a lineage table of the source rows that qualified each patient."""
    records = open_records(spark, data_dir)
    zone = output_zone(spark, output_dir, "consumption")
    labs = records.results_of(HBA1C)
    variants = records.pathogenic_variants
    cohort = zone.write(
        "high_risk_patients",
        cohorts.build_high_risk_cohort(labs, variants, records.patients),
    )
    return zone.write(
        "high_risk_lineage",
        cohorts.high_risk_lineage(cohort, labs, variants, records.registrations),
    )


def risk_evidence_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with either risk signal, showing who has both and who lacks an HbA1c test or sequencing data."""
    records = open_records(spark, data_dir)
    return cohorts.compute_risk_signal_overlap(
        records.results_of(HBA1C), records.variants
    )


def undiagnosed_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with a diabetic-range HbA1c but no type 2 diabetes diagnosis."""
    records = open_records(spark, data_dir)
    diagnoses = records.type_2_diabetes_diagnoses
    return cohorts.undiagnosed_diabetes(
        records.results_of(HBA1C), diagnoses, records.patient_ids
    )


def hba1c_at_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each type 2 diabetes diagnosis to the latest HbA1c result as of the diagnosis date."""
    records = open_records(spark, data_dir)
    return cohorts.get_hba1c_at_diagnosis(
        records.type_2_diabetes_diagnoses, records.results_of(HBA1C)
    )


def diabetic_range_onset_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first diabetic-range HbA1c for pathogenic variant carriers versus other patients."""
    records = open_records(spark, data_dir)
    return cohorts.estimate_onset_curve(records.results_of(HBA1C), records.variants)
