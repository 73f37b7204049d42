"""Jobs that analyse diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import chapters, conditions
from carestrata.feeds import SEQ
from carestrata.plans.context import open_records, output_zone


def diagnosis_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis to an ICD-10 chapter by the leading letter and number of its code."""
    records = open_records(spark, data_dir)
    return chapters.with_chapter(
        records.diagnoses.select(SEQ, "patient_id", "icd10_code"), records.chapters
    )


def diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 ICD-10 chapters by patient count."""
    records = open_records(spark, data_dir)
    return chapters.chapter_frequency(
        records.diagnoses, records.patient_ids, records.chapters
    )


def strict_chapter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses and patients per chapter by exact code range, and compare with the letter-based mapping."""
    records = open_records(spark, data_dir)
    return chapters.strict_counts(records.diagnoses, records.chapters)


def approx_chapter_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly distinct-patient sketches per chapter, and merge them to estimate counts for longer periods."""
    records = open_records(spark, data_dir)
    sketches = chapters.monthly_sketches(records.diagnoses, records.chapters)
    stored_sketches = output_zone(spark, output_dir, "consumption").write(
        "chapter_patient_sketches", sketches
    )
    return chapters.patients_per_period(stored_sketches)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of co-occurring conditions and measure how far their co-occurrence exceeds chance."""
    return conditions.find_comorbidity_pairs(open_records(spark, data_dir).diagnoses)


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from patients' conditions."""
    return conditions.find_frequent_itemsets(open_records(spark, data_dir).diagnoses)
