"""Jobs that clean and link the feeds, and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import audits, cleaning
from carestrata.clinical.patients import flag_orphans
from carestrata.feeds import RECEIVED_AT
from carestrata.lake.quality import log_counters, publish_quality_report
from carestrata.operators.reshape import union_all
from carestrata.plans.context import open_records, output_zone
from carestrata.sources.tables import TableFolder


def clean_alpha_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the CSV patient feed: trim, deduplicate, parse dates, repair hospital stays and standardise sex."""
    return _clean_and_write_report(spark, data_dir, output_dir, cleaning.ALPHA_CLEANER)


def clean_beta_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested patient feed to the common schema and clean it."""
    return _clean_and_write_report(spark, data_dir, output_dir, cleaning.BETA_CLEANER)


def clean_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the lab feed: deduplicate, parse dates, null out impossible values and standardise test names."""
    return _clean_and_write_report(spark, data_dir, output_dir, cleaning.LAB_CLEANER)


def clean_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the diagnosis feed: trim, deduplicate, parse dates and standardise codes."""
    return _clean_and_write_report(
        spark, data_dir, output_dir, cleaning.DIAGNOSIS_CLEANER
    )


def clean_medications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the medication feed: trim, deduplicate, parse dates and repair inverted date ranges."""
    return _clean_and_write_report(
        spark, data_dir, output_dir, cleaning.MEDICATION_CLEANER
    )


def clean_clinical_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the note metadata feed: trim, deduplicate and parse dates."""
    return _clean_and_write_report(spark, data_dir, output_dir, cleaning.NOTE_CLEANER)


def clean_genomics_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep reliable variant calls: sufficient read depth, a valid allele frequency and a reported significance."""
    return _clean_and_write_report(
        spark, data_dir, output_dir, cleaning.VARIANT_CLEANER
    )


def _clean_and_write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cleaner: cleaning.Cleaner,
) -> DataFrame:
    cleaned = cleaner.clean_and_count(TableFolder(spark, data_dir).feed(cleaner.feed))
    table = output_zone(spark, output_dir, "cleaned").write(
        cleaner.feed.name, cleaned.rows
    )
    log_counters(cleaned.counters())
    return table


def rejected_variant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variant calls rejected by the reliability filter, with all rejection reasons."""
    cleaner = cleaning.VARIANT_CLEANER
    return cleaner.rejected(TableFolder(spark, data_dir).feed(cleaner.feed))


def unify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the sites' cleaned patients into one table, with age and a flag for missing birth dates."""
    return open_records(spark, data_dir).patients


def flag_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fact records with no matching patient demographics, without dropping or duplicating rows."""
    records = open_records(spark, data_dir)
    return flag_orphans(records.events.drop(RECEIVED_AT), records.patient_ids)


def orphan_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphan records by cause: a patient id that would match once normalized, or a missing registration."""
    records = open_records(spark, data_dir)
    return audits.orphan_causes(records.events, records.patient_ids)


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows read, kept, repaired and rejected in each feed, and publish the quality report."""
    counters = open_records(spark, data_dir).quality_counters
    return publish_quality_report(counters, output_zone(spark, output_dir, "quality"))


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row dropped by deduplication, and whether it contained changes that were lost."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        audits.dropped_repeats(tables.feed(cleaner.feed), cleaner)
        for cleaner in cleaning.CLEANERS
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats each feed uses, and how many dates are unparseable or ambiguous."""
    return audits.date_layouts(TableFolder(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the raw feeds: placeholder patient ids and frequent tests, codes, drugs and genes."""
    return audits.dominant_values(TableFolder(spark, data_dir)).withColumnRenamed(
        "value_count", "approx_count"
    )
