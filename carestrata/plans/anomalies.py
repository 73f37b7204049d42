"""Jobs that run the anomaly rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import anomalies
from carestrata.clinical.cleaning import LAB_CLEANER, VARIANT_CLEANER
from carestrata.clinical.labs import filter_critical_results
from carestrata.clinical.records import CleanRecords
from carestrata.plans.context import open_records, output_zone

log = logging.getLogger(__name__)


def anomaly_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five anomaly rules, write the flags to one table, and log the count per rule."""
    records = open_records(spark, data_dir)
    flags = anomalies.all_flags(
        patients=records.patients,
        labs=_critical_results(records),
        diagnoses=records.type_2_diabetes_diagnoses,
        medications=records.medications,
        variants=_misplaced_calls(records),
        ranges=records.lab_ranges,
        genes=records.genes,
        as_of=records.as_of,
    )
    flags_table = output_zone(spark, output_dir, "consumption").write(
        "anomaly_flags", flags
    )
    log.info("Flags per anomaly type: %s", anomalies.flag_counts(flags_table))
    return flags_table


def anomaly_impossible_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients born in the future or more than 130 years ago."""
    records = open_records(spark, data_dir)
    return anomalies.impossible_ages(records.patients, records.as_of)


def anomaly_age_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients under age ten with a type 2 diabetes diagnosis."""
    records = open_records(spark, data_dir)
    return anomalies.childhood_type_2_diabetes(
        records.patients, records.type_2_diabetes_diagnoses, records.as_of
    )


def anomaly_critical_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every lab result outside its test's critical range."""
    records = open_records(spark, data_dir)
    return anomalies.critical_labs(_critical_results(records), records.lab_ranges)


def anomaly_medication_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive active orders for the same patient and drug with overlapping periods."""
    return anomalies.conflicting_orders(open_records(spark, data_dir).medications)


def anomaly_chromosome_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reliable variant calls whose chromosome does not match their gene's reference chromosome."""
    records = open_records(spark, data_dir)
    return anomalies.chromosome_mismatches(_misplaced_calls(records), records.genes)


def _critical_results(records: CleanRecords) -> DataFrame:
    return records.selected(
        LAB_CLEANER, lambda labs: filter_critical_results(labs, records.lab_ranges)
    )


def _misplaced_calls(records: CleanRecords) -> DataFrame:
    return records.selected(
        VARIANT_CLEANER,
        lambda variants: anomalies.misplaced_calls(variants, records.genes),
    )
