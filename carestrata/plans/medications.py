"""Jobs that analyse medication orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import medications, pathways
from carestrata.clinical.labs import HBA1C
from carestrata.plans.context import open_records


def medication_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active orders that overlap another order for the same patient and drug."""
    return medications.count_overlapping_orders(
        open_records(spark, data_dir).medications
    )


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge refills into continuous treatment episodes and report the gaps between episodes."""
    return medications.build_drug_episodes(open_records(spark, data_dir).medications)


def polypharmacy_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's peak number of concurrent drugs and duration of polypharmacy."""
    return medications.summarize_polypharmacy(open_records(spark, data_dir).medications)


def medication_hba1c_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patients' HbA1c before and after they first start each drug."""
    records = open_records(spark, data_dir)
    return medications.compute_hba1c_response(
        records.medications, records.results_of(HBA1C)
    )


def critical_labs_on_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for safety signals by measuring how often each test is critical during exposure to each drug."""
    records = open_records(spark, data_dir)
    return medications.summarize_critical_labs_by_drug(
        records.medications, records.lab_results, records.lab_ranges
    )


def diabetes_treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sequence and timing of drugs started after a patient's first type 2 diabetes diagnosis."""
    records = open_records(spark, data_dir)
    return pathways.build_pathway_tree(
        pathways.build_treatment_steps(
            records.type_2_diabetes_diagnoses, records.medications
        )
    )
