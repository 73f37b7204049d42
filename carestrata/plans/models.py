"""Model training and scoring jobs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.models import (
    diabetes,
    lab_outliers,
    lab_profiles,
    matching,
    note_categories,
    pathogenicity,
)
from carestrata.models.classifier import held_out_auc
from carestrata.plans.context import open_records

TEST_FROM = date(2025, 10, 1)
"""Start of the held-out test set (inclusive), so models are evaluated on records later than their training data."""

log = logging.getLogger(__name__)


def note_category_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a note classifier on the manual labels, and log its accuracy alongside the keyword baseline."""
    predictions = note_categories.predict_categories(
        open_records(spark, data_dir).notes, test_from
    )
    log.info(
        "Held-out accuracy of note categories: %s",
        note_categories.held_out_accuracy(predictions),
    )
    return predictions.drop("keyword_category")


def diabetic_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's risk of a diabetic-range HbA1c from their other records."""
    records = open_records(spark, data_dir)
    scores = diabetes.risk_scores(
        records.lab_results, records.diagnoses, records.patients
    )
    log.info(
        "Held-out area under the ROC curve of the risk score: %s",
        held_out_auc(scores, "risk_score"),
    )
    return scores


def variant_pathogenicity_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Score variant calls for pathogenicity with a model trained on labelled variants."""
    scores = pathogenicity.pathogenic_scores(
        open_records(spark, data_dir).variants, test_from
    )
    log.info(
        "Held-out area under the ROC curve of the variant score: %s",
        held_out_auc(scores, "pathogenic_score"),
    )
    return scores


def patient_lab_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five profiles by their typical values for the most common lab tests."""
    return lab_profiles.cluster_patients(open_records(spark, data_dir).lab_results)


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score registration pairs for record linkage, tolerating misspelt names, swapped dates and changed contacts."""
    return matching.match_scores(open_records(spark, data_dir).patients)


def learned_lab_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for non-critical lab results based on the patient's history and other tests."""
    records = open_records(spark, data_dir)
    return lab_outliers.anomaly_scores(records.lab_results, records.lab_ranges)
