"""Jobs that classify clinical notes by keyword."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import notes
from carestrata.clinical.patients import flag_orphans
from carestrata.plans.context import open_records, output_zone

log = logging.getLogger(__name__)


def classified_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each note's title to a standard category, write the classified notes, and log the accuracy."""
    records = open_records(spark, data_dir)
    classified = notes.classify(flag_orphans(records.notes, records.patient_ids))
    stored_notes = output_zone(spark, output_dir, "consumption").write(
        "classified_notes", classified
    )
    log.info("Accuracy of the keyword classifier: %s", notes.accuracy(stored_notes))
    return stored_notes


def note_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword classifier's confusion matrix and overall accuracy against the manual labels."""
    return notes.confusion(notes.classify(open_records(spark, data_dir).notes))
