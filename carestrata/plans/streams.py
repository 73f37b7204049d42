"""Backfills for the streaming jobs. Each replays stored data through its job, restarting once from the checkpoint."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata import feeds
from carestrata.plans.context import open_records, output_folder
from carestrata.sources.tables import TableFolder
from carestrata.streaming.intake import FileIntake
from carestrata.streaming.labs import CriticalLabAlerts, DailyLabCounts
from carestrata.streaming.views import (
    HighRiskCohort,
    MedicationConflicts,
    RefinedDiagnoses,
)

CUTOFF_DATES = (date(2025, 1, 1),)


def stream_critical_lab_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per critical lab result as it arrives, deduplicating redeliveries."""
    tables = TableFolder(spark, data_dir)
    job = CriticalLabAlerts(
        spark, output_folder(spark, output_dir), tables.lookup(feeds.LAB_RANGES)
    )
    return job.backfill(tables.feed(feeds.LAB_RESULTS), stops=CUTOFF_DATES)


def stream_daily_lab_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each laboratory's daily volume, invalid values and late-arriving results."""
    job = DailyLabCounts(spark, output_folder(spark, output_dir))
    return job.backfill(
        TableFolder(spark, data_dir).feed(feeds.LAB_RESULTS), stops=CUTOFF_DATES
    )


def stream_refined_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the refined diagnosis table by cleaning and deduplicating new records and flagging orphans."""
    records = open_records(spark, data_dir)
    job = RefinedDiagnoses(spark, output_folder(spark, output_dir), records.patient_ids)
    return job.backfill(records.source.feed(feeds.DIAGNOSES), stops=CUTOFF_DATES)


def stream_high_risk_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the high-risk cohort from the lab result and variant call streams."""
    records = open_records(spark, data_dir)
    job = HighRiskCohort(spark, output_folder(spark, output_dir), records.patients)
    return job.backfill(
        records.source.feed(feeds.LAB_RESULTS),
        records.source.feed(feeds.VARIANTS),
        stops=CUTOFF_DATES,
    )


def stream_medication_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of conflicting medication orders, handling out-of-order arrivals."""
    job = MedicationConflicts(spark, output_folder(spark, output_dir))
    return job.backfill(
        TableFolder(spark, data_dir).feed(feeds.MEDICATIONS), stops=CUTOFF_DATES
    )


def stream_inbound_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest inbound files as they arrive: validate each once, stage or quarantine it, and record it in a ledger."""
    job = FileIntake(spark, output_folder(spark, output_dir))
    return job.backfill(
        TableFolder(spark, data_dir).inbound_files(), stops=CUTOFF_DATES
    )
