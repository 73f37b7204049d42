"""The consumption zone: analytic tables and chart data, computed from the stored refined zone."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from carestrata import feeds
from carestrata.clinical import (
    anomalies,
    chapters,
    charts,
    cohorts,
    genomics,
    labs,
    notes,
    patients,
    records,
)
from carestrata.feeds import LookupSource
from carestrata.lake.manifest import record_manifest
from carestrata.lake.refined import PATIENTS
from carestrata.lake.zone import Zone
from carestrata.workspace import run_concurrently

ANALYTIC_TABLES = (
    "patient_summary",
    "lab_statistics",
    "diagnosis_frequency",
    "variant_hotspots",
    "high_risk_patients",
    "anomaly_flags",
    "classified_notes",
)
CHART_TABLES = (
    "age_histogram",
    "lab_density_histogram",
    "lab_kernel_density",
    "variant_scatter_grid",
    "high_risk_histograms",
    "quality_overview",
)
RECURRENT_LOCI = "recurrent_variant_loci"
SUMMARY_NAME = "summary.json"

log = logging.getLogger(__name__)


def build_consumption_zone(
    refined: Zone,
    lookups: LookupSource,
    counters_df: DataFrame,
    as_of: date,
    zone: Zone,
) -> None:
    """Overwrite all analytic and chart tables, then write the summary metrics and the zone's manifest."""
    zone.write("quality_overview", charts.quality_overview(counters_df))
    publish_tables(
        (*ANALYTIC_TABLES, *CHART_TABLES, RECURRENT_LOCI), refined, lookups, as_of, zone
    )


def publish_tables(
    tables: Collection[str],
    refined: Zone,
    lookups: LookupSource,
    as_of: date,
    zone: Zone,
) -> None:
    """Write the requested tables that derive from the refined zone, the high-risk cohort, summary and manifest."""

    def read_fact_table(table: records.FactTable) -> DataFrame:
        """Read a fact table, dropping unexpected columns that could collide with names used by an analysis."""
        df = refined.read(table.name)
        feed = table.cleaner.feed
        return df.select(
            *[name for name in df.columns if name in (*feed.schema.names, "patient_id")]
        )

    patients_df = refined.read(PATIENTS)
    labs_df = read_fact_table(records.LAB_FACTS)
    diagnoses_df = read_fact_table(records.DIAGNOSIS_FACTS)
    medications_df = read_fact_table(records.MEDICATION_FACTS)
    variants_df = read_fact_table(records.VARIANT_FACTS)
    ranges_df, genes_df, chapters_df = map(
        lookups.lookup, (feeds.LAB_RANGES, feeds.GENES, feeds.CHAPTERS)
    )

    def write_table(table: str, build: Callable[[], DataFrame]) -> None:
        zone.write(table, build())

    def write_cohort_tables() -> None:
        cohort_df = zone.write(
            "high_risk_patients",
            cohorts.build_high_risk_cohort(labs_df, variants_df, patients_df),
        )
        if "high_risk_histograms" in tables:
            zone.write("high_risk_histograms", charts.cohort_histograms(cohort_df))

    table_builders = {
        "lab_statistics": lambda: labs.join_trend_counts(
            labs.compute_value_statistics(labs_df, ranges_df),
            labs.count_trends(labs_df),
        ),
        "lab_kernel_density": lambda: charts.lab_density_curves(labs_df),
        "lab_density_histogram": lambda: charts.lab_histograms(labs_df, ranges_df),
        "anomaly_flags": lambda: anomalies.all_flags(
            patients=patients_df,
            labs=labs_df,
            diagnoses=diagnoses_df,
            medications=medications_df,
            variants=variants_df,
            ranges=ranges_df,
            genes=genes_df,
            as_of=as_of,
        ),
        "variant_hotspots": lambda: genomics.find_variant_hotspots(variants_df),
        "diagnosis_frequency": lambda: chapters.chapter_frequency(
            diagnoses_df, patients_df, chapters_df
        ),
        "age_histogram": lambda: charts.age_histogram(patients_df),
        "patient_summary": lambda: patients.summarize_population(patients_df),
        "classified_notes": lambda: notes.classify(
            refined.read(records.NOTE_FACTS.name)
        ),
        "variant_scatter_grid": lambda: charts.variant_grid(variants_df),
        RECURRENT_LOCI: lambda: genomics.find_recurrent_loci(variants_df),
    }
    jobs = [
        partial(write_table, table, build)
        for table, build in table_builders.items()
        if table in tables
    ]
    run_concurrently(zone.spark, [write_cohort_tables, *jobs])
    run_concurrently(
        zone.spark, [partial(_write_summary, zone), partial(record_manifest, zone)]
    )


def _write_summary(zone: Zone) -> None:
    summary = {
        "flags_per_anomaly_type": anomalies.flag_counts(zone.read("anomaly_flags")),
        "note_classifier_accuracy": notes.accuracy(zone.read("classified_notes")),
    }
    log.info("%s", json.dumps(summary))
    zone.storage.write_text(zone.path_of(SUMMARY_NAME), [json.dumps(summary, indent=2)])
