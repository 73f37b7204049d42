"""Build the unified patient table, link it to fact tables, and compute patient and population summaries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bool_or,
    bround,
    coalesce,
    col,
    concat,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    percentile,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from carestrata.feeds import ALPHA_PATIENTS, ORPHAN_FLAG
from carestrata.functions.dates import years_until
from carestrata.functions.nulls import not_null
from carestrata.functions.numbers import round_statistic
from carestrata.functions.quoting import identifier, make_unique_name
from carestrata.operators.joins import join_skewed
from carestrata.operators.periods import number_episodes
from carestrata.operators.reshape import add_missing_columns, union_all

PATIENT_SCHEMA = StructType(
    [
        StructField(
            name, DateType() if name in ALPHA_PATIENTS.date_columns else StringType()
        )
        for name in (*ALPHA_PATIENTS.fields.names, "site_id")
    ]
)
"""The patient schema shared by all sites."""

PATIENT_KEY = ("site_id", "patient_id")

# Age bands, mapped to their inclusive lower and exclusive upper bounds.
AGE_BANDS = {
    "0-17": (0, 18),
    "18-34": (18, 35),
    "35-49": (35, 50),
    "50-64": (50, 65),
    "65-79": (65, 80),
    "80+": (80, 120),
}

RECORD_COUNT_COLUMNS = {
    "lab_results": "lab_count",
    "diagnoses": "diagnosis_count",
    "medications": "medication_count",
    "clinical_notes": "note_count",
    "genomics_reliable": "variant_count",
}

CARE_EPISODE_GAP_DAYS = 30


def union_sites(site_dfs: Iterable[DataFrame], as_of: date) -> DataFrame:
    """Conform each site's cleaned patients to the shared schema, union them and add ages as of ``as_of``.

    Sites issue their own ids, so records are not deduplicated across sites.
    """
    conformed = (
        add_missing_columns(df, PATIENT_SCHEMA).select(*PATIENT_SCHEMA.names)
        for df in site_dfs
    )
    return with_age(union_all(conformed), as_of)


def with_age(patients: DataFrame, as_of: date) -> DataFrame:
    """Add ``age_years`` and ``dob_missing``. Invalid ages are kept so that the anomaly rules can detect them."""
    return patients.withColumns(
        {
            "age_years": bround(years_until("date_of_birth", as_of), 1),
            "dob_missing": isnull("date_of_birth"),
        }
    )


def flag_orphans(
    facts: DataFrame, patients: DataFrame, flag: str = ORPHAN_FLAG
) -> DataFrame:
    """Flag fact rows that have no matching patient record.

    Some sites send results but no registrations, so these rows are valid and are kept. No rows are duplicated, even
    if a patient id appears at multiple sites.
    """
    match_column = make_unique_name("_known", facts.columns)
    known_ids = (
        patients.select("patient_id")
        .filter(not_null("patient_id"))
        .distinct()
        .withColumn(match_column, lit(True))
    )
    joined = join_skewed(facts, known_ids, ["patient_id"], "left")
    return joined.select(
        *map(identifier, facts.columns), isnull(match_column).alias(flag)
    )


def summarize_population(patients: DataFrame) -> DataFrame:
    """Return age statistics and counts by age band, sex and site, as rows of ``metric``, ``group`` and ``value``.

    Ages are rounded to one decimal place, which bounds the number of distinct values the exact ``percentile`` buffers.
    """
    age = col("age_years")
    count = col("patient_count")
    group_counts = (
        patients.groupingSets([[], ["sex"], ["site_id"]], "sex", "site_id")
        .agg(
            grouping("sex").alias("any_sex"),
            grouping("site_id").alias("any_site"),
            F.count("*").alias("patient_count"),
        )
        .withColumn(
            "patient_pct",
            100.0
            * count
            / F.sum(count).over(Window.partitionBy("any_sex", "any_site")),
        )
    )
    sex_group = concat(lit("sex_"), "sex")
    site_group = concat(lit("site_"), "site_id")
    sex_metrics = array(
        _metric_struct("patient_count", sex_group, count),
        _metric_struct("patient_pct", sex_group, group_counts.patient_pct),
    )
    site_metrics = array(_metric_struct("patient_count", site_group, count))
    group_summary = group_counts.select(
        inline(
            when(col("any_sex") == 0, sex_metrics).when(
                col("any_site") == 0, site_metrics
            )
        )
    )

    quartiles = percentile(age, [0.25, 0.5, 0.75])
    statistics = {
        "age_mean": avg(age),
        "age_median": quartiles[1],
        "age_std": stddev_samp(age),
        "age_min": F.min(age),
        "age_max": F.max(age),
        "age_p25": quartiles[0],
        "age_p75": quartiles[2],
    }
    age_metrics = [
        _metric_struct(metric, lit("all"), value)
        for metric, value in statistics.items()
    ] + [
        _metric_struct(
            "age_bin_count", lit(f"age_{band}"), count_if((age >= low) & (age < high))
        )
        for band, (low, high) in AGE_BANDS.items()
    ]
    age_summary = patients.agg(array(*age_metrics).alias("figures")).select(
        inline("figures")
    )
    return age_summary.unionByName(group_summary).withColumn(
        "value", round_statistic(col("value"), 2)
    )


def _metric_struct(metric: str, group: Column, value: Column) -> Column:
    return struct(
        lit(metric).alias("metric"),
        group.alias("group"),
        value.cast("double").alias("value"),
    )


def summarize_patient_records(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Return per-table record counts and the event date range for every patient id in either input.

    The tables are unioned and aggregated to avoid join fan-out.
    """
    registrations = patients.select("patient_id", lit("patients").alias("table_name"))
    table_name = col("table_name")
    return (
        union_all([events, registrations])
        .filter(not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            bool_or(table_name == "patients").alias("has_demographics"),
            *[
                count_if(table_name == name).alias(column)
                for name, column in RECORD_COUNT_COLUMNS.items()
            ],
            F.min("event_date").alias("first_event"),
            F.max("event_date").alias("last_event"),
        )
    )


def build_care_episodes(
    events: DataFrame, gap_days: int = CARE_EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize each patient's dated events, starting a new episode when events are more than ``gap_days`` apart."""
    domain_bit = coalesce(
        *[
            when(col("table_name") == name, 1 << bit)
            for bit, name in enumerate(RECORD_COUNT_COLUMNS)
        ]
    )
    daily_events = (
        events.filter(not_null("patient_id", "event_date"))
        .groupBy("patient_id", "event_date")
        .agg(F.count("*").alias("events"), bit_or(domain_bit).alias("domains"))
    )
    return (
        number_episodes(
            daily_events, ["patient_id"], "event_date", "event_date", max_step=gap_days
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("events").alias("event_count"),
            bit_count(bit_or("domains")).alias("domain_count"),
        )
    )
