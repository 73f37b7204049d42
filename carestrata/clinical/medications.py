"""Analyses of medication orders: overlaps, treatment episodes and on-treatment lab results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from carestrata.clinical.cohorts import with_latest_hba1c
from carestrata.clinical.labs import (
    has_range,
    is_out_of_range,
    readings,
    with_reference_ranges,
)
from carestrata.feeds import SEQ
from carestrata.functions.nulls import not_null
from carestrata.operators.joins import join_periods
from carestrata.operators.periods import (
    concurrency_steps,
    count_overlaps,
    number_episodes,
)

# Lowercase statuses of orders that are still being administered.
ACTIVE_STATUSES = ("active", "ongoing")

# Windows for pre- and post-treatment readings, as day offsets from the drug's start date.
RESPONSE_WINDOWS = {"baseline": (-180, 0), "follow_up": (30, 365)}

_PATIENT_DRUG_KEY = ["patient_id", "drug"]


def is_active() -> Column:
    return lower("status").isin(*ACTIVE_STATUSES)


def get_valid_drug_orders(medications: DataFrame) -> DataFrame:
    """Return orders with a patient id, start date and medication name, adding the lowercased name as ``drug``."""
    return (
        medications.filter(not_null("patient_id", "start_date"))
        .filter(col("medication_name") != "")
        .withColumn("drug", lower("medication_name"))
    )


def count_overlapping_orders(medications: DataFrame) -> DataFrame:
    """Return active orders that overlap others for the same patient and drug, including nested and open-ended ones."""
    orders = get_valid_drug_orders(medications.filter(is_active()))
    return (
        count_overlaps(orders, _PATIENT_DRUG_KEY, "start_date", "end_date")
        .filter(col("overlap_count") > 0)
        .select(SEQ, "medication_id", "patient_id", "drug", "overlap_count")
    )


def build_drug_episodes(medications: DataFrame) -> DataFrame:
    """Merge orders into continuous coverage episodes per patient and drug, and compute the gaps between them.

    An order with no end date covers only its start date.
    """
    daily_orders = (
        get_valid_drug_orders(medications)
        .groupBy(*_PATIENT_DRUG_KEY, "start_date")
        .agg(
            F.max(coalesce("end_date", "start_date")).alias("end_date"),
            count("*").alias("orders"),
        )
    )
    return (
        number_episodes(
            daily_orders, _PATIENT_DRUG_KEY, "start_date", "end_date", max_step=1
        )
        .groupBy(*_PATIENT_DRUG_KEY, "episode_no")
        .agg(
            F.min("start_date").alias("episode_start"),
            F.max("end_date").alias("episode_end"),
            (datediff(F.max("end_date"), F.min("start_date")) + 1).alias(
                "covered_days"
            ),
            F.sum("orders").alias("order_count"),
            (F.max("days_since_episode") - 1).alias("gap_days"),
        )
        .drop("episode_no")
    )


def summarize_polypharmacy(medications: DataFrame) -> DataFrame:
    """Compute each patient's distinct drug count, peak concurrent drug count and days on two or more drugs."""
    episodes = build_drug_episodes(medications)
    concurrent_drugs = col("running")
    concurrency_stats = (
        concurrency_steps(episodes, ["patient_id"], "episode_start", "episode_end")
        .groupBy("patient_id")
        .agg(
            F.max(concurrent_drugs).cast("int").alias("peak_drugs"),
            min_by("day", struct(-concurrent_drugs, "day")).alias("peak_date"),
            F.sum(when(concurrent_drugs >= 2, col("days")).otherwise(0)).alias(
                "multi_drug_days"
            ),
        )
    )
    first_episode_count = count_if(isnull("gap_days"))
    return (
        episodes.groupBy("patient_id")
        .agg(first_episode_count.cast("int").alias("drug_count"))
        .join(concurrency_stats, "patient_id")
    )


def compute_hba1c_response(medications: DataFrame, labs: DataFrame) -> DataFrame:
    """Compute mean HbA1c before and after first use of each drug, for patients with readings in both windows."""
    start_date = col("start_date")
    windows = array(
        *[
            struct(
                lit(phase).alias("phase"),
                (start_date + start_offset).alias("opens"),
                (start_date + end_offset).alias("closes"),
            )
            for phase, (start_offset, end_offset) in RESPONSE_WINDOWS.items()
        ]
    )
    patient_drug_windows = (
        get_valid_drug_orders(medications)
        .groupBy(*_PATIENT_DRUG_KEY)
        .agg(F.min(start_date).alias("start_date"))
        .select(*_PATIENT_DRUG_KEY, inline(windows))
    )
    hba1c_by_phase = {
        phase: when(col("phase") == phase, col("hba1c_value"))
        for phase in RESPONSE_WINDOWS
    }
    return (
        with_latest_hba1c(patient_drug_windows, labs, "closes")
        .filter(col("hba1c_date") >= col("opens"))
        .groupBy(*_PATIENT_DRUG_KEY)
        .agg(*[F.max(value).alias(phase) for phase, value in hba1c_by_phase.items()])
        .filter(not_null(*RESPONSE_WINDOWS))
        .groupBy("drug")
        .agg(
            count("*").alias("patient_count"),
            avg("baseline").alias("mean_baseline"),
            avg("follow_up").alias("mean_follow_up"),
            count_if(col("follow_up") < col("baseline")).alias("improved_count"),
        )
    )


def summarize_critical_labs_by_drug(
    medications: DataFrame, labs: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Compute the rate of critical results collected during treatment episodes, by drug and test."""
    daily_counts = (
        with_reference_ranges(
            readings(labs), ranges.filter(has_range("critical")), "inner"
        )
        .groupBy("patient_id", "collection_date", "test_name")
        .agg(
            count("*").alias("results"),
            count_if(is_out_of_range("critical")).alias("critical"),
        )
    )
    episodes = build_drug_episodes(medications).select(
        *_PATIENT_DRUG_KEY, "episode_start", "episode_end"
    )
    return (
        join_periods(
            daily_counts,
            episodes,
            ["patient_id"],
            "collection_date",
            "episode_start",
            "episode_end",
        )
        .groupBy("drug", "test_name")
        .agg(
            F.sum("results").alias("result_count"),
            F.sum("critical").alias("critical_count"),
            count_distinct(when(col("critical") > 0, col("patient_id"))).alias(
                "critical_patients"
            ),
        )
        .withColumn("critical_rate", col("critical_count") / col("result_count"))
    )
