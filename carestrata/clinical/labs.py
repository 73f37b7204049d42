"""Analyses of cleaned lab results: ranges, statistics, trends and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bit_count,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    isnan,
    isnotnull,
    lit,
    lpad,
    percentile_approx,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from carestrata.feeds import SEQ
from carestrata.functions.exact import written_sum
from carestrata.functions.nulls import not_null
from carestrata.functions.numbers import percent, round_statistic
from carestrata.functions.text import normalize_text
from carestrata.operators.joins import join_lookup, join_skewed
from carestrata.operators.reshape import union_all
from carestrata.operators.selection import exact_quantiles
from carestrata.operators.sequences import Ordering, linear_trend, with_sequence
from carestrata.workspace import materialize

HBA1C = "hba1c"
CREATININE = "creatinine"

TREND_TESTS = (HBA1C, CREATININE)
"""Markers of diabetes and kidney function. For both, a rising value indicates deterioration."""

VISIT_ORDER = Ordering(keys=("patient_id", "test_name"), by=("collection_date",))
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
ESTIMATED_QUANTILES = {
    "p01": 0.01,
    "p25": 0.25,
    "median": 0.5,
    "p75": 0.75,
    "p99": 0.99,
}

_TREND_COUNTS = ["patients_worsening", "patients_improving"]


def readings(labs: DataFrame, *tests: str) -> DataFrame:
    """Return results with a non-null patient, test, value and collection date, optionally filtered to ``tests``."""
    valid_results = labs.filter(
        not_null("patient_id", "test_name", "test_value", "collection_date")
    )
    return (
        valid_results.filter(col("test_name").isin(*tests)) if tests else valid_results
    )


def with_reference_ranges(
    labs: DataFrame, ranges: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the unit and the normal and critical bounds of each row's test."""
    return join_lookup(labs, ranges, ["test_name"], how)


def has_range(range_type: str) -> Column:
    """Check whether both bounds of the ``normal`` or ``critical`` range are non-null."""
    return isnotnull(f"{range_type}_low") & isnotnull(f"{range_type}_high")


def is_out_of_range(range_type: str, value: str = "test_value") -> Column:
    """Check whether a value is outside the ``normal`` or ``critical`` range. Range bounds are inclusive."""
    return has_range(range_type) & ~col(value).between(
        col(f"{range_type}_low"), col(f"{range_type}_high")
    )


def filter_critical_results(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return results outside their test's critical range, including the columns of ``ranges``."""
    return with_reference_ranges(labs, ranges, "inner").filter(
        is_out_of_range("critical")
    )


def with_range_flags(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the reference ranges and a ``range_flag`` that classifies each value against them."""
    value = col("test_value")
    flag = (
        when(value.isNull(), "no_value")
        .when(
            is_out_of_range("critical"),
            when(value < col("critical_low"), "critical_low").otherwise(
                "critical_high"
            ),
        )
        .when(
            is_out_of_range("normal"),
            when(value < col("normal_low"), "low").otherwise("high"),
        )
        .when(has_range("normal"), "normal")
        .otherwise("no_range")
    )
    return with_reference_ranges(labs, ranges).withColumn("range_flag", flag)


def get_most_frequent_tests(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tests by ``value_count``, the sum of the pre-aggregated counts in ``weight``."""
    return (
        counts.groupBy("test_name")
        .agg(F.sum("weight").alias("value_count"))
        .orderBy(desc("value_count"), "test_name")
        .limit(top_n)
    )


def compute_value_statistics(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, exact quartiles and out-of-range counts for each test."""
    valid_results = labs.filter(
        not_null("test_name", "test_value") & ~isnan("test_value")
    )
    test_stats = (
        with_reference_ranges(valid_results, ranges)
        .groupBy("test_name")
        .agg(
            count("*").alias("n_results"),
            avg("test_value").alias("mean"),
            stddev_samp("test_value").alias("std"),
            F.max("normal_low").alias("normal_low"),
            F.max("normal_high").alias("normal_high"),
            count_if(is_out_of_range("normal")).alias("out_of_range_count"),
            count_if(is_out_of_range("critical")).alias("critical_flag_count"),
        )
    )
    return test_stats.join(
        exact_quantiles(valid_results, ["test_name"], "test_value", QUARTILES),
        "test_name",
    ).select(
        "test_name",
        "n_results",
        *[
            round_statistic(col(name), 4).alias(name)
            for name in ("mean", "median", "std", "p25", "p75")
        ],
        "normal_low",
        "normal_high",
        "out_of_range_count",
        "critical_flag_count",
        percent(col("out_of_range_count"), col("n_results")).alias("pct_out_of_range"),
    )


def compute_patient_trends(
    labs: DataFrame, tests: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Compute the per-visit slope and trend direction for each patient and test with at least two readings.

    A flat series counts as improving.
    """
    return (
        linear_trend(readings(labs, *tests), VISIT_ORDER, "test_value")
        .filter(col("n") >= 2)
        .select(
            "patient_id",
            "test_name",
            col("n").alias("n_visits"),
            bround("first_value", 4).alias("first_value"),
            bround("last_value", 4).alias("last_value"),
            round_statistic(col("slope"), 6).alias("slope"),
            when(col("slope") > 0, "worsening").otherwise("improving").alias("trend"),
        )
    )


def count_trends(labs: DataFrame) -> DataFrame:
    """Count worsening and improving patients for each test with trends."""
    return (
        compute_patient_trends(labs)
        .groupBy("test_name")
        .agg(
            count_if(col("trend") == "worsening").alias("patients_worsening"),
            count_if(col("trend") == "improving").alias("patients_improving"),
        )
    )


def join_trend_counts(value_stats: DataFrame, trend_counts: DataFrame) -> DataFrame:
    """Left-join the ``compute_value_statistics`` and ``count_trends`` outputs into one row per test."""
    return value_stats.join(trend_counts, "test_name", "left").fillna(0, _TREND_COUNTS)


def union_trend_counts(value_stats: DataFrame, trend_counts: DataFrame) -> DataFrame:
    """Union the ``compute_value_statistics`` and ``count_trends`` outputs, for consumers that expect this layout.

    If there are no trend rows, the two counts on the statistics rows are 0 instead of null.
    """
    dfs_by_kind = {"statistics": value_stats, "trend": trend_counts}
    combined = union_all(
        df.select(lit(kind).alias("row_kind"), "*") for kind, df in dfs_by_kind.items()
    )
    combined = materialize(combined, "stacked-statistics")
    return (
        combined.fillna(0, _TREND_COUNTS)
        if combined.filter(col("row_kind") == "trend").isEmpty()
        else combined
    )


def with_visit_sequence(labs: DataFrame) -> DataFrame:
    """Number readings per patient and test, adding the baseline value, previous value and days between visits."""
    visits = readings(labs).select(
        SEQ, "patient_id", "test_name", "collection_date", "test_value"
    )
    return with_sequence(
        visits, VISIT_ORDER, carry=["test_value", "collection_date"]
    ).select(
        *visits.columns,
        col("position").alias("visit_no"),
        col("first.test_value").alias("baseline_value"),
        col("previous.test_value").alias("previous_value"),
        datediff("collection_date", "previous.collection_date").alias(
            "days_since_previous"
        ),
    )


def detect_acute_rises(
    labs: DataFrame,
    test: str = CREATININE,
    factor: Decimal = Decimal("1.5"),
    lookback_days: int = 7,
) -> DataFrame:
    """Return readings at least ``factor`` times the patient's minimum over the preceding ``lookback_days`` days.

    The defaults are the KDIGO criterion for acute kidney injury. The window runs over each patient's daily
    minimums, so each window partition has at most one row per day.
    """
    test_readings = readings(labs, test)
    patient_window = Window.partitionBy("patient_id").orderBy(
        unix_date("collection_date")
    )
    baselines = (
        test_readings.groupBy("patient_id", "collection_date")
        .agg(F.min("test_value").alias("low"), F.max("test_value").alias("high"))
        .withColumn(
            "baseline_value",
            F.min("low").over(patient_window.rangeBetween(-lookback_days, -1)),
        )
        .filter(_meets_ratio_threshold(col("high"), col("baseline_value"), factor))
    )
    value = col("test_value")
    baseline = col("baseline_value")
    return (
        join_skewed(test_readings, baselines, ["patient_id", "collection_date"])
        .filter(_meets_ratio_threshold(value, baseline, factor))
        .select(
            SEQ,
            "patient_id",
            "collection_date",
            value,
            baseline,
            (value / baseline).alias("rise_ratio"),
        )
    )


def _meets_ratio_threshold(value: Column, baseline: Column, factor: Decimal) -> Column:
    """Check whether ``value >= factor * baseline``, using exact decimal arithmetic near the threshold."""
    numerator, denominator = factor.as_integer_ratio()
    is_near_threshold = F.abs(try_divide(value, baseline) / float(factor) - 1) < 1e-12
    exact_comparison = written_sum((denominator, value), (-numerator, baseline)) >= 0
    return when(is_near_threshold, exact_comparison).otherwise(
        value >= baseline * float(factor)
    )


def build_abnormal_rate_rollup(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate result count, distinct patients and abnormal rate by test, laboratory and month, with subtotals.

    ``level`` is the number of those three dimensions that a row is grouped by.
    """
    dimensions = ["test_name", "site_name", "collection_month"]
    level = len(dimensions) - bit_count(grouping_id())
    return (
        with_reference_ranges(labs.filter(not_null("test_name", "test_value")), ranges)
        .select(
            "test_name",
            "site_name",
            trunc("collection_date", "month").alias("collection_month"),
            "patient_id",
            is_out_of_range("critical").alias("critical"),
            (is_out_of_range("critical") | is_out_of_range("normal")).alias("abnormal"),
        )
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            count("*").alias("result_count"),
            count_distinct("patient_id").alias("patient_count"),
            count_if("abnormal").alias("abnormal_count"),
            count_if("critical").alias("critical_count"),
        )
        .filter(col("result_count") > 0)
        .select(
            "level",
            *dimensions,
            "result_count",
            "patient_count",
            "abnormal_count",
            "critical_count",
        )
        .withColumn("abnormal_rate", col("abnormal_count") / col("result_count"))
    )


def count_unit_mismatches(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count results whose unit differs from the reference range's unit, by laboratory, test and reported unit."""
    site_test_window = Window.partitionBy("site_name", "test_name")
    return (
        with_reference_ranges(labs, ranges.filter(not_null("unit")), "inner")
        .groupBy(
            "site_name",
            "test_name",
            coalesce(normalize_text("test_unit"), lit("")).alias("reported_unit"),
            col("unit").alias("expected_unit"),
        )
        .agg(count("*").alias("result_count"))
        .withColumn(
            "share_of_results",
            col("result_count") / F.sum("result_count").over(site_test_window),
        )
        .filter(col("reported_unit") != normalize_text("expected_unit"))
    )


def count_results_per_stay(
    patients: DataFrame, labs: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return each hospital stay with its length and the counts of total and critical results collected during it."""
    daily_counts = (
        with_reference_ranges(
            labs.filter(not_null("patient_id", "collection_date")), ranges
        )
        .groupBy(col("patient_id").alias("tested_id"), "collection_date")
        .agg(
            count("*").alias("results"),
            count_if(is_out_of_range("critical")).alias("critical"),
        )
    )
    collection_date, admission_date, discharge_date = map(
        col, ("collection_date", "admission_dt", "discharge_dt")
    )
    return (
        patients.filter(not_null("patient_id", "admission_dt", "discharge_dt"))
        .join(
            daily_counts,
            (col("patient_id") == col("tested_id"))
            & collection_date.between(admission_date, discharge_date),
            "left",
        )
        .groupBy(
            "site_id",
            "patient_id",
            "site",
            datediff(discharge_date, admission_date).alias("stay_days"),
        )
        .agg(
            zeroifnull(F.sum("results")).alias("lab_count"),
            zeroifnull(F.sum("critical")).alias("critical_count"),
            F.min(
                when(col("critical") > 0, datediff(collection_date, admission_date))
            ).alias("days_to_first_critical"),
        )
    )


def estimate_quantiles(labs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each test's quantiles per year and overall, with a relative rank error of at most ``rank_error``.

    Runs in a single pass using mergeable sketches whose size is bounded regardless of cardinality.
    """
    periods = array_compact(
        array(lpad(year("collection_date").cast("string"), 4, "0"), lit("all"))
    )
    estimates = percentile_approx(
        "test_value", list(ESTIMATED_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        labs.filter(not_null("test_name", "test_value"))
        .withColumn("period", explode(periods))
        .groupBy("test_name", "period")
        .agg(
            count("*").alias("n_results"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ],
        )
    )
