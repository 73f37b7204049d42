"""Jobs that analyse lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import labs
from carestrata.feeds import SEQ
from carestrata.plans.context import open_records
from carestrata.workspace import materialize


def lab_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value statistics, out-of-range counts and patient trend counts per test."""
    return labs.join_trend_counts(*_values_and_trends(spark, data_dir))


def lab_statistics_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab statistics with the trend counts appended as extra rows."""
    return labs.union_trend_counts(*_values_and_trends(spark, data_dir))


def _values_and_trends(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = open_records(spark, data_dir)
    measurements = materialize(
        records.measurements(dated_tests=labs.TREND_TESTS), "lab-measurements"
    )
    return labs.compute_value_statistics(
        measurements, records.lab_ranges
    ), labs.count_trends(measurements)


def lab_patient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each patient's HbA1c and creatinine are worsening or improving across visits."""
    return labs.compute_patient_trends(
        open_records(spark, data_dir).results_of(*labs.TREND_TESTS)
    )


def lab_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each lab result as normal, low, high or critical."""
    records = open_records(spark, data_dir)
    return labs.with_range_flags(records.lab_results, records.lab_ranges).select(
        SEQ,
        "patient_id",
        "test_name",
        "test_value",
        "normal_low",
        "normal_high",
        "range_flag",
    )


def lab_visit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the results per patient and test, and add the previous and first result to each row."""
    return labs.with_visit_sequence(open_records(spark, data_dir).lab_results)


def lab_abnormal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, patient counts and abnormal rates by test, laboratory and month, with subtotals."""
    records = open_records(spark, data_dir)
    return labs.build_abnormal_rate_rollup(records.lab_results, records.lab_ranges)


def lab_unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find laboratories that report a test in a different unit from its reference ranges."""
    records = open_records(spark, data_dir)
    return labs.count_unit_mismatches(records.lab_results, records.lab_ranges)


def inpatient_stay_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of stay and lab result counts for each inpatient stay."""
    records = open_records(spark, data_dir)
    return labs.count_results_per_stay(
        records.patients, records.lab_results, records.lab_ranges
    )


def creatinine_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect acute creatinine rises relative to the patient's results from the preceding week."""
    return labs.detect_acute_rises(
        open_records(spark, data_dir).results_of(labs.CREATININE)
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's quantiles per year and overall, in one pass."""
    return labs.estimate_quantiles(open_records(spark, data_dir).lab_results)
