"""Jobs that prepare chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.clinical import charts
from carestrata.clinical.cohorts import find_high_risk_patients
from carestrata.clinical.labs import HBA1C, get_most_frequent_tests
from carestrata.functions.nulls import not_null
from carestrata.plans.context import open_records


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of patient ages, with the mean and median."""
    return charts.age_histogram(open_records(spark, data_dir).patients)


def top_lab_tests(
    spark: SparkSession, data_dir: str, top: int = charts.CHARTED_TESTS
) -> DataFrame:
    """Return the top lab tests by non-null result count. The charts show these tests by default."""
    non_null_labs = open_records(spark, data_dir).lab_results.filter(
        not_null("test_name", "test_value")
    )
    return get_most_frequent_tests(non_null_labs.withColumn("weight", lit(1)), top)


def lab_density_histogram(
    spark: SparkSession, data_dir: str, tests: Sequence[str] | None = None
) -> DataFrame:
    """Compute density histograms with normal ranges for ``tests``, defaulting to the four most frequent."""
    records = open_records(spark, data_dir)
    return charts.lab_histograms(records.lab_results, records.lab_ranges, tests)


def lab_kernel_density(
    spark: SparkSession, data_dir: str, tests: Sequence[str] | None = None
) -> DataFrame:
    """Compute kernel density estimates for ``tests``, defaulting to the four most frequent."""
    return charts.lab_density_curves(open_records(spark, data_dir).lab_results, tests)


def variant_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of allele frequency against read depth for each significance class."""
    return charts.variant_grid(open_records(spark, data_dir).variants)


def high_risk_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of peak HbA1c and pathogenic variant burden for the high-risk cohort."""
    records = open_records(spark, data_dir)
    return charts.cohort_histograms(
        find_high_risk_patients(
            records.results_of(HBA1C), records.variants, records.patients
        )
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the input row, output row, duplicate and null counts for each feed."""
    return charts.quality_overview(open_records(spark, data_dir).quality_counters)
