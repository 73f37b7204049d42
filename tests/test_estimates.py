"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import defaultdict
from carestrata.clinical.labs import estimate_quantiles
from carestrata.plans.diagnoses import approx_chapter_patients
from carestrata.plans.labs import approx_lab_quantiles
from tests.support import assert_same_rows, day, fetch_sql_records, table


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_tables):
    samples = defaultdict(list)
    for row in fetch_sql_records(medium_tables, "clean_lab_results"):
        if row["test_name"] and row["test_value"]:
            samples[row["test_name"], "all"].append(row["test_value"])
            if row["collection_date"]:
                samples[row["test_name"], str(row["collection_date"].year)].append(
                    row["test_value"]
                )
    approx_rows = approx_lab_quantiles(spark, medium_tables).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(samples)
    for test_name, period, count, *estimates in approx_rows:
        values = sorted(samples[test_name, period])
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], estimates):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_patient_counts_are_within_five_percent(spark, medium_tables):
    chapters = {
        row["ingest_seq"]: row["chapter"]
        for row in fetch_sql_records(medium_tables, "diagnosis_chapters")
    }
    patient_ids = defaultdict(list)
    for row in fetch_sql_records(medium_tables, "clean_diagnoses"):
        if row["patient_id"] is not None and row["diagnosis_date"]:
            for period in (
                f"{row['diagnosis_date']:%Y-%m}",
                f"{row['diagnosis_date']:%Y}",
                "all",
            ):
                patient_ids[chapters[row["ingest_seq"]], period].append(
                    row["patient_id"]
                )
    approx_rows = approx_chapter_patients(spark, medium_tables).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(patient_ids)
    for chapter, period, count, estimate in approx_rows:
        distinct_count = len(set(patient_ids[chapter, period]))
        assert count == len(patient_ids[chapter, period])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_values_with_null_dates_count_only_in_all_time_period(spark):
    rows = [
        ("a", 1.0, day(1)),
        ("a", 9.0, None),
        ("a", None, day(400)),
        (None, 5.0, day(1)),
    ]
    quantiles_df = estimate_quantiles(
        table(spark, "test_name string, test_value double, collection_date date", rows)
    )
    expected = [("2024", 1, 1.0, 1.0), ("all", 2, 1.0, 9.0)]
    assert_same_rows(quantiles_df.select("period", "n_results", "p01", "p99"), expected)
