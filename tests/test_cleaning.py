"""Tests for cleaning rules and their data quality metrics, using rows that each violate a specific rule."""

from datetime import date, datetime

import pytest

from carestrata import feeds
from carestrata.clinical import cleaning
from carestrata.clinical.patients import PATIENT_SCHEMA, flag_orphans, union_sites
from tests.support import AS_OF, assert_same_rows, create_feed_df, table

NAN = float("nan")


def counters(cleaner, raw_df):
    """Return counters by name, asserting that single-pass ``clean_and_count`` matches ``clean`` and ``counters``."""
    counter_rows = cleaner.counters(raw_df).collect()
    single_pass_result = cleaner.clean_and_count(raw_df)
    assert_same_rows(single_pass_result.rows, cleaner.clean(raw_df).collect())
    assert_same_rows(single_pass_result.counters(), counter_rows)
    return {row.metric: row.value for row in counter_rows}


def test_cleans_and_deduplicates_csv_patients(spark):
    raw_df = create_feed_df(
        spark,
        feeds.ALPHA_PATIENTS,
        [
            {
                "patient_id": " a",
                "sex": " MALE\t",
                "admission_dt": "2024-01-05",
                "discharge_dt": "01/04/2024",
            },
            {
                "patient_id": "a ",
                "sex": None,
                "admission_dt": "2024-01-05",
                "discharge_dt": "2024-01-01",
            },
            {
                "patient_id": "A",
                "sex": "N/A",
                "admission_dt": "2024-01-05",
                "discharge_dt": " 05-01-2024",
                "site": " ",
            },
            {
                "patient_id": "NULL",
                "sex": " N/A",
                "discharge_dt": "2024-01-02",
                "site": " NA ",
            },
            {"patient_id": None},
        ],
    )
    assert_same_rows(
        cleaning.ALPHA_CLEANER.clean(raw_df).select(
            "patient_id", "sex", "discharge_dt", "site", "site_id"
        ),
        [
            ("a", "M", None, None, "ALPHA"),
            ("A", "Unknown", date(2024, 1, 5), "", "ALPHA"),
            (None, "Unknown", date(2024, 1, 2), "NA", "ALPHA"),
        ],
    )
    assert counters(cleaning.ALPHA_CLEANER, raw_df) == {
        "rows_in": 5,
        "rows_out": 3,
        "duplicates_removed": 2,
        "discharge_before_admission_nulled": 1,
        "nulls_handled": 1,
    }


def test_nested_patients_preserve_nulls_and_null_marker_strings(spark):
    rows = [
        {
            "patient_id": "b",
            "patient_name": {"given": " Ada ", "family": "None"},
            "encounter": {"facility": "East"},
        },
        {"patient_id": "c", "patient_name": None, "gender": "f"},
    ]
    cleaned_df = cleaning.BETA_CLEANER.clean(
        create_feed_df(spark, feeds.BETA_PATIENTS, rows)
    )
    assert cleaned_df.columns == ["ingest_seq", *PATIENT_SCHEMA.names]
    assert_same_rows(
        cleaned_df.select("first_name", "last_name", "sex", "site"),
        [("Ada", "None", "Unknown", "East"), (None, None, "F", None)],
    )


def test_invalid_lab_values_are_nulled_and_later_valid_duplicate_is_dropped(spark):
    rows = [
        ("1", -5.0),
        ("2", 0.0),
        ("3", None),
        ("4", NAN),
        ("5", 4.2),
        ("1", 9.0),
        ("1 ", 8.0),
    ]
    raw_df = create_feed_df(
        spark,
        feeds.LAB_RESULTS,
        [
            {"lab_result_id": key, "test_name": " HbA1c", "test_value": x}
            for key, x in rows
        ],
    )
    assert_same_rows(
        cleaning.LAB_CLEANER.clean(raw_df)
        .filter("test_name = 'hba1c'")
        .select("lab_result_id", "test_value"),
        [("1", None), ("2", None), ("3", None), ("4", None), ("5", 4.2), ("1 ", 8.0)],
    )
    metrics = counters(cleaning.LAB_CLEANER, raw_df)
    assert (metrics["negative_test_values_nulled"], metrics["nulls_handled"]) == (2, 4)


def test_variant_calls_are_retained_rejected_or_deduplicated(spark):
    calls = [
        ("kept", " 20.0 ", 1.0, " Benign"),
        ("shallow", "19", 0.5, "Benign"),
        ("zero", "30", 0.0, "Benign"),
        ("everything", "3", 1.01, "\t"),
        ("no depth", "NaN", 0.5, "Benign"),
        ("no frequency", "30", NAN, None),
        ("shallow", "99", 0.5, "Benign"),
    ]
    columns = ("variant_id", "read_depth", "allele_frequency", "clinical_significance")
    raw_df = create_feed_df(
        spark, feeds.VARIANTS, [dict(zip(columns, call)) for call in calls]
    )
    cleaner = cleaning.VARIANT_CLEANER
    assert_same_rows(
        cleaner.clean(raw_df).select(*columns), [("kept", 20.0, 1.0, " Benign")]
    )
    assert_same_rows(
        cleaner.rejected(raw_df).select("variant_id", *cleaner.faults()),
        [
            ("shallow", True, False, False, False),
            ("zero", False, True, False, False),
            ("everything", True, True, True, False),
            ("no depth", False, False, False, True),
            ("no frequency", False, False, True, True),
        ],
    )
    assert counters(cleaner, raw_df) == {
        "rows_in": 7,
        "rows_out": 1,
        "duplicates_removed": 1,
        "low_read_depth_filtered": 2,
        "invalid_allele_frequency_filtered": 2,
        "missing_clinical_significance_filtered": 2,
        "unreliable_calls_filtered": 5,
        "reliable_calls_retained": 1,
        "nulls_handled": 2,
    }


def test_typed_and_unknown_columns_are_accepted(spark):
    schema = (
        "ingest_seq long, variant_id string, patient_ref string, position long, read_depth long,"
        " allele_frequency string, clinical_significance string, sample_date timestamp_ntz"
    )
    raw_df = table(
        spark,
        schema,
        [(1, "v", "p", 77, 25, "0.5", "Benign", datetime(2024, 3, 4, 10))],
    )
    assert_same_rows(
        cleaning.VARIANT_CLEANER.clean(raw_df),
        [(1, "v", "p", 77, 25.0, 0.5, "Benign", date(2024, 3, 4))],
    )


@pytest.mark.parametrize(
    "cleaner", cleaning.CLEANERS, ids=lambda cleaner: cleaner.feed.name
)
def test_all_null_rows_deduplicate_to_one_record(spark, cleaner):
    metrics = counters(cleaner, create_feed_df(spark, cleaner.feed, [{}, {}, {}]))
    assert (metrics["rows_in"], metrics["duplicates_removed"]) == (3, 2)
    assert metrics["rows_out"] + metrics.get("unreliable_calls_filtered", 0) == 1


def test_union_sites_conforms_schemas_without_deduplicating(spark):
    north_df = table(
        spark,
        "patient_id string, date_of_birth date, ward int",
        [("p", date(2016, 4, 25), 7)],
    )
    south_df = table(spark, "sex string, patient_id string", [("F", "p")])
    unified_df = union_sites([north_df, south_df], AS_OF)
    assert unified_df.columns == [*PATIENT_SCHEMA.names, "age_years", "dob_missing"]
    assert_same_rows(
        unified_df.select("patient_id", "sex", "age_years", "dob_missing"),
        [("p", None, 10.0, False), ("p", "F", None, True)],
    )


def test_flag_orphans_does_not_drop_or_duplicate_rows(spark):
    facts = table(
        spark, "n int, patient_id string", [(1, "p"), (2, "P"), (3, None), (1, "p")]
    )
    patients = table(spark, "patient_id string", [("p",), ("p",), (None,)])
    assert_same_rows(
        flag_orphans(facts, patients),
        [(1, "p", False), (1, "p", False), (2, "P", True), (3, None, True)],
    )
