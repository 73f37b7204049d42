"""Edge-case tests for the clinical analyses, with manually calculated expected results."""

from datetime import date, datetime

import pytest

from carestrata import feeds
from carestrata.clinical import cohorts, conditions, labs, medications, patients
from carestrata.clinical.cleaning import ALPHA_CLEANER
from carestrata.clinical.history import build_patient_history
from carestrata.clinical.identity import build_identity_clusters
from tests.support import AS_OF, assert_same_rows, day, create_feed_df, table


@pytest.fixture
def ranges(spark):
    rows = [("hba1c", "%", 4.0, 5.6, 3.0, 14.0), ("half", None, 1.0, None, None, 9.0)]
    return table(spark, feeds.LAB_RANGES.schema, rows)


def create_lab_df(spark, rows):
    """Create a lab results DataFrame from (patient ID, test name, value, day offset) tuples."""
    schema = "ingest_seq long, patient_id string, test_name string, test_value double, collection_date date"
    return table(
        spark, schema, [(seq, *row[:3], day(row[3])) for seq, row in enumerate(rows)]
    )


def create_order_df(spark, rows):
    """Create a DataFrame of one patient's medication orders from (ID, drug, start day, end day, status) tuples."""
    schema = (
        "ingest_seq long, patient_id string, medication_id string, medication_name string, start_date date,"
        " end_date date, status string"
    )
    orders = [
        ("p", key, drug, day(start), day(end), status)
        for key, drug, start, end, status in rows
    ]
    return table(spark, schema, [(seq, *order) for seq, order in enumerate(orders)])


def create_patient_df(spark, rows):
    return patients.union_sites([table(spark, patients.PATIENT_SCHEMA, rows)], AS_OF)


def create_diagnosis_df(spark, rows):
    return table(spark, "patient_id string, icd10_code string", rows)


def test_age_bands_include_lower_bound_and_exclude_upper_bound(spark):
    rows = [(age, "F", "ALPHA") for age in (-1, 17.9, 18, 119.9, 120)]
    patients_df = table(spark, "age_years double, sex string, site_id string", rows)
    bands_df = (
        patients.summarize_population(patients_df)
        .filter("metric = 'age_bin_count'")
        .select("group", "value")
    )
    nonempty_bands = ("0-17", "18-34", "80+")
    assert dict(bands_df.collect()) == {
        f"age_{band}": int(band in nonempty_bands) for band in patients.AGE_BANDS
    }


def test_zero_slope_is_improving_and_single_reading_has_no_trend(spark):
    series = {"rising": [6.0, 7.0, 8.0], "flat": [5.3, 7.9, 5.3], "once": [6.0]}
    rows = [
        (patient_id, "hba1c", value, i**3)
        for patient_id, values in series.items()
        for i, value in enumerate(values)
    ]
    trends_df = labs.compute_patient_trends(create_lab_df(spark, rows[::-1]))
    expected = [("rising", 1.0, "worsening"), ("flat", 0.0, "improving")]
    assert_same_rows(trends_df.select("patient_id", "slope", "trend"), expected)


def test_union_trend_counts_defaults_to_zero_when_no_trends_exist(spark, ranges):
    labs_df = create_lab_df(spark, [("p", "hba1c", 5.0, 1)])
    combined_df = labs.union_trend_counts(
        labs.compute_value_statistics(labs_df, ranges), labs.count_trends(labs_df)
    )
    assert_same_rows(
        combined_df.select("row_kind", "patients_worsening", "patients_improving"),
        [("statistics", 0, 0)],
    )


def test_acute_rise_uses_exact_threshold_and_seven_day_lookback(spark):
    rows = [
        ("p", 0.8, 1),
        ("p", 5.0, 1),
        ("p", 1.2, 8),
        ("p", 1.19, 8),
        ("q", 0.5, 1),
        ("q", 3.0, 9),
    ]
    rises_df = labs.detect_acute_rises(
        create_lab_df(
            spark,
            [
                (patient_id, "creatinine", value, offset)
                for patient_id, value, offset in rows
            ],
        )
    )
    assert_same_rows(
        rises_df.select("patient_id", "test_value", "baseline_value"), [("p", 1.2, 0.8)]
    )


def test_conditions_count_once_per_patient(spark):
    rows = [
        (f"p{n}", code) for n in range(5) for code in ("A01", "A01.5", "B02", "C03")
    ]
    diagnoses_df = create_diagnosis_df(
        spark, [*rows, ("q", "A01"), ("q", "D04"), ("r", "junk"), (None, "B02")]
    )
    assert_same_rows(
        conditions.find_comorbidity_pairs(diagnoses_df),
        [
            ("A01", "B02", 5, 6, 5, 1.0),
            ("A01", "C03", 5, 6, 5, 1.0),
            ("B02", "C03", 5, 5, 5, 1.2),
        ],
    )
    itemsets = dict(
        conditions.find_frequent_itemsets(diagnoses_df)
        .select("categories", "patient_count")
        .collect()
    )
    assert itemsets == {"A01": 6} | dict.fromkeys(
        ["B02", "C03", "A01,B02", "A01,C03", "B02,C03", "A01,B02,C03"], 5
    )


def test_high_risk_cohort_requires_both_criteria_and_is_sorted_by_risk(spark):
    peak_hba1c = {
        "on the line": 7.0,
        "twice": 7.01,
        "orphan": 9.125,
        "padded": 9.0,
        None: 9.0,
    }
    calls = [
        (patient_id, "v", "Pathogenic") for patient_id in ("on the line", "twice", None)
    ]
    calls += [("orphan", None, "Likely Pathogenic"), ("padded", "v", " Pathogenic")]
    cohort_df = cohorts.build_high_risk_cohort(
        create_lab_df(
            spark,
            [
                (patient_id, "hba1c", value, None)
                for patient_id, value in peak_hba1c.items()
            ],
        ),
        table(
            spark,
            "patient_id string, variant_id string, clinical_significance string",
            calls,
        ),
        create_patient_df(
            spark,
            [{"patient_id": "twice", "site_id": site} for site in ("BETA", "ALPHA")],
        ),
    )
    assert [tuple(row) for row in cohort_df.drop("sex", "age_years").collect()] == [
        ("orphan", 9.12, 0, True, None),
        ("twice", 7.01, 1, False, "ALPHA"),
        ("twice", 7.01, 1, False, "BETA"),
    ]


def test_merges_refills_into_drug_episodes(spark):
    intervals = [
        ("x", 1, 10),
        ("X", 2, 3),
        ("x", 11, 12),
        ("x", 14, None),
        ("y", 12, 20),
        ("", 1, 9),
    ]
    orders_df = create_order_df(
        spark, [("id", *interval, "completed") for interval in intervals]
    )
    assert_same_rows(
        medications.build_drug_episodes(orders_df).drop("patient_id"),
        [
            ("x", day(1), day(12), 12, 3, None),
            ("x", day(14), day(14), 1, 1, 1),
            ("y", day(12), day(20), 9, 1, None),
        ],
    )
    assert_same_rows(
        medications.summarize_polypharmacy(orders_df), [("p", 2, 2, day(12), 2)]
    )


def test_care_episodes_split_on_gaps_over_thirty_days(spark):
    rows = [
        ("lab_results", 1),
        ("diagnoses", 31),
        ("diagnoses", 31),
        ("medications", 62),
        ("diagnoses", None),
    ]
    events_df = table(
        spark,
        "patient_id string, table_name string, event_date date",
        [("p", t, day(n)) for t, n in rows],
    )
    expected = [("p", 1, day(1), day(31), 3, 2), ("p", 2, day(62), day(62), 1, 1)]
    assert_same_rows(patients.build_care_episodes(events_df), expected)


def test_history_drops_consecutive_duplicates_but_keeps_reverted_values(spark):
    updates = [
        ("p", "East"),
        ("p ", " East"),
        ("p", None),
        ("p", "East"),
        (None, "West"),
    ]
    rows = [
        {
            "patient_id": patient_id,
            "site": site,
            "received_at": datetime(2024, 1, day_of_month),
        }
        for day_of_month, (patient_id, site) in enumerate(updates, 1)
    ]
    history_df = build_patient_history(
        ALPHA_CLEANER.standardise(create_feed_df(spark, feeds.ALPHA_PATIENTS, rows))
    )
    assert_same_rows(
        history_df.selectExpr(
            "version_no", "site", "day(valid_from)", "day(valid_to)", "is_current"
        ),
        [(1, "East", 1, 3, False), (2, None, 3, 4, False), (3, "East", 4, None, True)],
    )


def test_identity_clusters_link_transitively_and_ignore_placeholders(spark):
    # Synthetic patients and contact details.
    demographics = {"first_name": "Ada", "last_name": "Quill", "date_of_birth": day(1)}
    rows = [
        {"patient_id": "d", "contact_phone": "(000) 111"},
        {"patient_id": "c", "contact_phone": "000-111"},
        {"patient_id": "c", "contact_email": "ADA@example.test"},
        {"patient_id": "b", "contact_email": "ada@example.test", **demographics},
        {"patient_id": "a", **demographics, "first_name": "ADA"},
        {
            "patient_id": "e",
            **demographics,
            "first_name": "Ad",
            "last_name": "aQuill",
            "contact_phone": "none",
        },
        *[
            {"patient_id": f"desk{n}", "contact_phone": "000-999", "contact_email": ""}
            for n in range(21)
        ],
    ]
    singletons = [
        (patient_id, patient_id, 1)
        for patient_id in ("e", *[f"desk{n}" for n in range(21)])
    ]
    assert_same_rows(
        build_identity_clusters(create_patient_df(spark, rows)),
        [(patient_id, "a", 4) for patient_id in "abcd"] + singletons,
    )


def test_acute_rise_threshold_is_exact_at_any_magnitude(spark):
    pairs = {
        "large": (80000000.4, 120000000.6),
        "tiny": (8e-31, 1.2e-30),
        "short": (0.8, 1.1999999999999997),
    }
    pairs["huge"] = (4.367e21, 6.5505e21)
    rows = [
        (patient_id, "creatinine", value, i)
        for patient_id, values in pairs.items()
        for i, value in enumerate(values)
    ]
    assert_same_rows(
        labs.detect_acute_rises(create_lab_df(spark, rows)).select("patient_id"),
        [("large",), ("tiny",), ("huge",)],
    )
