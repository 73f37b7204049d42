"""Test master patient records and treatment pathways against hand-calculated results."""

from datetime import date

from carestrata import feeds
from carestrata.clinical.master import with_person_id
from carestrata.plans.medications import diabetes_treatment_pathways
from carestrata.plans.patients import master_patient_merge
from tests.support import assert_same_rows, read_parquet_rows, table, write_tables


def make_registration_row(key, phone, admission_date, *demographics):
    fields = dict(
        zip(
            ["first_name", "last_name", "date_of_birth", "sex", "blood_group"],
            demographics,
        )
    )
    return feeds.ALPHA_PATIENTS, {
        "patient_id": key,
        "contact_phone": phone,
        "admission_dt": admission_date,
        **fields,
    }


def reading(key):
    return feeds.LAB_RESULTS, {
        "patient_ref": key,
        "test_name": "hba1c",
        "test_value": 8.0,
    }


def pathogenic_call(key):
    variant_fields = {
        "read_depth": "30",
        "allele_frequency": 0.5,
        "clinical_significance": "Pathogenic",
    }
    return feeds.VARIANTS, {"patient_ref": key, **variant_fields}


def test_master_merge_resolves_values_by_vote_and_combines_risk_across_ids(
    spark, tmp_path
):
    rows = [
        make_registration_row(
            "a", "1", "2024-01-01", "Ann", "Zed", "1900-01-01", None, "B"
        ),
        make_registration_row("b", "1", None, "Ann", "Abe", "1900-01-01", "?", "A"),
        make_registration_row(
            "c", "1", "2024-01-01", "Anne", " ", "1980-02-03", "f", "AB"
        ),
        make_registration_row("d", "2", None),
        make_registration_row("e", "2", None),
        make_registration_row("f", None, None, "Fay"),
        make_registration_row(None, "1", None, "Nobody"),
        (feeds.BETA_PATIENTS, {"patient_id": "d"}),
        *map(reading, ["a", "d", "orphan", None]),
        *map(pathogenic_call, ["c", "d"]),
    ]
    persons_df = master_patient_merge(
        spark, write_tables(tmp_path / "tables", rows), tmp_path
    )
    expected = [
        ("a", 3, "Ann", "Zed", date(1980, 2, 3), "F", "AB", 2, True, True),
        ("d", 2, *[None] * 5, 2, True, False),
        ("f", 1, "Fay", *[None] * 4, 0, False, False),
    ]
    assert_same_rows(persons_df, expected)
    assert_same_rows(
        read_parquet_rows(tmp_path / "master/person_index"), zip("abcdef", "aaaddf")
    )
    linked_rows = read_parquet_rows(
        tmp_path / "master/lab_results", "patient_id", "person_id"
    )
    assert_same_rows(
        linked_rows, [("a", "a"), ("d", "d"), ("orphan", None), (None, None)]
    )


def test_with_person_id_preserves_source_person_id_with_suffix(spark):
    facts_df, index_df = (
        table(spark, "patient_id string, person_id string", [("b", person_id)])
        for person_id in ("sent", "a")
    )
    assert with_person_id(facts_df, index_df).first().asDict() == {
        "patient_id": "b",
        "person_id": "a",
        "person_id_2": "sent",
    }


def test_pathways_count_medications_first_started_on_or_after_first_diagnosis(
    spark, tmp_path
):
    diagnoses = [
        ("p", "E11.9", 10),
        ("p", "e110", 20),
        ("q", "E11", 10),
        ("r", "I10", 1),
        (None, "E11", 1),
    ]
    orders = [
        ("p", "Before", 9),
        ("p", "before", 12),
        ("p", "B", 10),
        ("p", "a", 10),
        ("p", "A", 13),
        ("p", "c", 15),
    ]
    orders += [("q", "a", 13), ("q", "b", 13), ("r", "a", 5), (None, "a", 5)]

    def make_feed_rows(feed, columns, records):
        return [
            (feed, dict(zip(["patient_id", *columns], [*values, f"2024-01-{day}"])))
            for *values, day in records
        ]

    rows = make_feed_rows(feeds.DIAGNOSES, ["icd10_code", "diagnosis_date"], diagnoses)
    rows += make_feed_rows(feeds.MEDICATIONS, ["medication_name", "start_date"], orders)
    pathways_df = diabetes_treatment_pathways(spark, write_tables(tmp_path, rows))
    assert_same_rows(
        pathways_df, [("a + b", 1, 2, 1, 1.5), ("a + b > c", 2, 1, 1, 5.0)]
    )
