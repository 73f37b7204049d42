"""End-to-end job tests that check small, edge-case raw inputs against hand-calculated results."""

import pytest

from carestrata import feeds
from carestrata.cli import get_jobs
from tests.support import assert_same_rows, day, write_tables

ALPHA = feeds.ALPHA_PATIENTS
BETA = feeds.BETA_PATIENTS
LOOKUPS = {
    feeds.LAB_RANGES: [
        ("hba1c", " % ", 4.0, 5.6, 3.0, 14.0),
        ("half", None, 1.0, None, None, 9.0),
    ],
    feeds.GENES: [
        ("A", None, ["skin", "skin", None, "bone"]),
        ("B", None, ["skin"]),
        ("C", None, ["eye"]),
    ],
    feeds.CHAPTERS: [
        (1, "B00-C39", "wide"),
        (2, "C30-C49", "overlapping"),
        (3, "P00-P8B", "lettered"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on (feed, row) pairs. Rows are numbered from 1 within each feed."""
    return lambda name, *rows, **options: get_jobs()[name](
        spark, write_tables(tmp_path, rows, LOOKUPS), **options
    )


def on(day_number):
    return None if day_number is None else str(day(day_number))


def make_alpha_patient_row(patient, **overrides):
    return ALPHA, {"patient_id": patient, **overrides}


def make_beta_patient_row(patient, **overrides):
    return BETA, {"patient_id": patient, **overrides}


def make_lab_row(patient, value, day_number=None, test="hba1c", **overrides):
    row = {
        "patient_ref": patient,
        "test_name": test,
        "test_value": value,
        "collection_date": on(day_number),
    }
    return feeds.LAB_RESULTS, row | overrides


def make_variant_row(patient, gene="A", label="Pathogenic", frequency=0.5, **overrides):
    row = {
        "patient_ref": patient,
        "gene": gene,
        "clinical_significance": label,
        "allele_frequency": frequency,
    }
    return feeds.VARIANTS, row | {"read_depth": "30"} | overrides


def make_diagnosis_row(patient, code, day_number=None, **overrides):
    return feeds.DIAGNOSES, {
        "patient_id": patient,
        "icd10_code": code,
        "diagnosis_date": on(day_number),
        **overrides,
    }


def order(patient, start_day, end_day, drug="x"):
    row = {
        "patient_id": patient,
        "medication_name": drug,
        "start_date": on(start_day),
        "end_date": on(end_day),
    }
    return feeds.MEDICATIONS, row | {"status": "active"}


def make_note_row(category, label, **overrides):
    return feeds.CLINICAL_NOTES, {
        "note_category": category,
        "expected_category": label,
        **overrides,
    }


def test_hotspots_break_ties_by_gene_and_count_only_non_null_variant_ids(run):
    top_gene_rows = [
        make_variant_row("p", "Z", frequency=0.1),
        make_variant_row("p", "Z", frequency=0.2),
    ]
    top_gene_rows += [make_variant_row(None, "Z", frequency=0.6, variant_id=None)]
    tied_rows = [make_variant_row("q", gene, "Likely Pathogenic") for gene in "EDCBA"]
    ignored_rows = [
        make_variant_row("q", "E", "Pathogenic "),
        make_variant_row("q", "E", "Benign"),
        make_variant_row("q", None),
        make_variant_row("r", None),
    ]
    assert [
        tuple(row)
        for row in run(
            "variant_hotspots", *top_gene_rows, *tied_rows, *ignored_rows
        ).collect()
    ] == [
        ("Z", 2, 0.3, 0.15, 0.4, 1),
        *[(gene, 1, 0.5, 0.5, 0.5, 1) for gene in "ABCD"],
    ]


def test_recurrent_loci_require_two_distinct_non_null_patients(run):
    def make_locus_row(position, patient, label="Pathogenic", frequency=0.5, alt="T"):
        mutation = {
            "chromosome": "chr1",
            "base_position": position,
            "ref_allele": "G",
            "alt_allele": alt,
        }
        return make_variant_row(patient, "A", label, frequency, **mutation)

    rows = [
        make_locus_row(1, "p"),
        make_locus_row(1, "q", "Likely Benign", 0.2, " T"),
        make_locus_row(1, None, frequency=0.8),
        make_locus_row(1, "r", alt="t"),
    ]
    rows += [
        make_locus_row(2, "p"),
        make_locus_row(2, "p"),
        make_locus_row(2, None),
        make_locus_row(None, "p"),
        make_locus_row(None, "q"),
    ]
    assert_same_rows(
        run("recurrent_variant_loci", *rows),
        [("chr1", 1, "G", "T", 3, 2, 0.5, 2, 1, True)],
    )


def test_variant_counts_once_per_associated_cancer(run):
    rows = [
        make_variant_row("p", " A"),
        make_variant_row("p", "B"),
        make_variant_row("q", "A"),
        make_variant_row("q", "A"),
        make_variant_row(None, "A"),
        make_variant_row(None, "B"),
    ]
    carriers_df = run(
        "cancer_risk_carriers",
        *rows,
        make_variant_row("r", "a"),
        make_variant_row("r", "C", "Benign"),
    )
    assert_same_rows(
        carriers_df, [("skin", 6, 2, 1), ("bone", 4, 2, 0), ("eye", 0, 0, 0)]
    )


def test_odds_ratio_counts_each_sequenced_patient_once(run):
    variants = [
        make_variant_row("p"),
        make_variant_row("p", "A "),
        make_variant_row("q"),
        make_variant_row("r", label="Benign"),
    ]
    variants += [
        make_variant_row("s", ""),
        make_variant_row("t", None),
        make_variant_row(None),
    ]
    diagnoses = [
        make_diagnosis_row("p", "E11.9"),
        make_diagnosis_row("p", "e110"),
        make_diagnosis_row("r", "E11"),
        make_diagnosis_row("unsequenced", "E11"),
    ]
    association_df = run(
        "gene_diagnosis_association",
        *variants,
        *diagnoses,
        make_diagnosis_row("s", "I10"),
        make_diagnosis_row("q", "250"),
    )
    assert_same_rows(association_df, [("A", "E11", 1, 1, 1, 2, 2.5 / 1.5)])


def test_scatter_grid_assigns_boundaries_to_upper_bin_and_frequency_one_to_last_bin(
    run,
):
    rows = [
        make_variant_row("p", frequency=frequency)
        for frequency in (0.049999999999999996, 0.05, 0.35, 0.95, 1.0)
    ]
    rows += [
        make_variant_row("p", read_depth="29.9"),
        make_variant_row("p", read_depth="1e11"),
        make_variant_row("p", label="pathogenic"),
    ]
    cells = [(0, 3, 1), (1, 3, 1), (7, 3, 1), (19, 3, 2), (10, 2, 1), (10, 10**10, 1)]
    assert_same_rows(
        run("variant_scatter_grid", *rows), [("Pathogenic", *cell) for cell in cells]
    )


def test_hba1c_response_window_bounds_are_inclusive(run):
    orders = [order(patient, 0, 5) for patient in "pqrs"] + [order("p", 300, 305)]
    outer_bound_labs = [
        make_lab_row("p", 9.0, -180),
        make_lab_row("p", 8.0, 365),
        make_lab_row("p", 20.0, 366),
    ]
    inner_bound_labs = [
        make_lab_row("q", 1.0, 0),
        make_lab_row("q", 6.0, 0),
        make_lab_row("q", 6.0, 30),
    ]
    out_of_window_labs = [
        make_lab_row("r", 9.0, -181),
        make_lab_row("r", 5.0, 30),
        make_lab_row("s", 9.0, 0),
        make_lab_row("s", 5.0, 29),
    ]
    assert_same_rows(
        run(
            "medication_hba1c_response",
            *orders,
            *outer_bound_labs,
            *inner_bound_labs,
            *out_of_window_labs,
        ),
        [("x", 2, 7.5, 7.0, 1)],
    )


def test_lab_result_counts_once_per_drug_with_overlapping_orders(run):
    labs = [
        make_lab_row("p", value, day_number)
        for value, day_number in [
            (15.0, 0),
            (15.0, 1),
            (14.0, 6),
            (2.0, 12),
            (15.0, 13),
        ]
    ]
    orders = [order("p", 1, 10), order("p", 5, 12), order("p", 6, 6, "y")]
    rates_df = run(
        "critical_labs_on_medication",
        *labs,
        *orders,
        make_lab_row("p", 99.0, 6, "half"),
        make_lab_row("q", 15.0, 6),
    )
    assert_same_rows(
        rates_df, [("x", "hba1c", 3, 2, 1, 2 / 3), ("y", "hba1c", 1, 0, 0, 0.0)]
    )


def test_rollup_level_distinguishes_null_site_from_subtotals(run):
    rows = [
        make_lab_row("p", 5.6, 31, site_name="s"),
        make_lab_row("p", 5.7, 32, site_name="s"),
        make_lab_row(None, 2.9),
        make_lab_row("q", None),
    ]
    assert_same_rows(
        run("lab_abnormal_rollup", *rows),
        [
            (3, "hba1c", "s", day(1), 1, 1, 0, 0, 0.0),
            (3, "hba1c", "s", day(32), 1, 1, 1, 0, 1.0),
            (3, "hba1c", None, None, 1, 0, 1, 1, 1.0),
            (2, "hba1c", "s", None, 2, 1, 1, 0, 0.5),
            (2, "hba1c", None, None, 1, 0, 1, 1, 1.0),
            (1, "hba1c", None, None, 3, 1, 2, 1, 2 / 3),
            (0, None, None, None, 3, 1, 2, 1, 2 / 3),
        ],
    )


def test_unit_comparison_ignores_case_and_surrounding_whitespace(run):
    rows = [
        make_lab_row("p", None, test_unit=unit)
        for unit in ("%\t", "MMOL ", "mmol", None, " ")
    ]
    mismatches_df = run(
        "lab_unit_mismatches",
        *rows,
        make_lab_row("p", 1.0, test="half", test_unit="any"),
    )
    assert_same_rows(
        mismatches_df, [(None, "hba1c", unit, " % ", 2, 0.4) for unit in ("mmol", "")]
    )


def test_top_lab_tests_count_valid_values_and_break_ties_by_name(run):
    rows = [make_lab_row("p", 1.0, test=test) for test in "ZzEDCB"] + [
        make_lab_row("p", -1.0, test="A"),
        make_lab_row("p", 1.0, test=" "),
    ] * 3
    assert run("top_lab_tests", *rows).collect() == [
        ("z", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_patient_id_at_both_sites_has_two_stays_sharing_a_lab_result(run):
    stays = [
        make_alpha_patient_row("p", admission_dt=on(2), discharge_dt=on(5)),
        make_alpha_patient_row("open", admission_dt=on(2)),
    ]
    stays += [
        make_beta_patient_row(
            patient,
            encounter={
                "admission_date": on(5),
                "discharge_date": on(5),
                "facility": "f",
            },
        )
        for patient in "pq"
    ]
    labs = [
        make_lab_row("p", value, day_number)
        for value, day_number in [(15.0, 1), (None, 2), (14.0, 3), (15.0, 5), (15.0, 6)]
    ]
    assert_same_rows(
        run("inpatient_stay_labs", *stays, *labs),
        [
            ("ALPHA", "p", None, 3, 3, 1, 3),
            ("BETA", "p", "f", 0, 1, 1, 0),
            ("BETA", "q", "f", 0, 0, 0, None),
        ],
    )


def test_undiagnosed_diabetes_excludes_only_patients_with_matching_diagnosis(run):
    labs = [
        make_lab_row("p", 7.0, 1),
        make_lab_row("p", 7.001, 2),
        make_lab_row("p", 9.125, 9),
        make_lab_row("q", 8.0),
        make_lab_row("r", 8.0),
        make_lab_row("s", 7.0),
    ]
    diagnoses = [
        make_diagnosis_row("r", "e11 9"),
        make_diagnosis_row(None, "E11"),
        make_diagnosis_row("P", "E11"),
        make_diagnosis_row("p", "E10.9"),
    ]
    assert_same_rows(
        run(
            "undiagnosed_diabetes",
            *labs,
            *diagnoses,
            make_lab_row(None, 8.0),
            make_alpha_patient_row("p"),
            make_beta_patient_row("p"),
        ),
        [("p", 2, 9.125, day(2), day(9), False), ("q", 1, 8.0, None, None, True)],
    )


def test_risk_evidence_distinguishes_unsequenced_from_negative_patients(run):
    labs = [
        make_lab_row("both", 7.5),
        make_lab_row("negative", 8.0),
        make_lab_row("unsequenced", 8.0),
        make_lab_row("carrier", 7.0),
        make_lab_row("well", 5.0),
    ]
    variants = [
        make_variant_row("both"),
        make_variant_row("negative", label="Benign"),
        make_variant_row("unsequenced", read_depth="19"),
    ]
    assert_same_rows(
        run(
            "risk_evidence_overlap",
            *labs,
            *variants,
            make_variant_row("carrier", variant_id=None),
            make_variant_row("untested"),
        ),
        [
            ("both", "both", 7.5, 1, True),
            ("negative", "hba1c_only", 8.0, 0, True),
            ("unsequenced", "hba1c_only", 8.0, 0, False),
            ("carrier", "variant_only", 7.0, 0, True),
            ("untested", "variant_only", None, 1, True),
        ],
    )


def test_lineage_lists_each_source_row_once_for_patient_at_both_sites(run):
    labs = [
        make_lab_row("p", 8.0, lab_result_id="r"),
        make_lab_row("p", 9.0, lab_result_id="r"),
        make_lab_row("p", 7.0),
        make_lab_row("q", 8.0),
    ]
    variants = [
        make_variant_row("p", read_depth="5"),
        make_variant_row("p", variant_id=None),
    ]
    assert_same_rows(
        run(
            "high_risk_lineage",
            *labs,
            *variants,
            make_alpha_patient_row("q"),
            make_alpha_patient_row("p"),
            make_alpha_patient_row("p"),
            make_beta_patient_row("p"),
        ),
        [
            ("p", "hba1c", feeds.LAB_RESULTS.name, 1, "r"),
            ("p", "variant", feeds.VARIANTS.name, 2, None),
            ("p", "demographics", ALPHA.name, 2, "p"),
            ("p", "demographics", BETA.name, 1, "p"),
        ],
    )


def test_small_cohort_histograms_use_five_bins_and_count_patients_once_per_site(run):
    cohort_rows = [
        row
        for patient, max_hba1c in zip("pqr", (7.1, 7.3, 7.6))
        for row in (make_lab_row(patient, max_hba1c), make_variant_row(patient))
    ]
    hba1c_bins = [
        ("max_hba1c", bin_index, 7.1 + bin_index / 10, 7.2 + bin_index / 10, count, 4)
        for bin_index, count in enumerate([2, 0, 1, 0, 1])
    ]
    variant_count_bins = [
        (
            "pathogenic_variant_count",
            bin_index,
            0.5 + bin_index / 5,
            0.7 + bin_index / 5,
            4 * (bin_index == 2),
            4,
        )
        for bin_index in range(5)
    ]
    assert_same_rows(
        run(
            "high_risk_histograms",
            *cohort_rows,
            make_alpha_patient_row("p"),
            make_beta_patient_row("p"),
        ),
        hba1c_bins + variant_count_bins,
    )


def test_age_histogram_keeps_invalid_ages_and_skips_nulls(run):
    patients = [
        make_alpha_patient_row(str(age), date_of_birth=f"{2026 - age}-04-25")
        for age in (-4, 0, 40, 76)
    ] + [make_alpha_patient_row("unknown")]
    expected = [
        (
            bin_index,
            4.0 * bin_index - 4,
            4.0 * bin_index,
            int(bin_index in (0, 1, 11, 19)),
            28.0,
            20.0,
        )
        for bin_index in range(20)
    ]
    assert_same_rows(run("age_histogram", *patients), expected)


def test_unlabeled_note_counts_as_misclassified(run):
    notes = [
        make_note_row("Admission", "Admission"),
        make_note_row("admit", "Progress"),
        make_note_row("ADMIT", "NA"),
        make_note_row(None, "Progress"),
    ]
    assert_same_rows(
        run("note_classifier_accuracy", *notes),
        [
            ("Admission", "Admission", 1, 1.0, 1 / 3, 0.25),
            ("Progress", "Admission", 1, 0.5, 1 / 3, 0.25),
            (None, "Admission", 1, 1.0, 1 / 3, 0.25),
            ("Progress", "Other", 1, 0.5, 1.0, 0.25),
        ],
    )


def test_date_audit_counts_duplicates_and_flags_only_ambiguous_dates(run):
    raw_dates = [
        "1/2/2024",
        "02/02/2024",
        "1/13/2024",
        "13/1/2024",
        " 2024-2-29 ",
        "1-2-2024",
        "2023-2-29",
        "N/A",
        " ",
    ]
    notes = [
        make_note_row(None, None, note_id="same", note_date=raw_date)
        for raw_date in raw_dates
    ]
    outcomes = [("M/D/Y", 3, 1), ("D/M/Y", 1, 0), ("Y-M-D", 1, 0), ("D-M-Y", 1, 0)]
    outcomes += [("unparsed", 1, 0), ("missing", 2, 0)]
    assert_same_rows(
        run(
            "date_format_audit",
            *notes,
            make_lab_row("p", 1.0, collection_date=" 2024-2-29"),
        ),
        [(feeds.CLINICAL_NOTES.name, "note_date", *outcome) for outcome in outcomes]
        + [(feeds.LAB_RESULTS.name, "collection_date", "unparsed", 1, 0)],
    )


def test_each_orphan_record_has_one_cause(run):
    labs = [
        make_lab_row(patient, 1.0)
        for patient in ("A-1", "a-1", "A-1 ", "A-2", "A-2", "G-1", None, " ")
    ]
    causes = [
        ("case_or_padding", 2, 2),
        ("unregistered_patient", 2, 1),
        ("unregistered_site", 1, 1),
        ("no_id", 2, 1),
    ]
    audit_df = run(
        "orphan_cause_audit",
        *labs,
        make_alpha_patient_row("A-1"),
        make_beta_patient_row("A-1"),
    )
    assert_same_rows(audit_df, [("lab_results", *cause) for cause in causes])


def test_strict_chapters_use_first_matching_range_and_count_reclassified_codes(run):
    patient_codes = [
        ("p", "B00"),
        ("p", "C399"),
        ("q", "C40"),
        (None, "C55"),
        ("p", "B0"),
        ("p", "P8B"),
        ("p", " "),
    ]
    assert_same_rows(
        run(
            "strict_chapter_counts",
            *[make_diagnosis_row(*patient_code) for patient_code in patient_codes],
        ),
        [
            ("wide", 2, 1, 0),
            ("overlapping", 1, 1, 1),
            ("Other", 2, 1, 2),
            ("lettered", 1, 1, 1),
            ("Unknown", 1, 1, 0),
        ],
    )


def test_record_summary_does_not_double_count_patient_id_at_both_sites(run):
    patients = [
        make_alpha_patient_row("p"),
        make_beta_patient_row("p"),
        make_alpha_patient_row("idle"),
        make_alpha_patient_row(None),
    ]
    facts = [
        make_lab_row("p", None, 9),
        make_lab_row("p", 1.0),
        make_diagnosis_row("p", None, 3),
        order("p", 5, 99),
        make_variant_row("p", read_depth="1"),
    ]
    assert_same_rows(
        run(
            "patient_record_summary",
            *patients,
            *facts,
            make_variant_row(""),
            make_lab_row(None, 1.0),
        ),
        [
            ("p", True, 2, 1, 1, 0, 0, day(3), day(9)),
            ("idle", True, 0, 0, 0, 0, 0, None, None),
            ("", False, 0, 0, 0, 0, 1, None, None),
        ],
    )


def test_onset_curve_accounts_for_censoring(run):
    readings_by_patient = {
        "censored early": [(7.0, 0), (7.0, 5)],
        "event": [(6.0, 10), (6.0, 20), (7.1, 20), (5.0, 90)],
        "censored that day": [(6.0, 0), (6.0, 10), (6.0, 10)],
        "late event": [(6.0, 0), (9.0, 30)],
        "high at entry": [(6.0, 0), (8.0, 0), (6.0, 9)],
        "seen once": [(6.0, 0), (6.5, 0), (9.0, None)],
        "carrier": [(6.0, 0), (8.0, 1)],
        "negative": [(6.0, 0), (6.0, 1)],
    }
    labs = [
        make_lab_row(patient, *reading)
        for patient, readings in readings_by_patient.items()
        for reading in readings
    ]
    variants = [
        make_variant_row("carrier"),
        make_variant_row("carrier", label="Benign"),
        make_variant_row("negative", label="Pathogenic "),
    ]
    assert_same_rows(
        run(
            "diabetic_range_onset_curve",
            *labs,
            *variants,
            make_variant_row("event", read_depth="3"),
        ),
        [
            ("unsequenced", 5, 4, 0, 1, 1.0),
            ("unsequenced", 10, 3, 1, 1, 2 / 3),
            ("unsequenced", 30, 1, 1, 0, 0.0),
            ("carrier", 1, 1, 1, 0, 0.0),
            ("non_carrier", 1, 1, 0, 1, 1.0),
        ],
    )


def test_research_extract_suppresses_rare_demographics(run):
    older_patients = [
        make_alpha_patient_row(f"old{n}", sex="f", date_of_birth=f"{1930 - n}-01-01")
        for n in range(5)
    ]
    younger_patients = [
        make_alpha_patient_row(f"young{n}", sex="m", date_of_birth="2000-01-01")
        for n in range(5)
    ]
    facts = [make_lab_row(f"old{n}", 5.0, 3) for n in range(5)] + [
        make_diagnosis_row(f"young{n}", "e119") for n in range(4)
    ]
    facts += [
        make_variant_row("old0", sample_date=on(1)),
        order("old0", 2, 9),
        make_note_row("discharge", None, patient_id="old0"),
    ]
    rows = [
        *older_patients,
        *younger_patients,
        make_beta_patient_row("old0", gender="m"),
        *facts,
        make_lab_row(None, 1.0),
    ]
    extract_df = run("deidentified_research_extract", *rows, secret="made-up secret")
    assert_same_rows(
        extract_df.drop("subject_token"),
        [("lab_results", days, "hba1c", 5.0, None, "F", 90) for days in (2, 0, 0, 0, 0)]
        + [("diagnoses", None, "E11.9", None, None, None, None)] * 4
        + [
            ("genomics_reliable", 0, "A", 0.5, "Pathogenic", "F", 90),
            ("medications", 1, "x", None, None, "F", 90),
        ]
        + [("clinical_notes", None, "Discharge", None, None, "F", 90)],
    )
    token_counts = dict(extract_df.groupBy("subject_token").count().collect())
    assert sorted(token_counts.values()) == [1] * 8 + [4]
    rekeyed_tokens_df = run(
        "deidentified_research_extract", *rows, secret="another made-up secret"
    ).select("subject_token")
    assert token_counts.keys().isdisjoint(
        token for (token,) in rekeyed_tokens_df.collect()
    )
