"""Model tests using holdout accuracy and injected cases. The injected patients and errors are synthetic."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, sequence, size, transform, when

from carestrata import feeds
from carestrata.clinical.patients import PATIENT_SCHEMA
from carestrata.models import (
    diabetes,
    lab_outliers,
    lab_profiles,
    matching,
    note_categories,
    pathogenicity,
)
from carestrata.models.classifier import held_out_auc, with_score
from carestrata.plans import models
from tests.support import assert_same_rows, day, fetch_sql_records, table

LAB_SCHEMA = "ingest_seq long, patient_id string, test_name string, test_value double"


def create_lab_df(spark, rows):
    return table(spark, LAB_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)])


def test_note_model_learns_from_train_labels_only_and_ignores_case(spark):
    rows = [("d/c letter", "Discharge", None), ("ward round", "Progress", day(1))] * 3
    rows += [("D/C LETTER #4", "Surgical", day(9))] * 20 + [
        ("d/c leter", " Progress", day(1))
    ]
    schema = "note_category string, expected_category string, note_date date, ingest_seq long"
    predictions_df = note_categories.predict_categories(
        table(spark, schema, rows), test_from=day(9)
    )
    assert_same_rows(
        predictions_df.filter("split <> 'train'")
        .select("split", "predicted_category")
        .distinct(),
        [("test", "Discharge"), ("unlabelled", "Discharge")],
    )


@pytest.mark.parametrize(
    ("job", "score", "least_auc"),
    [
        (models.diabetic_range_model, "risk_score", 0.8),
        (models.variant_pathogenicity_model, "pathogenic_score", 0.9),
    ],
    ids=["diabetes", "variants"],
)
def test_holdout_auc_meets_threshold(spark, medium_tables, job, score, least_auc):
    scored_df = job(spark, medium_tables)
    rows = scored_df.collect()
    assert all(
        0 <= row[score] <= 1 and (row.label is None) == (row.split == "unlabelled")
        for row in rows
    )
    holdout_rows = [row for row in rows if row.split == "test"]
    pos_scores, neg_scores = (
        [row[score] for row in holdout_rows if row.label is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= least_auc
    assert held_out_auc(scored_df, score) == pytest.approx(auc, abs=0.005)


def test_hba1c_does_not_leak_into_diabetes_features(spark):
    rows = [
        (f"p{n}", "hba1c", 9.0 if n % 2 else 5.0)
        for n in range(20)
        for _ in range(1 + n % 2)
    ]
    scored_rows = diabetes.risk_scores(
        create_lab_df(spark, [*rows, ("untested", None, None)]),
        table(spark, "patient_id string, icd10_code string", []),
        table(spark, "patient_id string, sex string, age_years double", []),
    ).collect()
    assert len(scored_rows) == 21 and len({row.risk_score for row in scored_rows}) == 1
    assert {row.patient_id for row in scored_rows if row.split == "test"} == {
        "p0",
        "p5",
        "p10",
        "p15",
    }


def test_variants_with_unseen_or_missing_features_are_scored(spark):
    schema = (
        "variant_id string, gene string, clinical_significance string, sample_date date, ingest_seq long,"
        " base_position long, ref_allele string, alt_allele string, variant_type string, allele_frequency double"
    )
    variants = [("risky", "A", "Pathogenic"), ("harmless", "B", "Likely Benign")] * 5
    variants += [("held out", "A", "Benign", day(9))] * 50 + [
        ("unseen", "C", "pathogenic"),
        ("blank", None, "?"),
    ]
    scored_rows = pathogenicity.pathogenic_scores(
        table(spark, schema, variants), test_from=day(9)
    ).collect()
    scores = {row.variant_id: row.pathogenic_score for row in scored_rows}
    assert (
        scores["harmless"]
        < scores["unseen"]
        == scores["blank"]
        < scores["risky"]
        == scores["held out"]
    )
    assert {row.variant_id for row in scored_rows if row.split == "unlabelled"} == {
        "unseen",
        "blank",
    }


def test_single_class_training_set_gives_constant_score(spark):
    rows = [(["a"], True, "train"), ([], True, "train"), (["b"], False, "test")]
    scored_df = with_score(
        table(spark, "tokens array<string>, label boolean, split string", rows), "score"
    )
    assert [row.score for row in scored_df.collect()] == [0.75] * 3
    assert held_out_auc(scored_df, "score") is None


def test_lab_clusters_explain_at_least_half_of_variance(spark, medium_tables):
    log_values = defaultdict(lambda: defaultdict(list))
    for row in fetch_sql_records(medium_tables, "clean_lab_results"):
        if row["test_name"] and row["test_value"]:
            log_values[row["test_name"]][row["patient_id"]].append(
                math.log(row["test_value"])
            )
    top_tests = sorted(
        log_values, key=lambda test: (-sum(map(len, log_values[test].values())), test)
    )[:4]
    rows = models.patient_lab_clusters(spark, medium_tables).collect()
    assert {row.patient_id for row in rows} == set.intersection(
        *[set(log_values[test]) for test in top_tests]
    ) - {None}

    points = np.array(
        [
            [np.mean(log_values[test][row.patient_id]) for test in top_tests]
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    clusters = np.array([row.cluster_no for row in rows])
    distances = np.array([row.distance for row in rows])
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[clusters], axis=1), abs=0.1
    )
    assert (distances**2).sum() <= (points**2).sum() / 2


def test_identical_patients_share_one_cluster(spark):
    rows = [(patient_id, test, 2.0) for patient_id in ("p", "q") for test in "abcd"] + [
        ("partly tested", "a", 9.0)
    ]
    assert_same_rows(
        lab_profiles.cluster_patients(create_lab_df(spark, rows)),
        [("p", 4, 0, 0.0), ("q", 4, 0, 0.0)],
    )


def test_matching_finds_injected_duplicates_with_high_precision_and_recall(spark):
    rng = random.Random(3)

    def generate_word():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )

    def generate_phone():
        return "000-000" if rng.random() < 0.3 else f"000-{rng.randrange(10**7)}"

    first_names = [generate_word() for _ in range(60)]
    patients = [
        {
            "patient_id": f"p{i}",
            "site_id": "ALPHA",
            "first_name": rng.choice(first_names),
            "last_name": generate_word(),
            "date_of_birth": date(
                rng.randrange(1940, 2020), rng.randint(1, 12), rng.randint(1, 12)
            ),
            "sex": rng.choice("MF"),
            "contact_phone": generate_phone(),
            "contact_email": f"{generate_word()}@example.test",
        }
        for i in range(1500)
    ]
    mutations = [
        lambda patient: {
            "last_name": patient["last_name"][1:],
            "contact_phone": generate_phone(),
        },
        lambda patient: {
            "first_name": patient["first_name"].upper() + "h",
            "contact_email": None,
        },
        lambda patient: {
            "date_of_birth": date.fromisoformat(f"{patient['date_of_birth']:%Y-%d-%m}")
        },
        lambda patient: {
            "contact_phone": generate_phone(),
            "contact_email": f"{generate_word()}@example.test",
        },
    ]
    duplicates = [
        patient | {"site_id": "BETA"} | mutations[i % 4](patient)
        for i, patient in enumerate(patients[:120])
    ]
    scores_df = matching.match_scores(
        table(spark, PATIENT_SCHEMA, [*patients, *duplicates, {"patient_id": "blank"}])
    )
    is_correct = [
        row.patient_id_a == row.patient_id_b
        for row in scores_df.filter("match_probability > 0.5").collect()
    ]
    assert sum(is_correct) >= 0.95 * len(duplicates) and np.mean(is_correct) >= 0.95


def test_matching_scores_all_identical_pairs_and_weights_rare_contacts_higher(spark):
    def make_registrations(name, count, phone):
        patient = {
            "site_id": "ALPHA",
            "first_name": name,
            "last_name": name,
            "date_of_birth": day(1),
        }
        return [
            patient | {"patient_id": f"{name}{i}", "contact_phone": phone}
            for i in range(count)
        ]

    filler_rows = [
        {"site_id": "BETA", "patient_id": str(i), "contact_phone": "0"}
        for i in range(60)
    ]
    df = table(
        spark,
        PATIENT_SCHEMA,
        make_registrations("ann", 4, "1")
        + make_registrations("zed", 2, "0")
        + filler_rows,
    )
    weights = defaultdict(list)
    for pair in matching.match_scores(df).collect():
        assert pair.phone_agreement == "same"
        weights[pair.patient_id_a[:3]].append(pair.match_weight)
    assert {name: len(pair_weights) for name, pair_weights in weights.items()} == {
        "ann": 6,
        "zed": 1,
    }
    assert weights["ann"][0] - weights["zed"][0] == pytest.approx(4)


def test_contact_blocking_finds_same_matches_regardless_of_block_size(spark):
    rng = random.Random(5)
    patients = []
    expected_pairs = set()

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    for block_size in (6, 20, 21, 400):
        block = [
            {"first_name": generate_word(), "last_name": generate_word()}
            for _ in range(block_size)
        ]
        block[1]["first_name"] = "x" + block[0]["first_name"][1:]
        block[3] = {"last_name": block[2]["last_name"][:-1]}
        block[4]["date_of_birth"], block[5]["date_of_birth"] = date(1970, 3, 4), date(
            1970, 4, 3
        )
        shared_fields = {
            "site_id": "ALPHA",
            "contact_email": f"{block_size}@example.test",
        }
        patients += [
            patient | shared_fields | {"patient_id": f"{block_size}-{i}"}
            for i, patient in enumerate(block)
        ]
        expected_pairs |= {
            (f"{block_size}-{i}", f"{block_size}-{i + 1}") for i in (0, 2, 4)
        }
    pairs = matching.match_scores(table(spark, PATIENT_SCHEMA, patients)).collect()
    assert {(pair.patient_id_a, pair.patient_id_b) for pair in pairs} == expected_pairs


def test_rare_tokens_affect_score_in_large_vocabulary(spark):
    common_tokens = transform(sequence(lit(1), lit(70_000)), lambda x: x.cast("string"))
    rows = [([], label, "train") for label in (True, False)] + [
        (["rare"], True, "train"),
        (["scarce"], False, "train"),
    ]
    df = table(spark, "own array<string>, label boolean, split string", rows)
    scored_df = with_score(
        df.withColumn(
            "tokens", when(size("own") == 0, common_tokens).otherwise(col("own"))
        ),
        "p",
    )
    scores = {tuple(row.own): row.p for row in scored_df.collect()}
    assert scores["scarce",] < 0.45 < 0.55 < scores["rare",]


def test_outlier_detection_uses_least_frequent_lab_test(spark):
    rng = random.Random(5)
    rows = [
        (f"p{n}", f"noise{test}", math.exp(rng.gauss(0, 0.5)))
        for n in range(200)
        for test in range(17)
    ]
    log_levels = [-0.8] + [rng.gauss(0, 0.5) for _ in range(149)]
    rows += [(f"p{n}", "rarest", math.exp(level)) for n, level in enumerate(log_levels)]
    log_levels[0] = 0.8
    rows += [
        (f"p{n}", "paired", math.exp(level + rng.gauss(0, 0.03)))
        for n, level in enumerate(log_levels)
    ]
    scored_df = lab_outliers.anomaly_scores(
        create_lab_df(spark, rows), table(spark, feeds.LAB_RANGES.schema, [])
    )
    top_outlier = (
        scored_df.filter("test_name = 'paired'").orderBy(desc("anomaly_score")).first()
    )
    assert (top_outlier.patient_id, top_outlier.suspect) == ("p0", True)


def test_outlier_scores_find_results_swapped_between_patients(spark):
    rng = random.Random(4)
    log_levels = sorted(rng.gauss(0, 0.5) for _ in range(300))
    rows = [
        (f"p{i}", test, math.exp(level + rng.gauss(0, 0.05)))
        for i, level in enumerate(log_levels)
        for test in ["often"] * 6 + ["once"]
    ]
    # Inject values that would be typical for a patient in the opposite tail of the distribution.
    outlier_seqs = [seq for i in range(10, 20) for seq in [7 * i + (6 if i % 2 else 0)]]
    for seq in outlier_seqs:
        rows[seq] = (*rows[seq][:2], 1 / rows[seq][2])
    ranges_df = table(
        spark, feeds.LAB_RANGES.schema, [("often", None, None, None, 0.001, 100.0)]
    )
    scored_df = lab_outliers.anomaly_scores(
        create_lab_df(spark, [*rows, ("p0", "often", 500.0), (None, "once", 1.0)]),
        ranges_df,
    )
    ranked_rows = scored_df.orderBy(desc("anomaly_score")).collect()
    assert len(ranked_rows) == len(rows)
    assert {row.ingest_seq for row in ranked_rows[:10] if row.suspect} == set(
        outlier_seqs
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("p", "a", 1.0)], [("p", "a", 0.1)] * 3 + [("q", "a", 0.1), ("q", "b", 7.0)]],
)
def test_zero_variance_results_are_not_flagged(spark, rows):
    scored_df = lab_outliers.anomaly_scores(
        create_lab_df(spark, rows), table(spark, feeds.LAB_RANGES.schema, [])
    )
    assert [row.suspect for row in scored_df.collect()] == [False] * len(rows)
