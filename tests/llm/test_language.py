"""Tests for language identification, covering held-out accuracy and rejection of unknown languages."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import jobs
from carestrata.llm.language import (
    NgramHasher,
    fit_language_classifier,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark):
    # One label covers two scripts, which a single centroid would represent poorly.
    lang_labels = [("north", "mixed"), ("east", "mixed"), ("south", "plain")] * 40
    rows = [
        (seed, generate_text(seed, 5 + seed, lang), label)
        for seed, (lang, label) in enumerate(lang_labels)
    ]
    edge_cases = [
        rows[0],
        (900, None, "silent"),
        (901, "123", "digits"),
        (None, "xyzzy plugh", None),
    ]
    return documents(spark, rows + edge_cases)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_classifier(examples, sample_per_language=30)


def test_batched_ngram_counts_match_per_text_counts():
    texts = ["Ab, ab!", None, "é", "", "12", "ab ab"]
    counts = NgramHasher(orders=(2, 3, 4), bits=21).counts(pa.array(texts))
    for row, padded in enumerate(
        [b" ab ab ", b"", " é ".encode(), b"", b"", b" ab ab "]
    ):
        ngrams = Counter(
            padded[i : i + order]
            for order in (2, 3, 4)
            for i in range(len(padded) - order + 1)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(ngrams.values())


def reference_ngram_counts(text):
    padded = (
        b" " + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())) + b" "
    )
    ngrams = [
        int.from_bytes(padded[i : i + order])
        for order in (2, 3)
        for i in range(len(padded) - order + 1)
    ]
    return np.bincount(
        [ngram * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams], minlength=1 << 16
    )


def test_weights_centroids_cosines_and_cutoffs_match_reference(spark):
    langs = ["north"] * 12 + ["south"] * 4
    rows = [
        (doc_id, generate_text(doc_id, 30 + 5 * doc_id, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (20, generate_text(20, 20) + " " + generate_text(21, 25, "south"), None),
        (21, "Why, my gawky yacht! " * 14, None),
    ]
    model = fit_language_classifier(documents(spark, rows), centroids_per_language=2)

    counts = np.array([reference_ngram_counts(text) for _, text, _ in rows])
    labels = np.array([row[2] for row in rows])
    weights = (labels == "north") + 3 * (labels == "south")
    vectors = counts * (1 + np.log((1 + weights.sum()) / (1 + weights @ (counts > 0))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ model.centroids
    centroid_langs = np.array(model.languages)[model.centroid_languages]
    for centroid_index, language in enumerate(centroid_langs):
        centroid = vectors[
            (labels == language) & (cosines.argmax(axis=1) == centroid_index)
        ].sum(axis=0)
        assert np.allclose(
            model.centroids[:, centroid_index],
            centroid / np.linalg.norm(centroid),
            atol=1e-6,
        )

    nearest = centroid_langs[cosines.argmax(axis=1)]
    scores = cosines.max(axis=1)
    sizes = np.log2(1 + counts.sum(axis=1)) // 1

    def compute_cutoff(language, size):
        size_buckets = np.unique(sizes[labels == language])
        mean_scores = [
            scores[(labels == language) & (sizes == bucket)].mean()
            for bucket in size_buckets
        ]
        return np.interp(size, [0, *size_buckets], [0, *mean_scores]) / 2

    _, actual_langs, actual_scores, rejected = zip(
        *sorted(identify_languages(documents(spark, rows), model).collect())
    )
    assert actual_langs == tuple(nearest) and np.allclose(
        actual_scores, scores, atol=1e-5
    )
    assert (
        list(rejected)
        == list(scores < [*map(compute_cutoff, nearest, sizes)])
        == [False] * 17 + [True]
    )


def test_each_script_of_a_language_gets_its_own_centroid(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(-1, 200)),
            (2, generate_text(-2, 200, "east")),
            (3, generate_text(-3, 200, "south").upper()),
        ],
    )
    predictions = sorted(identify_languages(docs, model).collect())
    assert model.languages == ["mixed", "plain"]
    assert [row.lang_pred for row in predictions] == ["mixed", "mixed", "plain"]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_rejects_unknown_languages_but_keeps_short_texts(spark, model):
    texts = [
        "The quick brown fox jumps over the lazy dog. " * 9,
        "これは日本語の文です",
        generate_text(7, 3),
        generate_text(8, 2, "south"),
    ]
    docs = documents(spark, enumerate(texts))
    filtered_docs = filter_known_languages(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(filtered_docs.select("doc_id"), [(2,), (3,)])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} <= set(
        model.languages
    )


def test_long_text_is_not_truncated(spark, model):
    docs = documents(
        spark, [(1, f"{generate_text(1, 60_000)} {generate_text(2, 200_000, 'south')}")]
    )
    assert identify_languages(docs, model).first().lang_pred == "plain"


def test_predicts_majority_language_of_mixed_text_under_class_imbalance(spark):
    langs = ["north"] * 200 + ["south"] * 5
    model = fit_language_classifier(
        documents(
            spark,
            [
                (seed, generate_text(seed, 300, lang), lang)
                for seed, lang in enumerate(langs)
            ],
        )
    )
    mixed_docs = documents(
        spark, [(1, f"{generate_text(-1, 700)} {generate_text(-2, 300, 'south')}")]
    )
    assert identify_languages(mixed_docs, model).first().lang_pred == "north"


def test_partitioning_does_not_change_the_model(examples, model):
    refit_model = fit_language_classifier(
        examples.repartition(3), sample_per_language=30
    )
    assert np.array_equal(refit_model.centroids, model.centroids) and np.allclose(
        refit_model.cutoffs, model.cutoffs
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark, model):
    docs = documents(spark, [(1, None), (2, ""), (None, "42 … 😀"), (None, "42 … 😀")])
    assert_same_rows(
        identify_languages(docs, model),
        [(doc_id, "und", 0.0, True) for doc_id in (1, 2, None, None)],
    )
    assert identify_languages(docs.limit(0), model).isEmpty()

    tied_docs = documents(spark, [(1, "kari", "second"), (2, "kari", "first")])
    assert [
        row.lang_pred
        for row in identify_languages(
            tied_docs, fit_language_classifier(tied_docs)
        ).collect()
    ] == ["first"] * 2
    assert [
        row.lang_pred
        for row in identify_languages(
            tied_docs, fit_language_classifier(tied_docs.limit(0))
        ).collect()
    ] == ["und"] * 2


def test_held_out_accuracy(spark, medium_tables):
    docs = jobs.read_table(spark, medium_tables, "documents")
    predictions = (
        jobs.document_languages(spark, medium_tables)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy, rejection_rate = predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert count > 200 and accuracy > 0.97 and rejection_rate < 0.03
