"""Test the factorisation machine against its mathematical definition and the classifier on held-out accuracy."""

import math
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import jobs
from carestrata.llm.arrays import SparseRows
from carestrata.llm.factorization import FactorizationMachine
from carestrata.llm.quality import (
    WORD_BITS,
    extract_features,
    fit_quality,
    filter_high_quality,
    score_quality,
)
from carestrata.llm.words import LOWER_CASE, Words
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import table

ROWS = SparseRows(
    np.array([0, 4, 4, 6]),
    np.array([0, 2, 3, 4, 1, 2]),
    np.array([1.0, -0.5, 2.0, 0.3, 1.5, 1.0]),
)


@pytest.fixture
def machine():
    machine = FactorizationMachine(5, 3)
    machine.bias, machine.table = 0.2, np.random.default_rng(0).normal(0, 0.5, (5, 4))
    return machine


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id long, quality int", rows))


def test_linear_time_logits_match_pairwise_sum(machine):
    for i, logit in enumerate(machine.logits(ROWS)):
        _, columns, values = ROWS.take(np.array([i]))
        terms = machine.table[columns] * values[:, None]
        assert logit == pytest.approx(
            0.2
            + terms[:, 0].sum()
            + sum(a @ b for a, b in combinations(terms[:, 1:], 2))
        )


def test_gradients_match_finite_differences(machine):
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(ROWS))).sum()

    base_loss, (_, gradients, _) = compute_loss(), machine.gradients(ROWS, labels)
    for index in np.ndindex(machine.table.shape):
        machine.table[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradients[index], abs=1e-4
        )
        machine.table[index] -= 1e-6


def test_each_epoch_trains_on_every_row(monkeypatch):
    num_rows = 50_000
    original_gradients = FactorizationMachine.gradients
    seen_rows = []

    def spy_on_gradients(machine, rows, labels):
        seen_rows.extend(rows.columns)
        return original_gradients(machine, rows, labels)

    monkeypatch.setattr(FactorizationMachine, "gradients", spy_on_gradients)
    rows = SparseRows(
        np.arange(num_rows + 1), np.arange(num_rows), np.ones(num_rows, np.float32)
    )
    FactorizationMachine(num_rows, 2).fit(rows, np.arange(num_rows) % 2, epochs=2)
    assert set(np.bincount(seen_rows, minlength=num_rows)) == {2}


def reference_features(text):
    """Return word features by hash bucket and text statistics. The text must have at least three words."""
    words, data = split_words(text), text.encode()
    counts, total = Counter(words), len(words)
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "\n",
        "#$%&*+<=>@\\^_`|~",
        "\"'()-/[]{}",
    )
    statistics = [
        math.sqrt(sum(chr(byte) in char_class for byte in data) / len(data))
        for char_class in char_classes
    ] + [
        math.log(total),
        total**-0.5,
        math.log1p(len("".join(words).encode()) / total),
        sum(len(word.encode()) <= 3 for word in words) / total,
        len(counts) / total,
        math.hypot(*counts.values()) / total,
        (total - 2 - len(set(zip(words, words[1:], words[2:])))) / total,
        sum(a == b for a, b in zip(words, words[1:])) / total,
    ]
    buckets = Counter(
        int(Words(pa.array([word]), LOWER_CASE).hashes()[0]) >> 64 - WORD_BITS
        for word in words
    )
    return {
        bucket: math.sqrt(count / total) for bucket, count in buckets.items()
    }, np.array(statistics)


def test_scores_match_brute_force_sum_over_feature_pairs(spark):
    # The spam text is synthetic.
    texts = [
        (
            generate_text(i, 5 + i, "east")
            if i % 2
            else f"BUY buy, {i}!\n(now) $ " * (i + 1)
        )
        for i in range(20)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(14)])
    )
    for doc_id, score, _ in score_quality(docs, model).collect():
        features, statistics = reference_features(texts[doc_id])
        scaled = (
            (statistics.clip(*model.extremes) - model.centre)
            / model.spread
            / math.sqrt(len(statistics))
        )
        features |= dict(enumerate(scaled, 1 << WORD_BITS))
        terms = [
            model.machine.table[feature].astype(float) * value
            for feature, value in features.items()
        ]
        logit = (
            model.machine.bias
            + sum(terms)[0]
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert math.log(score / (1 - score)) == pytest.approx(logit, abs=1e-3)


def test_training_deduplicates_ids_deterministically(spark):
    rows = [(1, "b b"), (1, "a"), (2, "c")]
    labels = make_labels_df(spark, [(1, 1), (2, 0)])
    full_model, deduplicated_model = (
        fit_quality(documents(spark, train_rows), labels)
        for train_rows in (rows, rows[1:])
    )
    assert np.array_equal(full_model.machine.table, deduplicated_model.machine.table)


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["a b c a b c", None, generate_text(1, 50), "", "a"]
    batch_features, batch_statistics = extract_features(pa.array(texts))
    for i, text in enumerate(texts):
        row_features, row_statistics = extract_features(pa.array([text], pa.string()))
        assert np.allclose(row_statistics[0], batch_statistics[i])
        assert all(
            map(np.array_equal, row_features, batch_features.take(np.array([i])))
        )


def test_learns_interactions_between_words_and_metadata(spark):
    # The label is positive only when a text's actual and declared languages match, which no linear model can express.
    languages = ("north", "south")
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40, languages[doc_id % 2]),
            languages[doc_id // 2 % 2],
        )
        for doc_id in range(400)
    ]
    labels = {doc_id: int(doc_id % 2 == doc_id // 2 % 2) for doc_id in range(400)}
    docs = documents(spark, rows)
    model = fit_quality(
        docs,
        make_labels_df(spark, list(labels.items())[:300]),
        metadata=["lang"],
        max_examples=250,
    )
    held_out = score_quality(docs.filter("doc_id >= 300"), model).collect()
    assert all(row.predicted == labels[row.doc_id] for row in held_out)


def test_handles_edge_case_rows_and_empty_tables(spark):
    # The spam text is synthetic.
    spam = "BUY!!! NOW$$$ " * 30
    rows = [
        (doc_id, spam if doc_id % 3 == 0 else generate_text(doc_id, 10 * doc_id + 10))
        for doc_id in range(60)
    ]
    edge_case_rows = [
        (70, None),
        (71, ""),
        (None, spam),
        (72, generate_text(1, 500) + " " + spam * 5000),
        rows[1],
    ]
    docs = documents(spark, rows + edge_case_rows)
    labels = make_labels_df(
        spark,
        [
            *((i, int(i % 3 > 0)) for i in range(60)),
            (1, 1),
            (70, None),
            (None, 1),
            (99, 0),
        ],
    )
    model = fit_quality(docs, labels, metadata=jobs.QUALITY_METADATA)

    scored = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == 65
        and scores[70] == scores[71]
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert max(scores[None], scores[72]) < 0.3 < scores[1]
    filtered_df = filter_high_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.predicted for row in scored
    )

    assert score_quality(docs.limit(0), model).isEmpty()
    untrained_scores = score_quality(
        docs, fit_quality(docs, labels.limit(0)), threshold=0.5
    )
    assert untrained_scores.select("score", "predicted").distinct().collect() == [
        (0.5, 1)
    ]


def test_held_out_accuracy(spark, medium_tables):
    scored = jobs.document_quality(spark, medium_tables).join(
        jobs.read_table(spark, medium_tables, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.95 and acceptance_rates[0] < 0.25
