"""Test the attention model against a reference implementation and the baseline against unigram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from carestrata.llm import jobs
from carestrata.llm.arrays import sizes_to_offsets
from carestrata.llm.attention import AttentionModel, ModelShape
from carestrata.llm.lm_scoring import TrainingSchedule, score_documents
from carestrata.llm.subwords import SubwordTokenizer, vocabulary_file
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import assert_same_rows

SHAPE = ModelShape(width=5, head_width=2, window=5, stride=3)
TEXTS = [
    [9],
    [0, 1, 9],
    [3, 3, 0, 9],
    [*np.random.default_rng(0).integers(9, size=40).tolist(), 9],
]
IDS = np.concatenate(TEXTS)
BOUNDS = sizes_to_offsets([len(text) for text in TEXTS])


@pytest.fixture
def model():
    model = AttentionModel(np.array([50, 20, 0, 9, 3, 3, 1, 0, 7, 4]), SHAPE)
    rng = np.random.default_rng(1)
    model.tables = {
        name: rng.normal(0, 0.5, table.shape) for name, table in model.tables.items()
    }
    return model


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer.from_rank_file(
        spark, vocabulary_file(jobs.SCORING_VOCABULARY)
    )


def probability(model, prefix, target):
    """Compute P(target | prefix) for a single token, without batched windows, masking or packing."""
    context = ([model.end_id] * SHAPE.window + prefix)[
        -(SHAPE.window - SHAPE.stride + 1 + len(prefix) % SHAPE.stride) :
    ]
    state, query = np.split(model.tables["asking"][context[-1]].copy(), [SHAPE.width])
    keys, values = np.split(model.tables["offered"][context], 2, axis=1)
    weights = np.exp(keys @ query + model.tables["distances"][: len(context), 0][::-1])
    state[: SHAPE.head_width] += weights @ values / weights.sum()
    state[-1] = 1
    path = zip(
        model.tree.paths[target, : model.tree.depths[target]], model.tree.turns[target]
    )
    return math.prod(
        1 / (1 + math.exp(-2 * direction * (model.tables["nodes"][node] @ state)))
        for node, direction in path
    )


def baseline(rows, is_held_out):
    tokenized_docs = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_windowed_scoring_is_causal_and_scores_each_token_once(model):
    expected = [
        sum(
            math.log10(probability(model, text[:i], token_id))
            for i, token_id in enumerate(text)
        )
        for text in TEXTS
    ]
    assert model.log10_probabilities(IDS, BOUNDS) == pytest.approx(expected)
    assert sum(
        probability(model, [1, 2, 3, 4], token_id) for token_id in range(10)
    ) == pytest.approx(1)


def test_untrained_model_matches_unigram_model():
    counts = np.array([50, 20, 0, 9, 3, 3, 1, 0, 7, 4])
    expected = [
        np.log10((counts[text] + 1) / (counts + 1).sum()).sum() for text in TEXTS
    ]
    assert AttentionModel(counts).log10_probabilities(IDS, BOUNDS) == pytest.approx(
        expected, rel=1e-5
    )


def test_gradients_match_finite_differences(model):
    def compute_loss():
        return -model.log10_probabilities(IDS, BOUNDS).sum() * math.log(10)

    base_loss = compute_loss()
    for name, (rows, gradients) in model.gradients(
        *model.windows(IDS, BOUNDS)[:2]
    ).items():
        expected = np.zeros_like(model.tables[name])
        expected[rows] = gradients
        for index in np.ndindex(expected.shape):
            model.tables[name][index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                expected[index], abs=1e-3
            )
            model.tables[name][index] -= 1e-6


def test_attention_learns_dependencies_beyond_previous_token():
    # In the pattern "a 4 a", the token after the 4 repeats the token before it.
    rng = np.random.default_rng(0)
    repeated_ids = rng.integers(4, size=4000)
    ids = np.column_stack(
        [np.full(4000, 5), repeated_ids, np.full(4000, 4), repeated_ids]
    ).ravel()
    model = AttentionModel(np.bincount(ids, minlength=7))
    bounds = np.array([0, len(ids)])
    inputs, targets, _ = model.windows(ids, bounds)
    for batch in rng.integers(len(inputs), size=(400, 40)):
        model.learn(inputs[batch], targets[batch], 0.2)
    bits_per_group = -model.log10_probabilities(ids, bounds)[0] / math.log10(2) / 4000
    assert (
        1.9 < bits_per_group < 3
    )  # The entropy is 2 bits, and a bigram model needs 6.


@pytest.mark.parametrize("max_head_words", [0, 20, 1 << 20])
def test_baseline_matches_reference_on_edge_case_rows(spark, subwords, max_head_words):
    rows = [
        *enumerate([None, "", "unseen Kari", generate_text(0, 40_000), "É é\tKARI"]),
        *[(None, "kari mo")] * 2,
    ]
    rows += [
        (doc_id, generate_text(doc_id, 60, "south" if doc_id % 7 else "east"))
        for doc_id in range(10, 50)
    ]
    docs = documents(spark, rows)
    scored = score_documents(
        docs, subwords, col("doc_id") % 2 == 0, max_head_words=max_head_words
    ).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        baseline(rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0),
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in scored
    )
    assert len({round(row.score, 4) for row in scored if row.doc_id in (0, 1)}) == 1


def test_handles_empty_training_set_and_empty_input(spark, subwords):
    docs = documents(spark, [(1, "kari mo")])
    (row,) = score_documents(docs, subwords, lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert row.score == pytest.approx(
        -row.n_subwords * math.log10(subwords.size + 1), rel=1e-4
    )
    assert score_documents(docs.limit(0), subwords, lit(False)).isEmpty()


def test_ordered_held_out_text_scores_higher_than_shuffled_text(spark, subwords):
    words = "one two three four five six seven eight nine ten".split() * 20
    rows = [(doc_id, " ".join(words[doc_id % 10 :])) for doc_id in range(200)]
    rows += [
        (-1, " ".join(words)),
        (-2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored = score_documents(documents(spark, rows), subwords, col("doc_id") < 0)
    shuffled, ordered = sorted(scored.filter("held_out").collect())
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_scores_are_independent_of_partitioning(spark, subwords):
    docs = documents(spark, [(i, generate_text(i, 100)) for i in range(300)])
    schedule = TrainingSchedule(shard_ids=8000)
    runs = [
        score_documents(
            docs.repartition(count), subwords, lit(False), schedule=schedule
        )
        for count in (1, 16)
    ]
    single_partition_scores, multi_partition_scores = (
        [row.score for row in sorted(run.collect())] for run in runs
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-6)


def test_sample_documents(spark, small_tables):
    rows = (
        jobs.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = baseline(rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1)
    assert_same_rows(
        [row[:6] for row in jobs.document_likelihoods(spark, small_tables).collect()],
        expected,
    )
