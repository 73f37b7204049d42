"""Score text quality with a factorization machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, pmod, xxhash64

from carestrata.llm.arrays import (
    CHUNK_ROW_BITS,
    SparseRows,
    from_binary,
    sum_lists,
    offsets_to_list_indices,
    find_run_offsets,
    tally,
    to_binary,
)
from carestrata.llm.columns import make_chunked_udf
from carestrata.llm.factorization import FactorizationMachine
from carestrata.llm.words import LOWER_CASE, Words, hash_ngrams
from carestrata.operators.dedup import deduplicate

WORD_BITS = 14
METADATA_BUCKETS = 1 << 12
THRESHOLD = 0.3

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\n",
    "#$%&*+<=>@\\^_`|~",
    "\"'()-/[]{}",
)
_BYTE_CLASS_MASK = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_MIN_STD = 0.05
_FEATURES_SCHEMA = "columns binary, values binary, statistics binary"


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fixed-size quality classifier trained by ``fit_quality``.

    Attributes:
        metadata: SQL expressions whose values are used as categorical features.
        centre, spread: the mean and standard deviation of each structural statistic in the training set.
        extremes: each statistic's training minimum and maximum. Values are clipped to them to avoid extrapolation.
    """

    machine: FactorizationMachine
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray
    extremes: tuple[np.ndarray, np.ndarray]

    def features(
        self, word_features: SparseRows, statistics: np.ndarray, metadata: pa.ListArray
    ) -> SparseRows:
        """Append the statistics, scaled to roughly the norm of the word features, and the metadata to each row."""
        buckets = (
            metadata.flatten().to_numpy().reshape(len(statistics), len(self.metadata))
        )
        standardized = (statistics.clip(*self.extremes) - self.centre) / self.spread
        columns = np.hstack(
            [
                np.broadcast_to(np.arange(_NUM_STATISTICS), statistics.shape),
                _NUM_STATISTICS + buckets,
            ]
        )
        values = np.hstack(
            [standardized / np.sqrt(_NUM_STATISTICS), np.ones(buckets.shape)]
        )
        insert_positions = np.repeat(word_features.bounds[1:], columns.shape[1])
        return SparseRows(
            word_features.bounds
            + np.arange(len(word_features.bounds)) * columns.shape[1],
            np.insert(
                word_features.columns,
                insert_positions,
                (1 << WORD_BITS) + columns.ravel(),
            ),
            np.insert(word_features.values, insert_positions, values.ravel()),
        )

    def score(self, texts: pa.Array, metadata: pa.ListArray) -> dict[str, np.ndarray]:
        return {
            "score": self.machine.probabilities(
                self.features(*extract_features(texts), metadata)
            )
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    rank: int = 7,
    max_examples: int = 10_000,
    epochs: int = 4,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from documents joined on ``doc_id``.

    Null or invalid labels, null ids and labels without a matching document are dropped. Multiple labels for one id are
    averaged. Documents are deduplicated by id, keeping the text that sorts first. With no training examples, the model
    scores every text 0.5.

    Args:
        metadata: SQL expressions over ``docs``. Each value, including null, becomes a hashed feature.
        rank: the dimension of the latent factor vectors.
        max_examples: the maximum number of labelled documents to train on, sampled by id hash. Only their features
            are collected to the driver, and ``WORD_BITS`` bounds the feature count regardless of text length.
        epochs: the minimum number of passes over the training examples.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(
        "doc_id",
        col("text").cast("string"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    examples = (
        deduplicate(
            texts.join(broadcast(sampled_labels), "doc_id"),
            ["doc_id"],
            ["text", "metadata"],
        )
        .withColumn(
            "description",
            make_chunked_udf(_extract_packed_features, _FEATURES_SCHEMA)("text"),
        )
        .select("doc_id", "label", "metadata", "description.*")
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = from_binary(examples["statistics"], np.float64)[0].reshape(
        -1, _NUM_STATISTICS
    )
    observed = statistics if len(statistics) else np.zeros((1, _NUM_STATISTICS))
    machine = FactorizationMachine(
        (1 << WORD_BITS) + _NUM_STATISTICS + METADATA_BUCKETS, rank
    )
    std = np.maximum(observed.std(axis=0), _MIN_STD)
    clip_range = (observed.min(axis=0), observed.max(axis=0))
    model = QualityModel(
        machine, tuple(metadata), observed.mean(axis=0), std, clip_range
    )
    features = model.features(
        SparseRows.from_arrow(examples),
        statistics,
        examples["metadata"].combine_chunks(),
    )
    machine.fit(features, examples["label"].to_numpy(), epochs)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` (1 if score >= threshold) per row.

    Texts are never truncated, and null texts are scored as empty strings. Duplicate rows and null ids are preserved.
    Columns not referenced by the model's metadata are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_high_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, preserving all columns. Does not shuffle."""
    return docs.filter(_score_column(model) >= threshold)


def extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return unit-norm hashed bag-of-words vectors and structural statistics for a chunk of texts.

    The statistics cover byte class frequencies, word count, mean word length, the fractions of short and distinct
    words, word frequency concentration, and the fractions of duplicate trigrams and consecutively repeated words.
    """
    words = Words(texts, LOWER_CASE)
    hashes = words.hashes()
    text_indices = offsets_to_list_indices(words.bounds, np.uint64)
    word_count = np.maximum(np.diff(words.bounds), 1)

    def count_by_text(
        values: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = tally(
            row_indices << 64 - CHUNK_ROW_BITS | values >> CHUNK_ROW_BITS
        )
        return (
            keys,
            counts,
            np.searchsorted(
                keys >> 64 - CHUNK_ROW_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
            ),
        )

    keys, counts, row_offsets = count_by_text(hashes, text_indices)
    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    within_text = text_indices[2:] == text_indices[:-2]
    _, trigram_counts, trigram_offsets = count_by_text(
        hash_ngrams(hashes, 3)[within_text], text_indices[2:][within_text]
    )

    data, byte_offsets = from_binary(texts.fill_null(""), np.uint8)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(byte_offsets)
        ]
    )
    statistics = np.column_stack(
        [
            np.sqrt(
                byte_counts
                @ _BYTE_CLASS_MASK
                / np.maximum(np.diff(byte_offsets), 1)[:, None]
            ),
            np.log(word_count),
            1 / np.sqrt(word_count),
            np.log1p(sum_lists(words.lengths, words.bounds) / word_count),
            sum_lists((words.lengths <= 3).astype(np.int32), words.bounds) / word_count,
            np.diff(row_offsets) / word_count,
            np.sqrt(sum_lists(counts * counts, row_offsets)) / word_count,
            sum_lists(trigram_counts - 1, trigram_offsets) / word_count,
            np.bincount(
                text_indices[1:][is_consecutive_repeat].astype(np.int64),
                minlength=len(texts),
            )
            / word_count,
        ]
    )

    row_bucket_keys = keys >> 64 - CHUNK_ROW_BITS - WORD_BITS
    run_offsets = find_run_offsets(row_bucket_keys)
    row_offsets = np.searchsorted(run_offsets, row_offsets)
    term_frequencies = sum_lists(counts, run_offsets) / np.repeat(
        word_count, np.diff(row_offsets)
    )
    buckets = (row_bucket_keys[run_offsets[:-1]] & (1 << WORD_BITS) - 1).astype(
        np.int32
    )
    return (
        SparseRows(row_offsets, buckets, np.sqrt(term_frequencies, dtype=np.float32)),
        statistics,
    )


def _extract_packed_features(texts: pa.Array) -> dict[str, pa.Array]:
    word_features, statistics = extract_features(texts)
    return word_features.to_arrow() | {
        "statistics": to_binary(statistics, np.arange(len(texts) + 1) * _NUM_STATISTICS)
    }


def _metadata_buckets(expressions: Sequence[str]) -> Column:
    hashes = [
        xxhash64(lit(index), expr(sql).cast("string"))
        for index, sql in enumerate(expressions)
    ]
    return array(*(pmod(value, METADATA_BUCKETS) for value in hashes)).cast(
        "array<int>"
    )


def _score_column(model: QualityModel) -> Column:
    score_udf = make_chunked_udf(model.score, "score double")
    return score_udf(col("text").cast("string"), _metadata_buckets(model.metadata))[
        "score"
    ]
