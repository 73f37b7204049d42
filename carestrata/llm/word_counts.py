"""Exact word counts of a corpus, for a unigram baseline. Words are identified by 64-bit hashes.

The vocabulary grows with the corpus, so only its *head*, a bounded number of the most frequent words, is sent to the
tasks. The remaining tail words are looked up with a join, which avoids skew because it excludes the frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    log10,
    zeroifnull,
)

from carestrata.llm.arrays import (
    sizes_to_offsets,
    rechunk_batches,
    search_sorted,
    sum_lists,
    find_run_offsets,
)
from carestrata.llm.words import LOWER_CASE, Lexicon, Words
from carestrata.operators.joins import join_skewed
from carestrata.workspace import materialize

SMOOTHING = 0.5
LOOKUP_SCHEMA = "n_words long, log_counts double, rare_words array<long>"

_MAX_BUFFERED_WORDS = 1 << 22


@dataclass(frozen=True, eq=False)
class FrequentWords:
    """Hashes and counts of the most frequent words (the vocabulary head), sorted by hash."""

    hashes: np.ndarray
    counts: np.ndarray

    def look_up(self, lexicon: Lexicon) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's word count, sum of log10 smoothed head-word counts, and non-head word hashes."""
        indices, found = search_sorted(self.hashes, lexicon.hashes)
        log_counts = np.zeros(len(indices))
        log_counts[found] = np.log10(self.counts[indices[found]] + SMOOTHING)
        rare_indices = np.flatnonzero(~found[lexicon.codes])
        offsets = lexicon.words.bounds
        rare_hashes = lexicon.hashes[lexicon.codes[rare_indices]].view(np.int64)
        return {
            "n_words": np.diff(offsets),
            "log_counts": sum_lists(log_counts[lexicon.codes], offsets),
            "rare_words": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets).astype(np.int32), rare_hashes
            ),
        }


class WordCounts:
    """Word counts over ``text``, with A-Z lower-cased, plus the ``total`` and ``distinct`` number of words."""

    def __init__(self, texts: DataFrame, max_head_words: int):
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        histogram = (
            counts.groupBy(length(F.bin("count")).alias("bits"))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        bits, n_words, n_occurrences = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        self.distinct = int(n_words.sum())
        self.total = int(n_occurrences.sum())

        in_head = length(F.bin("count")) > int(
            bits[sizes_to_offsets(n_words)[1:] > max_head_words].max(initial=0)
        )
        head = counts.filter(in_head).toArrow()
        hashes = head["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.head = FrequentWords(hashes[order], head["count"].to_numpy()[order])
        self._tail = counts.filter(~in_head)

    def complete(self, head_stats: DataFrame, key: str) -> DataFrame:
        """Add the tail-word counts to rows with the ``LOOKUP_SCHEMA`` columns.

        Return ``key``, ``n_words``, ``n_known`` and ``log_counts`` summed over all words.
        """
        tail_stats = (
            join_skewed(
                head_stats.select(key, explode("rare_words").alias("word")),
                self._tail,
                ["word"],
                "left",
            )
            .groupBy(key)
            .agg(
                count_if(isnull("count")).alias("unknown"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
            )
        )
        return head_stats.join(tail_stats, key, "left").select(
            key,
            "n_words",
            (col("n_words") - zeroifnull("unknown")).alias("n_known"),
            (col("log_counts") + zeroifnull("rare_log_counts")).alias("log_counts"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a few million words at a time, so Spark gets one row per distinct word, not per occurrence."""

    def flush_counts(hash_chunks: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(hash_chunks)
        hash_chunks.clear()
        hashes.sort()
        run_offsets = find_run_offsets(hashes)
        return pa.record_batch(
            {"word": hashes[run_offsets[:-1]], "count": np.diff(run_offsets)}
        )

    buffer = []
    for chunk in rechunk_batches(batches, "text"):
        buffer.append(Words(chunk["text"], LOWER_CASE).hashes().view(np.int64))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield flush_counts(buffer)
    if buffer:
        yield flush_counts(buffer)
