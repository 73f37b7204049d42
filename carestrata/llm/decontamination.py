"""Find documents that contain a benchmark item, allowing for word substitutions, insertions and deletions.

Texts are compared word by word, ignoring case, punctuation and Unicode normalisation form. Tasks index the benchmark in
shards of bounded size and write the indexes to shared storage. The corpus is then read and hashed once, regardless of
the number of shards: each task searches a batch of its texts against every index in turn. Documents are never shuffled.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, pmod, struct, xxhash64

from carestrata.llm.arrays import (
    sizes_to_offsets,
    rechunk_batches,
    search_sorted,
    find_run_offsets,
    spans,
)
from carestrata.llm.cgk import WindowFilter, WindowIndex, find_closest_substring
from carestrata.llm.columns import spread, select_texts
from carestrata.llm.member_files import MemberReader, MemberWriter
from carestrata.llm.words import LETTERS_AND_DIGITS, Words
from carestrata.operators.joins import join_lookup, join_skewed
from carestrata.sources.storage import Storage
from carestrata.workspace import materialize, new_workspace

_LEAK_COLUMNS = ("doc_id", "item_id", "n_words", "edit_distance", "end_word")
_PASSAGE_WORDS = 64
"""Maximum passage length. CGK random walks diverge permanently on longer sequences, so longer items are split into
equal passages for the search. Any match of an item contains at least one of its passages at the same or a lower edit
rate. Verification always uses the whole item."""
_LENGTH_RATIO = 1.2
"""Maximum length ratio between passages that share a window index."""
_CHUNKS_PER_PASS = 16
"""Number of hashed text chunks that a task buffers. Each index is loaded once per buffer."""

_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a benchmark item.

    Attributes:
        edit_share: maximum number of word edits in a match, as a fraction of the item's word count.
        recall: required recall for matches with that many edits, whether they are insertions, deletions or
            substitutions, and whether scattered or clustered. Exact matches are always found.
    """

    edit_share: float = 0.2
    recall: float = 0.99

    def __post_init__(self):
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "Give an edit share below 0.5 and a recall between 0 and 1."
            )

    def edits(self, num_words: int) -> int:
        return math.floor(Fraction(str(self.edit_share)) * num_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    max_index_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item that it contains in full, verified by exact edit distance.

    ``benchmark`` must have ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, the item's ``n_words``,
    and the ``edit_distance`` and ``end_word`` of the closest match. Ties go to the earliest match.

    Texts and items that are null or have no words never match. Items with identical text are deduplicated to their
    lowest id. Texts and items are never truncated, duplicate documents are each reported, and null ids are preserved.
    Other columns are ignored. The result is empty if either input is empty.

    Args:
        max_index_bytes: approximate number of bytes of benchmark text per index.
    """
    items = benchmark.groupBy(col("text").cast("string").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / max_index_bytes
    )
    folder = Storage(docs.sparkSession).uri(
        new_workspace(docs.sparkSession, "benchmark-indexes")
    )

    def write_index(shard: pa.Table) -> pa.Table:
        writer = MemberWriter(folder, level=0)
        offset, length = writer.append(cloudpickle.dumps(BenchmarkIndex(shard, rule)))
        return pa.table(
            {"name": [writer.publish(".index")], "offset": [offset], "length": [length]}
        )

    shards = spread(
        items.withColumn("part", pmod(xxhash64("text"), num_shards)), "part"
    ).groupBy("part")
    indexes = shards.applyInArrow(
        write_index, "name string, offset long, length long"
    ).collect()
    schema = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
    return materialize(
        select_texts(docs).mapInArrow(
            partial(_search_indexes, folder, indexes), schema
        ),
        "leaks",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, and the ``item_id`` and ``edit_distance`` of the closest match for each row.

    Ties go to the lowest item id. Rows with the same ``doc_id``, including null, share their matches.
    """
    best_matches = find_leaks(docs, benchmark, rule).groupBy(
        struct("doc_id").alias("key")
    )
    best_matches = best_matches.agg(
        F.min(struct("edit_distance", "item_id")).alias("leak")
    )
    flagged = join_skewed(
        select_texts(docs).select("doc_id", struct("doc_id").alias("key")),
        best_matches,
        ["key"],
        "left",
    )
    return flagged.select(
        "doc_id",
        isnotnull("leak").alias("contaminated"),
        "leak.item_id",
        "leak.edit_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    contaminated_keys = find_leaks(docs, benchmark, rule).select(join_key).distinct()
    return join_lookup(
        docs.select(join_key, struct("*").alias("row")),
        contaminated_keys,
        ["key"],
        "anti",
    ).select("row.*")


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised word hashes and per-text offsets. In scripts without spaces, each character is a word."""
    normalised = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    segmented = pc.replace_substring_regex(
        pa.array(normalised, pa.string()),
        f"{_NON_ASCII_SYMBOL_PATTERN}|({_UNSPACED_SCRIPTS})",
        r" \1 ",
    )
    words = Words(segmented, LETTERS_AND_DIGITS)
    return words.hashes(), words.bounds


class BenchmarkIndex:
    """Search index over the passages of a benchmark shard, with one ``WindowIndex`` per passage length bin."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        word_hashes, offsets = hash_words(items["text"])
        self._items = [
            (item_id, word_hashes[start:end], rule.edits(end - start))
            for item_id, (start, end) in zip(
                items["item_id"].to_pylist(), pairwise(offsets.tolist())
            )
            if end > start
        ]
        passages_by_item = [
            np.array_split(item, math.ceil(len(item) / _PASSAGE_WORDS))
            for _, item, _ in self._items
        ]
        passages = [passage for parts in passages_by_item for passage in parts]
        self._owners = np.repeat(
            np.arange(len(passages_by_item)), [len(parts) for parts in passages_by_item]
        )
        self._offsets = np.array(
            [
                offset
                for parts in passages_by_item
                for offset in sizes_to_offsets([*map(len, parts)])[:-1]
            ]
        )
        self._classes = np.array(
            [int(math.log(len(passage), _LENGTH_RATIO)) for passage in passages]
        )

        max_edits = np.array([rule.edits(len(passage)) for passage in passages])
        self._indexes = {}
        self._filter = WindowFilter(passages, max_edits) if passages else None
        for length_bin in np.unique(self._classes):
            bin_passages = {
                passage_id: passages[passage_id]
                for passage_id in np.flatnonzero(self._classes == length_bin)
            }
            self._indexes[length_bin] = WindowIndex(
                bin_passages, int(max_edits[list(bin_passages)].max()), rule.recall
            )

    def leaks(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``find_leaks`` rows for the output of ``hash_words``, with each text's row index in place of its id."""
        if not self._items:
            return
        # Pad the texts so that no window spans two of them, and so that a window can start before a text's first word.
        padding = 2 * _PASSAGE_WORDS
        sizes = np.diff(offsets)
        padded_offsets = sizes_to_offsets(sizes + 2 * padding)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[spans(padded_offsets[:-1] + padding, sizes)] = word_hashes

        passage_ids, starts = np.divmod(self._collisions(padded_hashes), 1 << 32)
        rows = np.searchsorted(padded_offsets, starts, "right") - 1
        pair_keys = self._owners[passage_ids] << 32 | rows
        item_starts = (
            starts - padded_offsets[rows] - padding - self._offsets[passage_ids]
        )
        order = np.lexsort((item_starts, pair_keys))
        for start, end in pairwise(find_run_offsets(pair_keys[order]).tolist()):
            item_index, row = divmod(int(pair_keys[order[start]]), 1 << 32)
            item_id, item, max_edits = self._items[item_index]
            distance, end_word = _verify_candidates(
                item,
                word_hashes[offsets[row] : offsets[row + 1]],
                item_starts[order[start:end]],
            )
            if distance <= max_edits:
                yield row, item_id, len(item), distance, end_word

    def _collisions(self, word_hashes: np.ndarray) -> np.ndarray:
        candidates = self._filter.hopeful_windows(word_hashes)
        length_bins = self._classes[candidates >> 32]
        collisions = [candidates[:0]]
        for length_bin, index in self._indexes.items():
            batches = index.collisions(
                word_hashes,
                np.unique(candidates[length_bins == length_bin] & 0xFFFFFFFF),
            )
            collisions += [
                batch[search_sorted(candidates, batch)[1]] for batch in batches
            ]
        return np.concatenate(collisions)


def _search_indexes(
    folder: str,
    indexes: Sequence[tuple[str, int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hashed_chunks = (
        (chunk["doc_id"].to_pylist(), hash_words(chunk["text"]))
        for chunk in rechunk_batches(batches, "text")
    )
    with MemberReader(folder) as reader:
        while buffered_chunks := list(islice(hashed_chunks, _CHUNKS_PER_PASS)):
            for location in indexes:
                index = cloudpickle.loads(reader.read(*location))
                leaks = [
                    (doc_ids[row], *leak)
                    for doc_ids, hashed_texts in buffered_chunks
                    for row, *leak in index.leaks(*hashed_texts)
                ]
                if leaks:
                    yield pa.record_batch(
                        [pa.array(column, pa.int64()) for column in zip(*leaks)],
                        list(_LEAK_COLUMNS),
                    )


def _verify_candidates(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> tuple[int, int]:
    """Return the best ``find_closest_substring`` result around the item-sized windows at ``starts``, merging overlaps."""
    results = []
    for region_starts in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * len(item)) + 1
    ):
        start = max(region_starts[0] - len(item), 0)
        end = max(region_starts[-1] + 2 * len(item), 0)
        distance, end_word = find_closest_substring(
            item.tolist(), text[start:end].tolist()
        )
        results.append((distance, start + end_word))
    return min(results)
