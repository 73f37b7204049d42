"""Find near-duplicates of short passages using a CGK embedding, bit-sampling LSH and exact edit distance.

See Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit Distance in the Low
Distance Regime" (STOC 2016). At each step, a random *walk* emits the symbol at its pointer and advances by a random bit
that depends on the step and the symbol. Walks over two similar strings quickly realign after each edit, so a small edit
distance becomes a small Hamming distance. Each LSH *table* is keyed on a few sampled steps of one walk. These steps are
close together because mismatches occur in bursts. Symbols are 64-bit word hashes, and zero means no word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from carestrata.llm.arrays import sizes_to_offsets, spans, tally
from carestrata.llm.words import hash_ngrams

_SAMPLED_STEPS = 4
_SAMPLE_SPACING = 3
_TABLES_PER_WALK = 6
_WALK_COUNTS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)
_TRIALS = 400
_MIN_MATCHING_NGRAMS = 5

# Insertion, substitution and deletion, encoded as the left shift each applies to the following symbols.
_EDIT_KINDS = (-1, 0, 1)
_SYMBOLS_PER_BATCH = 1 << 20


class RandomWalks:
    """Seeded CGK walks over windows of ``length`` symbols. Increasing ``count`` leaves the earlier walks unchanged."""

    def __init__(self, length: int, count: int):
        self.length = length
        self.count = count
        num_steps = 2 * length
        rngs = [np.random.default_rng([length, walk]) for walk in range(count)]
        shape = (_TABLES_PER_WALK, _SAMPLED_STEPS)
        self._coins = np.array(
            [rng.integers(1 << 32, size=num_steps, dtype=np.uint32) | 1 for rng in rngs]
        )
        first_steps = np.array(
            [rng.integers(num_steps, size=(_TABLES_PER_WALK, 1)) for rng in rngs]
        )
        jitter = np.array([rng.integers(_SAMPLE_SPACING, size=shape) for rng in rngs])
        self._samples = (
            first_steps + _SAMPLE_SPACING * np.arange(_SAMPLED_STEPS) + jitter
        ) % num_steps
        self._factors = np.array(
            [rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1 for rng in rngs]
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings indexed by step, walk and window. A walk that reaches the last symbol repeats it."""
        num_steps = 2 * self.length
        symbols = (
            (windows >> 32)
            .astype(np.uint32)[:, np.minimum(np.arange(num_steps), self.length - 1)]
            .ravel()
        )
        pointers = np.tile(np.arange(len(windows)) * num_steps, (self.count, 1))
        embeddings = np.empty((num_steps, *pointers.shape), np.uint32)
        for step in range(num_steps):
            symbols.take(pointers, out=embeddings[step], mode="clip")
            pointers += embeddings[step] * self._coins[:, step, None] >> 31
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Hash the windows at ``starts`` in batches, yielding each batch's offset and LSH keys by table and window."""
        batch_size = max(
            _SYMBOLS_PER_BATCH // (self._coins.size + self._samples.size), 1
        )
        walk_indices = np.arange(self.count)[:, None, None]
        for offset in range(0, len(starts), batch_size):
            embeddings = self.embed(
                symbols[
                    starts[offset : offset + batch_size, None] + np.arange(self.length)
                ]
            )
            keys = (
                embeddings[self._samples, walk_indices] * self._factors[..., None]
            ).sum(axis=2)
            yield offset, keys.reshape(self.count * _TABLES_PER_WALK, -1)


def calibrate_walks(
    length: int, passage_length: int, num_edits: int, recall: float
) -> RandomWalks:
    """Return the fewest walks that reach the target recall on copies with ``num_edits`` edits, for every edit pattern.

    The known bounds on CGK's distortion are too loose to size an index, so the collision rate is measured on simulated
    copies, allowing only half the target miss rate. Each copy is tested in the two windows aligned with its start and
    end, whereas a real search also tests the windows in between.
    """
    rng = np.random.default_rng([length, num_edits])
    margin = 2 * num_edits
    patterns = list(
        product([*zip(_EDIT_KINDS), _EDIT_KINDS], ("even", "random", "bunched"))
    )
    padded_length = passage_length + 2 * margin
    originals = rng.integers(
        1 << 64, size=(len(patterns), _TRIALS, padded_length), dtype=np.uint64
    )
    edited = [
        _apply_random_edits(rng, texts, margin, num_edits, *pattern)
        for texts, pattern in zip(originals, patterns)
    ]
    copies, length_deltas = map(np.concatenate, zip(*edited))

    walks_needed = np.full(len(copies), np.inf)
    for count in _WALK_COUNTS:
        walks, missed = RandomWalks(length, count), np.flatnonzero(walks_needed > count)
        starts = missed * padded_length + margin
        inputs = [
            (originals, starts),
            (copies, starts),
            (copies, starts + length_deltas[missed]),
        ]
        for (offset, original_keys), (_, start_keys), (_, end_keys) in zip(
            *(walks.keys(symbols.ravel(), pos) for symbols, pos in inputs)
        ):
            collided = (original_keys == start_keys) | (original_keys == end_keys)
            trials = missed[offset : offset + collided.shape[1]]
            walks_needed[trials] = np.where(
                collided.any(axis=0),
                collided.argmax(axis=0) // _TABLES_PER_WALK + 1,
                np.inf,
            )
        min_walks = np.quantile(
            walks_needed.reshape(len(patterns), -1),
            (1 + recall) / 2,
            axis=1,
            method="higher",
        ).max()
        if min_walks <= count:
            return RandomWalks(length, int(min_walks))
    raise ValueError(
        f"No practical number of walks finds {recall:.1%} of the copies with {num_edits} edits."
    )


def _apply_random_edits(
    rng: np.random.Generator,
    texts: np.ndarray,
    margin: int,
    num_edits: int,
    edit_kinds: Sequence[int],
    spacing: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly edit each row between its margins. Return the edited rows and each edited region's change in length."""
    (count, padded_length), columns = texts.shape, np.arange(texts.shape[1])
    length = padded_length - 2 * margin
    edit_indices = np.arange(num_edits)[:, None]
    positions = {
        "even": (edit_indices * length + rng.integers(length, size=count))
        // max(num_edits, 1),
        "random": np.sort(
            rng.random((length, count)).argsort(axis=0)[:num_edits], axis=0
        ),
        "bunched": edit_indices + rng.integers(length - num_edits + 1, size=count),
    }[spacing]
    shifts = rng.choice(edit_kinds, size=positions.shape)
    for position, shift in zip(margin + positions[::-1, :, None], shifts[:, :, None]):
        texts = np.take_along_axis(
            texts, (columns + shift * (columns >= position)) % padded_length, axis=1
        )
        new_symbols = rng.integers(1 << 64, size=(count, 1), dtype=np.uint64)
        texts = np.where((columns == position) & (shift < 1), new_symbols, texts)
    return texts, -shifts.sum(axis=0)


class WindowIndex:
    """An LSH index over passages of similar length. The window length is that of the shortest passage.

    Args:
        passages: the symbols of each passage, keyed by passage id.
        max_edits: the maximum number of edits allowed in a copy of the longest passage.
    """

    def __init__(self, passages: dict[int, np.ndarray], max_edits: int, recall: float):
        lengths = np.array([len(symbols) for symbols in passages.values()])
        self.walks = calibrate_walks(
            int(lengths.min()), int(lengths.max()), max_edits, recall
        )

        symbols = np.concatenate(list(passages.values()))
        starts = np.cumsum(lengths) - lengths
        keys = np.hstack([batch for _, batch in self.walks.keys(symbols, starts)])
        self._passages = _PostingLists(
            keys.ravel(), np.tile(np.array(list(passages), np.int32), len(keys))
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield LSH collisions between passages and the windows at ``starts``, as ``passage_id << 32 | start``."""
        for offset, keys in self.walks.keys(symbols, starts):
            key_indices, passage_ids = self._passages.look_up(keys.ravel())
            yield tally(
                passage_ids.astype(np.int64) << 32
                | starts[offset + key_indices % keys.shape[1]]
            )[0]


class WindowFilter:
    """An n-gram prefilter that avoids embedding windows that cannot contain a copy. It has no false negatives.

    An edit breaks at most two bigrams of a passage and shifts later ones by at most one position. The filter indexes
    each passage's rarest bigrams, a few more than its edit budget can break, and requires that surplus to match at
    nearly the same alignment. Matches are counted per passage, so a larger benchmark does not weaken the filter. Very
    short passages use unigrams.
    """

    def __init__(self, passages: Sequence[np.ndarray], edit_budgets: np.ndarray):
        lengths = np.array([len(passage) for passage in passages])
        self._budgets = edit_budgets
        widths = np.where(lengths - 1 > 2 * edit_budgets, 2, 1)
        sizes = lengths - widths + 1
        self._widths = np.unique(widths)
        self._needed = np.minimum(sizes - widths * edit_budgets, _MIN_MATCHING_NGRAMS)

        ngrams = np.concatenate(
            [hash_ngrams(passage, width) for passage, width in zip(passages, widths)]
        )
        _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
        passage_ids = np.repeat(np.arange(len(passages)), sizes)
        offsets = sizes_to_offsets(sizes)
        rarest = np.lexsort((counts[inverse], passage_ids))[
            spans(offsets[:-1], widths * edit_budgets + self._needed)
        ]
        self._listed = _PostingLists(ngrams[rarest], rarest.astype(np.int32))
        self._shifts = (passage_ids << 32) - spans(0, sizes)

    def hopeful_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return the sorted candidate windows, as ``passage_id << 32 | start``.

        These include every window aligned with the start or end of a copy.
        """
        matches = [
            self._listed.look_up(hash_ngrams(symbols, width)) for width in self._widths
        ]
        positions, ngram_indices = map(np.concatenate, zip(*matches))
        alignments = positions + self._shifts[ngram_indices]
        order = np.argsort(alignments)
        alignments = alignments[order]
        edit_budgets = self._budgets[alignments >> 32]
        min_matches = self._needed[alignments >> 32]
        last_indices = (
            np.searchsorted(alignments, alignments + edit_budgets, "right") - 1
        )
        # Repetition in the text or the passage matches the same n-gram many times. Count each such run once.
        run_ids = [
            np.cumsum(np.diff(indices[order], prepend=-1) != 0)
            for indices in (ngram_indices, positions)
        ]
        is_candidate = (
            np.minimum(*[ids[last_indices] - ids + 1 for ids in run_ids]) >= min_matches
        )
        ends = (alignments + edit_budgets + 1)[is_candidate]
        starts = np.maximum(
            (alignments - edit_budgets)[is_candidate], np.append(0, ends)[:-1]
        )
        return spans(starts, ends - starts)


class _PostingLists:
    """An inverted index that maps each 64-bit hash to any number of values."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]
        self._filter = _BloomFilter(hashes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``hashes`` and the stored value for every match."""
        candidates = np.flatnonzero(self._filter.may_hold(hashes))
        candidates = candidates[np.argsort(hashes[candidates])]
        starts, ends = (
            np.searchsorted(self._hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self._values[spans(starts, ends - starts)],
        )


class _BloomFilter:
    """A Bloom filter that sets one bit per hash, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = 64 - (len(hashes).bit_length() + 4)
        self._bits = np.zeros(1 << 61 - self._shift, np.uint8)
        np.bitwise_or.at(self._bits, *self._places(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return self._bits[byte_indices] & bit_masks != 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)


def find_closest_substring(
    passage: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from the passage to any substring of the text, and the first such match's end.

    Uses Myers' bit-vector algorithm (JACM 1999), which encodes a dynamic programming column in two integers.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(passage):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(passage)) - 1
    high_bit = 1 << len(passage) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(passage)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = match_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
