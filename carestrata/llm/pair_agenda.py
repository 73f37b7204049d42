"""Byte-pair encoding (BPE): merge adjacent symbols into vocabulary pieces, highest score first.

A text's merge candidates are the adjacent symbol pairs that form a piece. Each step merges the highest-scoring
candidate (the leftmost on ties) and considers the two new pairs this creates, until no candidates remain. A symbol is
a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from carestrata.llm.arrays import sizes_to_offsets, spans

MAX_VECTORIZED_LENGTH = 64
"""Texts with more symbols than this are merged using a heap. Does not affect results."""

_NONE = -1
_NUM_CODE_POINTS = 0x110000


class BpeMerger:
    """Applies a vocabulary's BPE merges, given the ids of the pieces that can occur in text and every id's score."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        self._symbols = self.size + np.arange(_NUM_CODE_POINTS, dtype=np.int32)
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id

        def to_symbol(part: str) -> int:
            return (
                int(self._symbols[ord(part)])
                if len(part) == 1
                else ids.get(part, _NONE)
            )

        splits = ((piece, pos) for piece in ids for pos in range(1, len(piece)))
        pairs = {
            to_symbol(piece[:pos]) << 32 | to_symbol(piece[pos:]): ids[piece]
            for piece, pos in splits
        }
        self._pieces = {pair: piece_id for pair, piece_id in pairs.items() if pair >= 0}
        self._pair_index = pd.Index(list(self._pieces), np.int64)
        # Both tables end with a sentinel entry, selected by indexing with _NONE (-1).
        self._piece_table = np.array([*self._pieces.values(), _NONE])
        self._ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], self.size
        )

    def merge(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols and their offsets for a batch of texts. Every text must be non-empty."""
        sizes = np.diff(offsets)
        starts = offsets[:-1] + np.arange(1, len(offsets))
        symbols = np.insert(self._symbols[code_points].astype(np.int64), offsets, _NONE)
        is_short = sizes <= MAX_VECTORIZED_LENGTH
        self._merge_side_by_side(symbols, starts[is_short], sizes[is_short])
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            padded_span = slice(start - 1, start + size + 1)
            symbols[padded_span] = self._merge_by_heap(symbols[padded_span].tolist())
        remaining = np.flatnonzero(symbols != _NONE)
        return symbols[remaining], np.searchsorted(
            remaining, np.append(starts, len(symbols))
        )

    def _spelled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._piece_table[self._pair_index.get_indexer(left << 32 | right)]

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge many short texts in place, applying one merge per text in each vectorized step."""
        candidates = self._spelled(symbols[:-1], symbols[1:])
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        while len(starts):
            positions = spans(starts, sizes)
            best_pos = (
                np.minimum.reduceat(
                    self._ranks[candidates[positions]] << 32 | positions,
                    sizes_to_offsets(sizes)[:-1],
                )
                & 0xFFFFFFFF
            )
            can_merge = candidates[best_pos] != _NONE
            starts = starts[can_merge]
            sizes = sizes[can_merge]
            left = best_pos[can_merge]
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = (
                candidates[left],
                _NONE,
                _NONE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left])
            candidates[changed] = self._spelled(
                symbols[changed], symbols[next_pos[changed]]
            )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long text using a priority queue, skipping stale entries whose symbols have changed."""
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> int:
            return self._pieces.get(
                symbols[left] << 32 | symbols[next_pos[left]], _NONE
            )

        def push_candidate(left: int) -> None:
            if (piece_id := lookup_merge(left)) != _NONE:
                heapq.heappush(heap, (self._ranks.item(piece_id), left, piece_id))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                symbols[left], symbols[right], next_pos[left] = (
                    piece_id,
                    _NONE,
                    next_pos[right],
                )
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols
