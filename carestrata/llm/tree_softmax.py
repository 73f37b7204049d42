"""Hierarchical softmax over a Huffman tree of token ids.

See Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (AISTATS 2005). A token's probability
is the product of the branch probabilities on its path, so the distribution is exactly normalised over the vocabulary,
while scoring a token takes one inner product per bit of its Huffman code: about nine instead of fifty thousand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from carestrata.llm.arrays import (
    sizes_to_offsets,
    group_by_key,
    find_run_offsets,
    spans,
)

_MAX_PACK_SIZE = 128
_MAX_MARGIN = 20


class TreeSoftmax:
    """Hierarchical softmax with a Huffman tree built from token counts.

    The inner product of a node vector and a hidden state is half the log odds of taking the right branch. When these
    products equal ``priors``, the tree yields the unigram distribution with add-one smoothing.
    """

    def __init__(self, counts: np.ndarray):
        vocab_size = len(counts)
        heap = sorted(zip((counts + 1).tolist(), range(vocab_size)))
        parents = np.full(2 * vocab_size - 1, -1)
        signs = np.zeros(2 * vocab_size - 1, np.int8)
        self.priors = np.zeros(vocab_size - 1, np.float32)
        for node in range(vocab_size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left] = parents[right] = vocab_size + node
            signs[left], signs[right] = -1, 1
            self.priors[node] = np.log(right_count / left_count) / 2
            heapq.heappush(heap, (left_count + right_count, vocab_size + node))

        current_nodes = np.arange(vocab_size)
        paths = []
        directions = []
        while (parents[current_nodes] >= 0).any():
            directions.append(signs[current_nodes])
            current_nodes = parents[current_nodes]
            paths.append((current_nodes - vocab_size).astype(np.int32))
        self.paths = np.column_stack(paths)
        self.turns = np.column_stack(directions)
        self.depths = np.count_nonzero(self.turns, axis=1)
        self.by_depth = np.argsort(self.depths, kind="stable")
        self.ranks = np.argsort(self.by_depth)

    def log_probabilities(
        self, node_vectors: np.ndarray, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its hidden state, or zero for negative targets."""
        packs = _TargetPacks(self, states, targets)
        log_probs = np.zeros(len(packs.states))
        for slots, packed_states, path, directions in packs.by_depth():
            margins = (
                node_vectors.take(path, axis=0) * (-2 * directions)
            ) @ packed_states.transpose(0, 2, 1)
            odds = np.exp(
                margins.clip(-_MAX_MARGIN, _MAX_MARGIN, out=margins), out=margins
            )
            odds += 1
            log_probs[slots] = -np.log(odds.prod(axis=1, dtype=np.float64)).ravel()
        return log_probs[packs.slots]

    def gradients(
        self, node_vectors: np.ndarray, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the state gradients, node indices (with duplicates) and matching node gradients of the summed loss."""
        packs = _TargetPacks(self, states, targets)
        state_grads = np.zeros_like(packs.states)
        node_indices = []
        node_grads = []
        for slots, packed_states, path, directions in packs.by_depth():
            path_vectors = node_vectors.take(path, axis=0)
            errors = path_vectors @ packed_states.transpose(0, 2, 1)
            np.subtract(np.tanh(errors, out=errors), directions, out=errors)
            np.matmul(
                errors.transpose(0, 2, 1),
                path_vectors,
                out=state_grads[slots].reshape(packed_states.shape),
            )
            node_indices.append(path.ravel())
            node_grads.append((errors @ packed_states).reshape(path.size, -1))
        return (
            state_grads.take(packs.slots, axis=0),
            np.concatenate(node_indices),
            np.concatenate(node_grads),
        )


class _TargetPacks:
    """Hidden states packed by target, so each pack is scored against its path in one small matrix multiplication.

    Tokens at the same depth have similar frequencies, so they share a pack size and one batched multiplication. Unused
    slots are zero-padded and do not contribute to any gradient. All negative targets map to a trailing dummy slot.
    """

    def __init__(self, tree: TreeSoftmax, states: np.ndarray, targets: np.ndarray):
        valid_indices = np.flatnonzero(targets >= 0)
        ranks, order, offsets = group_by_key(tree.ranks[targets[valid_indices]])
        self._tree, self._ids = tree, tree.by_depth[ranks]
        self._depths = tree.depths[self._ids]
        counts = np.diff(offsets)
        self._sizes = (len(valid_indices) >> self._depths + 1).clip(2, _MAX_PACK_SIZE)
        self._packs = -(-counts // self._sizes)
        self._bounds = sizes_to_offsets(self._packs * self._sizes)

        self.slots = np.full(len(targets), self._bounds[-1])
        self.slots[valid_indices[order]] = spans(self._bounds[:-1], counts)
        row_dtype = np.dtype((np.void, states[0].nbytes))
        self.states = np.zeros((self._bounds[-1] + 1, states.shape[1]), states.dtype)
        self.states.view(row_dtype).put(self.slots, states.view(row_dtype))

    def by_depth(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, yield the slot range, the packed states, and each pack's path and branch directions."""
        for start, end in pairwise(find_run_offsets(self._depths).tolist()):
            ids, depth = (
                np.repeat(self._ids[start:end], self._packs[start:end]),
                self._depths[start],
            )
            slots = slice(self._bounds[start], self._bounds[end])
            packed_states = self.states[slots].reshape(len(ids), self._sizes[start], -1)
            path, directions = (
                table.take(ids, axis=0)[:, :depth]
                for table in (self._tree.paths, self._tree.turns)
            )
            yield slots, packed_states, path, directions[..., None].astype(
                packed_states.dtype
            )
