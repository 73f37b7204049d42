"""A causal self-attention language model in NumPy: one layer, a residual connection and a hierarchical softmax.

With a single layer, the query, key and value projections depend only on the token id, so each token learns those three
vectors directly alongside its embedding. Position is encoded as a learned relative position bias.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from carestrata.llm.arrays import sizes_to_offsets, sum_lists, spans, sum_by_key
from carestrata.llm.tree_softmax import TreeSoftmax

_SCORING_BATCH_WINDOWS = 1 << 14
_CACHED_WINDOWS = 1 << 9
"""Windows per attention batch, small enough for the arrays to stay in the CPU cache."""
_MAX_ATTENTION_LOGIT = 30


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. The defaults are small enough to train and score a corpus on CPUs.

    Attributes:
        width: embedding dimension. The last component is always 1, which provides the softmax tree's bias terms.
        head_width: query, key and value dimension. The attention output is added to the embedding's first components.
        window: number of tokens per window.
        stride: number of tokens predicted at the end of each window. The rest overlaps the previous window as context.
    """

    width: int = 16
    head_width: int = 8
    window: int = 16
    stride: int = 12

    def __post_init__(self):
        if not (0 < self.stride <= self.window and 0 < self.head_width < self.width):
            raise ValueError(
                "The stride must be between 1 and the window, and the head narrower than an embedding."
            )


class ContextWindows(NamedTuple):
    """Token sequences split into context windows.

    Attributes:
        inputs: token ids of each window.
        targets: target ids for the last positions of each window, negative past the end of the text.
        bounds: offsets delimiting the windows of each text.
    """

    inputs: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray


class _AttentionActivations(NamedTuple):
    """Hidden states at the prediction positions, plus the intermediate activations needed for backpropagation."""

    states: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    context: np.ndarray


class AttentionModel:
    """A language model over token ids up to ``end_id``, which is both the end-of-text token and the left padding.

    ``tables`` holds all parameters as rows: each token's embedding and query in ``asking``, and its key and value in
    ``offered``. ``squares`` has one Adagrad accumulator per row.
    """

    def __init__(
        self, token_counts: np.ndarray, shape: ModelShape = ModelShape(), seed: int = 0
    ):
        self.shape = shape
        self.end_id = len(token_counts) - 1
        self.tree = TreeSoftmax(token_counts)
        rng = np.random.default_rng(seed)
        self.tables = {
            "asking": 0.1
            * rng.standard_normal(
                (len(token_counts), shape.width + shape.head_width), np.float32
            ),
            "offered": 0.1
            * rng.standard_normal(
                (len(token_counts), 2 * shape.head_width), np.float32
            ),
            "nodes": np.zeros((self.end_id, shape.width), np.float32),
            "distances": np.zeros((shape.window, 1), np.float32),
        }
        self.tables["nodes"][:, -1] = self.tree.priors
        self.squares = {
            name: np.full(len(table), 0.1, np.float32)
            for name, table in self.tables.items()
        }
        self._distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)

    def windows(self, token_ids: np.ndarray, offsets: np.ndarray) -> ContextWindows:
        """Build overlapping windows in which each token is a target exactly once. No window spans two texts."""
        window = self.shape.window
        stride = self.shape.stride
        sizes = np.diff(offsets)
        left_padding = window - stride + 1
        window_counts = -(-sizes // stride)
        starts = sizes_to_offsets(left_padding + window_counts * stride)
        window_offsets = sizes_to_offsets(window_counts)
        padded_ids = np.full(starts[-1] + window, self.end_id, np.int32)
        padded_ids[spans(starts[:-1] + left_padding, sizes)] = token_ids
        targets = np.full(window_offsets[-1] * stride, -1, np.int32)
        targets[spans(window_offsets[:-1] * stride, sizes)] = token_ids
        window_starts = np.repeat(starts[:-1], window_counts) + stride * spans(
            0, window_counts
        )
        return ContextWindows(
            sliding_window_view(padded_ids, window)[window_starts],
            targets.reshape(-1, stride),
            window_offsets,
        )

    def log10_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the total log10 probability of each text."""
        inputs, targets, window_offsets = self.windows(token_ids, offsets)
        window_log_probs = np.zeros(len(inputs))
        gate = self._gate()
        for batch in _batch_slices(len(inputs), _SCORING_BATCH_WINDOWS):
            windows = inputs[batch]
            states = np.concatenate(
                [
                    self._attend(windows[chunk], gate).states
                    for chunk in _batch_slices(len(windows))
                ]
            )
            log_probs = self.tree.log_probabilities(
                self.tables["nodes"], states, targets[batch].ravel()
            )
            window_log_probs[batch] = log_probs.reshape(-1, self.shape.stride).sum(
                axis=1
            )
        return sum_lists(window_log_probs, window_offsets) / np.log(10)

    def learn(
        self, inputs: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Run one sparse Adagrad step on a batch of windows, updating only the parameter rows it uses."""
        for name, (rows, gradients) in self.gradients(inputs, targets).items():
            self.squares[name][rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
            )
            self.tables[name][rows] -= (
                gradients * (learning_rate / np.sqrt(self.squares[name][rows]))[:, None]
            )

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the gradients of the total negative log-likelihood as ``(row indices, gradients)`` per table."""
        width = self.shape.width
        head_width = self.shape.head_width
        gate = self._gate()
        activations = [
            self._attend(inputs[chunk], gate) for chunk in _batch_slices(len(inputs))
        ]
        states = np.concatenate([activation.states for activation in activations])
        grad_states, nodes, grad_nodes = self.tree.gradients(
            self.tables["nodes"], states, targets.ravel()
        )
        grad_states[:, -1] = 0
        grad_states = grad_states.reshape(*targets.shape, width)

        grad_embed_query = np.empty((*targets.shape, width + head_width), states.dtype)
        grad_key_value = np.empty((*inputs.shape, 2 * head_width), states.dtype)
        grad_bias = np.zeros_like(gate)
        for chunk, (_, queries, keys, values, weights, context) in zip(
            _batch_slices(len(inputs)), activations
        ):
            grad_embed_query[chunk, :, :width], grad_context = (
                grad_states[chunk],
                grad_states[chunk, :, :head_width],
            )
            grad_logits = grad_context @ values.transpose(0, 2, 1)
            grad_logits -= np.einsum("ijk,ijk->ij", grad_context, context)[..., None]
            grad_logits *= weights
            grad_bias += grad_logits.sum(axis=0)
            np.matmul(grad_logits, keys, out=grad_embed_query[chunk, :, width:])
            np.matmul(
                grad_logits.transpose(0, 2, 1),
                queries,
                out=grad_key_value[chunk, :, :head_width],
            )
            np.matmul(
                weights.transpose(0, 2, 1),
                grad_context,
                out=grad_key_value[chunk, :, head_width:],
            )
        causal_mask = self._distances >= 0
        return {
            "asking": sum_by_key(
                inputs[:, -self.shape.stride :].ravel(),
                grad_embed_query.reshape(targets.size, -1),
            ),
            "offered": sum_by_key(
                inputs.ravel(), grad_key_value.reshape(inputs.size, -1)
            ),
            "nodes": sum_by_key(nodes, grad_nodes),
            "distances": sum_by_key(
                self._distances[causal_mask], grad_bias[causal_mask][:, None]
            ),
        }

    def _gate(self) -> np.ndarray:
        """Return the attention weight multipliers: the exponentiated position bias, or zero for future positions."""
        return np.exp(self.tables["distances"][self._distances, 0]) * (
            self._distances >= 0
        )

    def _attend(self, inputs: np.ndarray, gate: np.ndarray) -> _AttentionActivations:
        width = self.shape.width
        head_width = self.shape.head_width
        embed_query = self.tables["asking"].take(
            inputs[:, -self.shape.stride :], axis=0
        )
        key_value = self.tables["offered"].take(inputs, axis=0)
        queries = embed_query[..., width:]
        keys = key_value[..., :head_width]
        values = key_value[..., head_width:]
        weights = queries @ keys.transpose(0, 2, 1)
        np.exp(
            weights.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=weights),
            out=weights,
        )
        weights *= gate
        rows = weights.reshape(-1, self.shape.window)
        rows *= (1 / (rows @ np.ones(self.shape.window, rows.dtype)))[:, None]
        context = weights @ values
        states = embed_query[..., :width].copy()
        states[..., :head_width] += context
        states[..., -1] = 1
        return _AttentionActivations(
            states.reshape(-1, width), queries, keys, values, weights, context
        )


def _batch_slices(count: int, batch_size: int = _CACHED_WINDOWS) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
