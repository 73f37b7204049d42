"""A small in-memory Merkle tree whose parent nodes cache SHA-256 midstates, for use within a single task.

A parent is the hash of its children's hex digests, each of which fills exactly one SHA-256 block. The midstate before
a child's slot therefore covers all of its left siblings, so proof verification does not need to rehash them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

DIGEST_CHARS = 64


class ParentNode:
    """An internal node built from the concatenated hex digests of its ``children``."""

    def __init__(self, children: bytes):
        self.children = children
        self._before_slot = []
        hasher = hashlib.sha256()
        for offset in range(0, len(children), DIGEST_CHARS):
            self._before_slot.append(hasher.copy())
            hasher.update(children[offset : offset + DIGEST_CHARS])
        self.digest = hasher.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest this node would have with ``replacement`` as the child at ``slot``."""
        hasher = self._before_slot[slot].copy()
        hasher.update(replacement + self.children[(slot + 1) * DIGEST_CHARS :])
        return hasher.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return (
            self.children[: slot * DIGEST_CHARS]
            + self.children[(slot + 1) * DIGEST_CHARS :]
        )


class ProofStep(NamedTuple):
    """One level of the proof path from a node to the root."""

    parent: ParentNode
    slot: int


class Subtree:
    """A subtree with ``n_levels`` levels of parents above ``digests``.

    The last parent in a level may have fewer than ``fan_out`` children, or even just one.
    """

    def __init__(self, digests: bytes, n_levels: int, fan_out: int):
        self._fan_out = fan_out
        self._levels = []
        stride = fan_out * DIGEST_CHARS
        for _ in range(n_levels):
            self._levels.append(
                [
                    ParentNode(digests[offset : offset + stride])
                    for offset in range(0, len(digests), stride)
                ]
            )
            digests = b"".join(parent.digest for parent in self._levels[-1])
        self.digest = digests

    def path(self, position: int) -> list[ProofStep]:
        """Return the proof path from the digest at ``position`` to the subtree root."""
        steps = []
        for parents in self._levels:
            position, slot = divmod(position, self._fan_out)
            steps.append(ProofStep(parents[position], slot))
        return steps


def fold(digest: bytes, path: Iterable[ProofStep]) -> bytes:
    """Recompute the root digest by hashing ``digest`` up the proof path."""
    for parent, slot in path:
        digest = parent.fold(slot, digest)
    return digest
