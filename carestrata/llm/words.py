"""Tokenize a batch of texts into words and hash them, without creating a Python object per word.

An *alphabet* is a byte translation table. Any byte that it maps to a space is a word delimiter.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    sum_lists,
    mix64,
    spans,
)

SPACE = ord(" ")


def _make_translation_table(allowed_ascii: str) -> bytes:
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_ascii else SPACE
        for byte in range(256)
    )


PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
"""Like ``PRESERVE_CASE``, but maps A-Z to lower case."""
LETTERS = _make_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _make_translation_table(string.ascii_letters + string.digits)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, stored as ranges of the translated UTF-8 bytes. A null text has no words."""

    def __init__(self, texts: pa.Array, alphabet: bytes):
        padded, offsets = from_binary(
            pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " "),
            "u1",
        )
        self.data = np.frombuffer(
            padded.tobytes().translate(alphabet) + b" " * 8, np.uint8
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_idx] - 1) >> 3
        idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * spans(1, n_tail_blocks)
        tail = blocks[self.starts[idx] + offsets] & _LOW_BYTE_MASKS.take(
            self.lengths[idx] - offsets, mode="clip"
        )
        hashes[long_idx] += sum_lists(
            mix64(tail + offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(n_tail_blocks),
        )
        return hashes + self.lengths.view(np.uint64)

    def spell(self, indices: np.ndarray) -> str:
        """Decode the words at ``indices`` into one string, with a space before each word."""
        return (
            self.data[spans(self.starts[indices] - 1, self.lengths[indices] + 1)]
            .tobytes()
            .decode()
        )


class Lexicon:
    """The vocabulary of a batch of texts: sorted distinct ``hashes``, indexed by ``codes`` for each word occurrence."""

    def __init__(self, texts: pa.Array, alphabet: bytes):
        self.alphabet = alphabet
        self.words = Words(texts, alphabet)
        self.codes, self.hashes = pd.factorize(self.words.hashes(), sort=True)

    def occurrences(self) -> np.ndarray:
        """Return the index of one occurrence of each distinct word."""
        indices = np.empty(len(self.hashes), np.int64)
        indices[self.codes] = np.arange(len(self.codes))
        return indices


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(ngram_hashes)
