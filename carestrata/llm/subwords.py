"""Subword tokenization on executors using pretrained vocabulary files.

Most word occurrences in a corpus are repeats. When a text can be tokenized word by word, each Python worker therefore
caches token ids per word, calls the tokenizer only on cache misses, and gathers the cached ids with NumPy.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from carestrata.llm.arrays import sizes_to_offsets, find_run_offsets, spans
from carestrata.llm.words import PRESERVE_CASE, LOWER_CASE, Lexicon

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_IDS = 5 << 20

_SLOT_BITS = 21
_WORDS_PER_CALL = 20

# Match runs of letters, digits or symbols. Run length is capped because BPE merging within a run takes quadratic time.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"

Encoded = tuple[np.ndarray, np.ndarray]
"""A flat array of token ids, and the offsets that delimit each text or word in it."""
Encoder = Callable[[pa.Array, Lexicon | None], Encoded]


def vocabulary_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class SubwordTokenizer:
    """Tokenizer backed by a vocabulary file broadcast from the driver. ``size`` is the vocabulary size."""

    def __init__(
        self,
        spark: SparkSession,
        definition: bytes,
        size: int,
        load_encoder: Callable[[bytes], Encoder],
    ):
        self.size = size
        self._load = load_encoder
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @classmethod
    def from_tokenizer_file(
        cls, spark: SparkSession, path: str, *, by_word: bool = False
    ) -> SubwordTokenizer:
        """Create a tokenizer from a Hugging Face ``tokenizers`` file, without the library's added special tokens.

        Args:
            by_word: encode and cache words individually. Only valid if the tokenizer discards whitespace and
                splits letters from punctuation.
        """

        def load_encoder(definition: bytes) -> Encoder:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            if by_word:
                return _make_word_encoder(tokenizer)
            return lambda texts, _: _encode_each(
                tokenizer, texts.fill_null("").to_pylist()
            )

        definition = Path(path).read_bytes()
        return cls(
            spark,
            definition,
            tokenizers.Tokenizer.from_buffer(definition).get_vocab_size(),
            load_encoder,
        )

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> SubwordTokenizer:
        """Create a BPE tokenizer from a ``tiktoken`` rank file. Words are ASCII-lowercased and prefixed with a space."""

        def load_encoder(definition: bytes) -> Encoder:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, definition.splitlines())
            }
            encoding = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            starts_word = np.zeros(len(ranks), bool)
            starts_word[
                [rank for token, rank in ranks.items() if token.startswith(b" ")]
            ] = True

            def encode_words(text: str) -> Encoded:
                ids = np.array(encoding.encode_ordinary(text), np.uint32)
                return ids, np.append(np.flatnonzero(starts_word[ids]), len(ids))

            return WordCache(LOWER_CASE, encode_words).encode

        definition = Path(path).read_bytes()
        return cls(spark, definition, len(definition.splitlines()), load_encoder)

    def encode(
        self, texts: pa.Array, end_id: int, lexicon: Lexicon | None = None
    ) -> Encoded:
        """Encode each full text as 32-bit ids followed by ``end_id``. Pass the texts' ``lexicon`` to skip splitting."""
        # Workers reuse broadcast values across tasks, so the tokenizer is loaded once and its word cache persists.
        cache = self._shared.value
        if "encode" not in cache:
            cache["encode"] = self._load(cache["definition"])
        ids, offsets = cache["encode"](texts, lexicon)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordCache:
    """Fixed-size, direct-mapped cache of token ids for recently seen words.

    A word's 64-bit hash determines its slot, and a slot collision evicts the existing entry. The cache is cleared once
    it holds more than ``capacity`` ids.
    """

    def __init__(
        self,
        alphabet: bytes,
        encode_words: Callable[[str], Encoded],
        capacity: int = MAX_CACHED_IDS,
    ):
        self._alphabet = alphabet
        self._encode_words = encode_words
        self._capacity = capacity
        self._ids = array("I")
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._ranges = np.full(
            1 << _SLOT_BITS, -1
        )  # High 32 bits: offset into _ids. Low 32 bits: number of ids.

    def encode(self, texts: pa.Array, lexicon: Lexicon | None = None) -> Encoded:
        if len(self._ids) > self._capacity:
            self._ids, self._ranges[:] = array("I"), -1
        if lexicon is None or lexicon.alphabet != self._alphabet:
            lexicon = Lexicon(texts, self._alphabet)
        slots = (lexicon.hashes >> 64 - _SLOT_BITS).view(np.int64)
        ranges = self._ranges[slots]
        misses = np.flatnonzero((ranges < 0) | (self._hashes[slots] != lexicon.hashes))
        ids, offsets = self._encode_words(
            lexicon.words.spell(lexicon.occurrences()[misses])
        )
        ranges[misses] = (len(self._ids) + offsets[:-1]) << 32 | np.diff(offsets)
        self._ids.frombytes(ids.tobytes())
        to_cache = misses[find_run_offsets(slots[misses])[:-1]]
        self._hashes[slots[to_cache]], self._ranges[slots[to_cache]] = (
            lexicon.hashes[to_cache],
            ranges[to_cache],
        )

        ranges = ranges[lexicon.codes]
        sizes = ranges & 0xFFFFFFFF
        return (
            np.frombuffer(self._ids, np.uint32)[spans(ranges >> 32, sizes)],
            sizes_to_offsets(sizes)[lexicon.words.bounds],
        )


def _make_word_encoder(tokenizer: tokenizers.Tokenizer) -> Encoder:
    """Build an encoder that tokenizes and caches individual words.

    Per-call overhead exceeds the cost of encoding a short word, so alphabetic words are batched when the vocabulary
    has an end-of-word suffix.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def encode_batched(words: list[str]) -> Encoded:
        phrases = [
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = _encode_each(tokenizer, phrases)
        ends = np.flatnonzero(ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else _encode_each(tokenizer, words)
        )

    def encode_words(text: str) -> Encoded:
        words = text.split(" ")[1:]
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_ids, alpha_offsets = encode_batched(list(compress(words, is_alpha)))
        other_ids, other_offsets = _encode_each(
            tokenizer, list(compress(words, ~is_alpha))
        )
        offsets = np.append(alpha_offsets, len(alpha_ids) + other_offsets[1:])
        indices = (
            np.where(is_alpha, is_alpha.cumsum(), is_alpha.sum() + (~is_alpha).cumsum())
            - 1
        )
        sizes = np.diff(offsets)[indices]
        return np.append(alpha_ids, other_ids)[
            spans(offsets[indices], sizes)
        ], sizes_to_offsets(sizes)

    # Split off trailing commas and periods so that each word needs only one cache entry.
    cache = WordCache(PRESERVE_CASE, encode_words)
    return lambda texts, _: cache.encode(
        pc.replace_substring_regex(texts, "([a-zA-Z])([.,])", r"\1 \2")
    )


def _encode_each(
    tokenizer: tokenizers.Tokenizer, texts: list[str], batch_size: int = 50
) -> Encoded:
    id_lists = [
        encoding.ids
        for start in range(0, len(texts), batch_size)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + batch_size], add_special_tokens=False
        )
    ]
    offsets = sizes_to_offsets(list(map(len, id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
