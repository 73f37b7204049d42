"""Test sequence packing and cached subword ids against encoding each full text directly with the tokenizer."""

import base64
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carestrata.llm import jobs
from carestrata.llm.arrays import sizes_to_offsets
from carestrata.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from carestrata.llm.subwords import SubwordTokenizer, WordCache, vocabulary_file
from carestrata.llm.words import PRESERVE_CASE
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import get_executed_plan

EDGE_CASE_FRAGMENTS = [
    *"aZ9.,' \t\n\v\f\r\0\x1c\x85\xa0 ́éÉΣİß字😀",
    "'s",
    "'re",
    "<|endoftext|>",
    "word",
    "x" * 200,
]


def generate_edge_case_texts(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(count)
    ]


def reference_encode(vocabulary_name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary_name))
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def unpack_documents(pieces, sequence_length):
    """Reassemble documents in token stream order, asserting that the pieces are contiguous."""
    position, unpacked = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= sequence_length - piece.offset
        if piece.start == 0:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        unpacked[-1][2].extend(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
        position += piece.length
    return unpacked


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_each_token_is_packed_exactly_once(spark, name, by_word):
    rows = [
        *enumerate(
            [None, "", " ", generate_text(1, 30_000), *generate_edge_case_texts(0, 400)]
        ),
        *[(None, "Twice over")] * 2,
    ]
    tokenizer = SubwordTokenizer.from_tokenizer_file(
        spark, vocabulary_file(name), by_word=by_word
    )
    pieces = pack_documents(
        documents(spark, rows), tokenizer, end_id=2, sequence_length=100
    )
    expected = [
        (doc_id, len(ids), ids)
        for (doc_id, _), ids in zip(
            rows, reference_encode(name, [text for _, text in rows])
        )
    ]
    assert unpack_documents(pieces.collect(), 100) == expected
    assert "Exchange hash" not in get_executed_plan(pieces)


def test_batched_word_encoding_matches_full_text_encoding(spark):
    tokenizer = SubwordTokenizer.from_tokenizer_file(
        spark, vocabulary_file(jobs.PACKING_VOCABULARY), by_word=True
    )
    # Unicode normalisation decomposes the first letter, so its word has multiple end-of-word tokens.
    texts = [
        "\N{DEVANAGARI LETTER QA}a b",
        "It's, e.g., so... or,so.",
        *generate_edge_case_texts(3, 1500),
    ]
    actual = [tokenizer.encode(pa.array([text]), 2)[0].tolist() for text in texts]
    assert actual == reference_encode(jobs.PACKING_VOCABULARY, texts)


def test_sequences_preserve_boundaries_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    tokenizer = SubwordTokenizer.from_tokenizer_file(
        spark, vocabulary_file(jobs.PACKING_VOCABULARY), by_word=True
    )
    docs = documents(spark, [(1, "a b c"), (2, "d"), (3, "e f")])
    pieces = pack_documents(docs, tokenizer, end_id=2, sequence_length=4)
    sequences = sorted(
        assemble_sequences(pieces, pad_id=7, sequence_length=4).collect()
    )
    stream = [
        token_id
        for ids in reference_encode(jobs.PACKING_VOCABULARY, ["a b c", "d", "e f"])
        for token_id in ids
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), TOKEN_ID_DTYPE).tolist()
        == stream
    )
    pieces = pack_documents(docs, tokenizer, end_id=2, sequence_length=6)
    padded_sequences = sorted(
        assemble_sequences(pieces, pad_id=7, sequence_length=6).collect()
    )
    assert np.frombuffer(
        b"".join(row.ids for row in padded_sequences), TOKEN_ID_DTYPE
    ).tolist() == [*stream, 7, 7, 7]
    assert [row.boundaries for row in sequences] == [
        [(1, 0, 0, 4)],
        [(2, 0, 0, 2), (3, 0, 2, 2)],
        [(3, 2, 0, 1)],
    ]
    assert pack_documents(documents(spark, []), tokenizer, end_id=2).isEmpty()


def test_word_is_encoded_once_until_cache_is_full():
    cache_misses = []

    def encode_words(text):
        cache_misses.extend(text.split())
        return np.array(
            list(text.replace(" ", "").encode()), np.uint32
        ), sizes_to_offsets(list(map(len, text.split())))

    cache = WordCache(PRESERVE_CASE, encode_words, capacity=4)
    for text in ("ab c ab", "c ab", "de ab", "ab"):
        assert bytes(
            cache.encode(pa.array([text]))[0].tolist()
        ).decode() == text.replace(" ", "")
    assert sorted(cache_misses) == ["ab", "ab", "c", "de"]


def test_rank_file_ids_decode_to_lowercase_words(spark):
    path = vocabulary_file(jobs.SCORING_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokenizer = SubwordTokenizer.from_rank_file(spark, path)
    id_to_bytes = {int(rank): base64.b64decode(piece) for piece, rank in lines} | {
        tokenizer.size: b"\n"
    }
    for texts in (
        generate_edge_case_texts(1, 200),
        generate_edge_case_texts(2, 200),
        [""],
    ):
        ids, _ = tokenizer.encode(pa.array(texts), tokenizer.size)
        expected = "".join(
            "".join(f" {word}" for word in split_words(text)) + "\n" for text in texts
        )
        assert b"".join(id_to_bytes[token_id] for token_id in ids).decode() == expected


def test_sample_documents(spark, small_tables):
    doc_ids, texts = zip(
        *jobs.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = dict(zip(doc_ids, reference_encode(jobs.PACKING_VOCABULARY, texts)))
    pieces = jobs.packed_documents(spark, small_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
            )
        )
