"""Test BPE merging against the sentencepiece library and a naive rescan. The small vocabularies are synthetic."""

import hashlib
import random
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from carestrata.llm import jobs
from carestrata.llm.arrays import sizes_to_offsets
from carestrata.llm.pair_agenda import MAX_VECTORIZED_LENGTH, BpeMerger
from carestrata.llm.piece_model import SPACE_MARK, PieceCodec, PieceModel
from carestrata.llm.sentence_pieces import SentencePieceTokenizer
from carestrata.llm.subwords import vocabulary_file
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, table

MODEL_FILE = vocabulary_file(jobs.PIECE_VOCABULARY)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
CODEC = PieceCodec(PieceModel.parse(Path(MODEL_FILE).read_bytes()))
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 37,
    SPACE_MARK,
    "\n",
    "\0",
    "</s>",
    "<0x41>",
    "the",
    "ing",
    "==",
    "é",
    "東京",
    "\U000e0041",
]


def split_by_bounds(values, bounds):
    return [values[start:end].tolist() for start, end in pairwise(bounds)]


def reference_bpe_merge(text, scores):
    parts = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_merges_highest_scoring_pair_first_with_leftmost_tiebreak(seed):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    ]
    scores = {piece: rng.randrange(4) for piece in ["a", "b", *multi_char_pieces]}
    texts = [
        "".join(rng.choices("abc", k=size))
        for size in (1, 2, 9, 30, MAX_VECTORIZED_LENGTH, 65, 300)
    ]
    merger = BpeMerger(
        {piece: n for n, piece in enumerate(scores)}, list(scores.values())
    )
    pieces = list(scores)
    merged = merger.merge(
        np.array([*map(ord, "".join(texts))]), sizes_to_offsets([*map(len, texts)])
    )
    decoded = [
        [pieces[n] if n < len(pieces) else chr(n - len(pieces)) for n in ids]
        for ids in split_by_bounds(*merged)
    ]
    assert decoded == [reference_bpe_merge(text, scores) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(texts):
    assert split_by_bounds(
        *CODEC.encode(pa.array(texts))
    ) == REFERENCE_TOKENIZER.encode(texts, num_threads=1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([1, 2, 131, 172, 198, 229, 28705])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(id_lists):
    decoded = CODEC.decode(
        np.array(sum(id_lists, []), np.int32), sizes_to_offsets([*map(len, id_lists)])
    )
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("checked", [True, False])
def test_handles_edge_case_rows_and_empty_tables(spark, checked):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "".join(EDGE_CASE_FRAGMENTS))] * 2,
        (3, generate_text(1, 200_000)),
        (4, "ab" * 30_000 + " " * 999),
    ]
    tokenizer = SentencePieceTokenizer(spark, MODEL_FILE, checked=checked)
    docs = documents(spark, rows)
    round_trip = tokenizer.decode(tokenizer.encode(docs))
    texts = [(doc_id, (text or "").replace(SPACE_MARK, " ")) for doc_id, text in rows]
    assert_same_rows(
        round_trip,
        [
            (doc_id, REFERENCE_TOKENIZER.encode(text, add_eos=True), text)
            for doc_id, text in texts
        ],
    )
    assert "Exchange" not in get_executed_plan(round_trip)
    assert_same_rows(
        tokenizer.encode(docs.filter("doc_id < 3"), add_end=False), [(1, []), (2, [])]
    )
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).isEmpty()

    ids_df = with_conflicting_columns(
        table(
            spark,
            "doc_id long, ids array<long>",
            [(1, None), (2, []), (3, [None, -1, 1 << 40])],
        )
    )
    assert_same_rows(
        tokenizer.decode(ids_df).drop("ids"),
        [(1, ""), (2, ""), (3, REFERENCE_TOKENIZER.decode([0, 0, 0]))],
    )


def test_mismatch_with_sentencepiece_fails_job(spark):
    tokenizer = SentencePieceTokenizer(spark, MODEL_FILE)
    tokenizer.end_id = 1
    with pytest.raises(PythonException, match="disagrees on document 7"):
        tokenizer.encode(documents(spark, [(7, "text")])).collect()


def test_rejects_non_bpe_model():
    piece = b"\x0a\x01a\x15" + struct.pack("<f", -1.0)
    with pytest.raises(ValueError, match="does not merge pairs"):
        PieceModel.parse(b"\x0a" + bytes([len(piece)]) + piece)


def test_sample_documents(spark, small_tables):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = jobs.read_table(spark, small_tables, "documents").collect()
    encoded = [
        (doc.doc_id, REFERENCE_TOKENIZER.encode(doc.text or "", add_eos=True))
        for doc in docs
    ]
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(jobs.piece_round_trips(spark, small_tables), expected)
