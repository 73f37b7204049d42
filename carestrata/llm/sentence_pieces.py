"""Encode text and decode token ids with a SentencePiece BPE model, without a shuffle.

Token ids are computed by ``pair_agenda``. A tokenization mismatch between training and serving degrades a model
silently, so every Arrow batch is validated against the ``sentencepiece`` library, and the first mismatch fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from carestrata.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    rechunk_batches,
    find_run_offsets,
)
from carestrata.llm.columns import select_texts
from carestrata.llm.piece_model import PieceType, PieceCodec, PieceModel

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


class TokenizerMismatch(ValueError):
    """Raised when the result for a document differs from that of the ``sentencepiece`` library."""


class SentencePieceTokenizer:
    """Tokenizer for the SentencePiece model at ``path``, which is read on the driver and broadcast.

    Args:
        checked: validate every result against the ``sentencepiece`` library. This costs more than the tokenization.
    """

    def __init__(self, spark: SparkSession, path: str, *, checked: bool = True):
        model_proto = Path(path).read_bytes()
        model = PieceModel.parse(model_proto)
        self.size = len(model.pieces)
        self.end_id = model.end_id
        self.checked = checked
        [self.unknown_id] = model.ids_of(PieceType.UNKNOWN).values()
        self._shared = spark.sparkContext.broadcast({"definition": model_proto})

    def encode(self, docs: DataFrame, *, add_end: bool = True) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's text, without truncation.

        Null or empty text yields only the EOS id, if requested. When pairs tie on score, the leftmost merges first.
        Literal control tokens such as ``</s>`` are treated as plain text. Duplicate rows and null document ids are
        preserved, other columns are ignored, and empty input returns no rows.
        """
        return select_texts(docs).mapInArrow(
            partial(self._encode_batches, add_end=add_end), _ENCODED_SCHEMA
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

        This inverts ``encode``, except that U+2581, the SentencePiece whitespace marker, decodes to a space. A null or
        empty list decodes to an empty string, and null or out-of-vocabulary token ids map to the unknown token.
        Duplicate rows and null document ids are preserved, other columns are ignored, and empty input returns no rows.
        """
        ids_df = encoded.select(
            col("doc_id").cast("long"), col("ids").try_cast("array<int>")
        ).toDF("doc_id", "ids")
        return ids_df.mapInArrow(self._decode_batches, _DECODED_SCHEMA)

    def round_trip(self, docs: DataFrame, *, add_end: bool = True) -> DataFrame:
        """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
        texts = select_texts(docs)
        return texts.mapInArrow(
            lambda batches: self._decode_batches(
                self._encode_batches(batches, add_end)
            ),
            _DECODED_SCHEMA,
        )

    def _encode_batches(
        self, batches: Iterator[pa.RecordBatch], add_end: bool
    ) -> Iterator[pa.RecordBatch]:
        if add_end and self.end_id >= self.size:
            raise ValueError("This vocabulary has no end id.")
        codec, reference = self._loaded()
        for chunk in rechunk_batches(batches, "text"):
            ids, offsets = codec.encode(chunk["text"])
            if add_end:
                ids = np.insert(ids, offsets[1:], self.end_id)
                offsets = offsets + np.arange(len(offsets))
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            if self.checked:
                expected = [
                    reference.encode_as_numpy(text, add_eos=add_end)
                    for text in chunk["text"].to_pylist()
                ]
                _require_equal(id_lists, expected, chunk["doc_id"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})

    def _decode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        codec, reference = self._loaded()
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in pairwise(
                find_run_offsets(
                    sizes_to_offsets(sizes)[:-1] * 4 // CHUNK_BYTES
                ).tolist()
            ):
                chunk, offsets = batch[start:end], sizes_to_offsets(sizes[start:end])
                ids = chunk["ids"].flatten().fill_null(-1).to_numpy()
                ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
                texts = codec.decode(ids, offsets)
                if self.checked:
                    expected = [
                        reference.decode(ids[doc_start:doc_end])
                        for doc_start, doc_end in pairwise(offsets)
                    ]
                    _require_equal(texts, expected, chunk["doc_id"])
                yield chunk.append_column("text", texts)

    def _loaded(self) -> tuple[PieceCodec, SentencePieceProcessor]:
        """Return the codec and reference tokenizer, built once per Python worker and cached in the broadcast value."""
        cache = self._shared.value
        if "tokenizers" not in cache:
            reference = SentencePieceProcessor(model_proto=cache["definition"])
            cache["tokenizers"] = (
                PieceCodec(PieceModel.parse(cache["definition"])),
                reference,
            )
        return cache["tokenizers"]


def _require_equal(actual: pa.Array, expected: list, doc_ids: pa.Array) -> None:
    expected_array = pa.array(expected, actual.type)
    if not actual.equals(expected_array):
        row = next(
            row for row, value in enumerate(actual) if value != expected_array[row]
        )
        raise TokenizerMismatch(
            f"The sentencepiece library disagrees on document {doc_ids[row]}."
        )
