"""Parse SentencePiece BPE model files and use them to encode and decode Arrow batches."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.arrays import sizes_to_offsets, from_binary, spans, to_binary
from carestrata.llm.pair_agenda import BpeMerger

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers from the SentencePiece protobuf schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINING, _NORMALISATION, _DENORMALISATION = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _END_ID, _UNKNOWN_SURFACE = (
    3,
    24,
    35,
    42,
    44,
)
_CHARACTER_RULES, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """A parsed SentencePiece model. Pieces are indexed by id, with ``SPACE_MARK`` replaced by a plain space."""

    pieces: list[Piece]
    end_id: int
    adds_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialized model. It must be lossless: BPE with byte fallback and no text normalization."""
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINING, _NORMALISATION)
        )
        pieces = [
            Piece(
                piece[_TEXT].decode().replace(SPACE_MARK, " "),
                piece.get(_SCORE, 0.0),
                PieceType(piece.get(_KIND, 1)),
            )
            for piece in (
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == _PIECE
            )
        ]
        checks = {
            "does not merge pairs": trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
            "marks the ends of words": trainer_spec.get(_SPACE_AS_SUFFIX),
            "rewrites characters": normalizer_spec.get(_CHARACTER_RULES)
            or dict(fields).get(_DENORMALISATION),
            "removes spaces": normalizer_spec.get(_SQUEEZE_SPACES, True),
            "has user-defined or unused pieces": {piece.kind for piece in pieces}
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(
                f"This SentencePiece model is not supported: it {', '.join(errors)}."
            )
        unknown_surface = trainer_spec.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        return cls(
            pieces,
            trainer_spec.get(_END_ID, 2),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            unknown_surface,
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }


class PieceCodec:
    """Converts between a batch of texts and a flat array of token ids with offsets."""

    def __init__(self, model: PieceModel):
        self.model = model
        normal_ids = model.ids_of(PieceType.NORMAL)
        self._agenda = BpeMerger(normal_ids, [piece.score for piece in model.pieces])
        byte_ids = model.ids_of(PieceType.BYTE)
        self._byte_ids = np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)])
        self._byte_values = np.zeros(len(model.pieces), np.uint8)
        self._byte_values[self._byte_ids] = np.arange(256)
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )

        # It is safe to split between two bytes that are not adjacent in any piece, as no merge can span them.
        # Never split before a UTF-8 continuation byte (0x80-0xBF).
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, normal_ids):
            self._is_cut[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False

        # Decode table layout: surface forms by id, then start-of-text forms, then the replacement for invalid bytes.
        surfaces = [
            self._surface(piece_id, piece)
            for piece_id, piece in enumerate(model.pieces)
        ]
        is_prefixed = [
            model.adds_space and piece.kind == PieceType.NORMAL
            for piece in model.pieces
        ]
        start_surfaces = [
            surface.removeprefix(b" " * prefixed)
            for surface, prefixed in zip(surfaces, is_prefixed)
        ]
        self._surfaces = pa.array(
            [*surfaces, *start_surfaces, "\N{REPLACEMENT CHARACTER}".encode()],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as token ids and offsets.

        Texts are split at boundaries that no piece can span, and BPE runs once per distinct segment.
        """
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.adds_space:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_join_element_wise("", normalized, " "),
            )
        data, offsets = from_binary(normalized, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary(data, boundaries).dictionary_encode()
        ids, token_offsets = self._encode_segments(
            segments.dictionary.cast(pa.string())
        )
        codes = segments.indices.to_numpy()
        sizes = np.diff(token_offsets)[codes]
        return (
            ids[spans(token_offsets[codes], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray, token_offsets: np.ndarray) -> pa.Array:
        """Decode valid token ids to texts. Each invalid UTF-8 byte becomes the replacement character."""
        vocab_size = len(self.model.pieces)
        surface_indices = ids.astype(np.int32)
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, token_offsets[:-1])
        ]
        surface_indices[
            first_positions[first_positions < token_offsets[1:]]
        ] += vocab_size

        # Represent non-byte pieces and text boundaries as zero bytes so that no UTF-8 sequence can span them.
        raw_bytes = np.insert(self._byte_values[ids], token_offsets, 0)
        sanitized_bytes = np.frombuffer(
            raw_bytes.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace"),
            np.uint8,
        )
        surface_indices[
            np.delete(
                raw_bytes != sanitized_bytes,
                token_offsets + np.arange(len(token_offsets)),
            )
        ] = (
            2 * vocab_size
        )
        data, offsets = from_binary(self._surfaces.take(surface_indices), np.uint8)
        return to_binary(data, offsets[token_offsets]).cast(pa.string())

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text = from_binary(segments, np.uint8)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols, offsets = self._agenda.merge(
            code_points, sizes_to_offsets(pc.utf8_length(segments).to_numpy())
        )

        vocab_size = len(self.model.pieces)
        token_counts = np.ones(len(symbols), np.int64)
        fallback_bytes = [
            chr(symbol - vocab_size).encode()
            for symbol in symbols[symbols >= vocab_size].tolist()
        ]
        token_counts[symbols >= vocab_size] = [
            len(char_bytes) for char_bytes in fallback_bytes
        ]
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        ids[ids >= vocab_size] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return ids, sizes_to_offsets(token_counts)[offsets]

    def _surface(self, piece_id: int, piece: Piece) -> bytes:
        special_surfaces = {
            PieceType.BYTE: self._byte_values[piece_id].tobytes(),
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.model.unknown_surface,
        }
        return special_surfaces.get(piece.kind, piece.text.encode())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield each protobuf field's number and value. Only varint, float and length-delimited fields are supported."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            payload, pos = message[pos : pos + size], pos + size
            yield field_number, (
                payload if wire_type == 2 else struct.unpack("<f", payload)[0]
            )
        else:
            raise ValueError("This is not a SentencePiece model file.")
