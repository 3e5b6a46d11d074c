"""SentencePiece encoding and decoding for BPE models, matching the reference library exactly.

Texts are split between any two bytes that no piece can span. Each task encodes its distinct words once, using the
tables from ``prefix_table``, and caches the results. No shuffle is required, and only the model is sent to the tasks.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from shelfcast.llm.columns import with_text_columns
from shelfcast.llm.lexicon import LOOKUP_CHUNK_BYTES, PretokenizedTexts, Lexicon
from shelfcast.llm.prefix_table import NO_TOKEN, PrefixTables, code_points
from shelfcast.llm.ragged import (
    list_array,
    lengths_to_offsets,
    pack_lists,
    iter_chunk_ranges,
    ranges,
)
from shelfcast.llm.words import prepend_space, string_array, text_bytes

# Constants from the model file format: the space symbol and the enum values for piece types and the BPE model type.
SPACE_SYMBOL = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# A task clears its word cache once it exceeds this size. That costs time but does not change the token ids.
_LEXICON_BYTES = 32 << 20


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    end = pos
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[pos : end + 1])),
        end + 1,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the bytes, type and score of each piece, indexed by id. Higher scores merge first."""

    token_bytes: list[bytes]
    kinds: bytes
    scores: np.ndarray
    adds_space: bool
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. It must be a BPE model with byte fallback and no text normalization."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3, 5)
        )
        pieces = [
            dict(_iter_protobuf_fields(piece))
            for number, piece in fields
            if number == 1
        ]
        kinds = bytes(piece.get(3, NORMAL) for piece in pieces)
        normal_pieces = {
            piece[1].decode() for piece, kind in zip(pieces, kinds) if kind == NORMAL
        }
        compatibility_checks = {
            "is not of the merge type": trainer.get(3) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(35),
            "rewrites characters": normalizer.get(2) or denormalizer.get(2),
            "drops or moves spaces": normalizer.get(4, 1)
            or not normalizer.get(5, 1)
            or trainer.get(24),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "merges characters that are no pieces": set("".join(normal_pieces))
            - normal_pieces,
        }
        if errors := [
            reason for reason, failed in compatibility_checks.items() if failed
        ]:
            raise ValueError(
                f"The model in {path} is not supported: it {' and '.join(errors)}"
            )

        def decode_piece(raw_piece: bytes, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(raw_piece[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer.get(44, " ⁇ ".encode())
            return (
                raw_piece.replace(SPACE_SYMBOL.encode(), b" ")
                if kind == NORMAL
                else b""
            )

        return cls(
            token_bytes=[
                decode_piece(piece[1], kind) for piece, kind in zip(pieces, kinds)
            ],
            kinds=kinds,
            scores=np.array(
                [struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
                np.float32,
            ),
            adds_space=bool(normalizer.get(3, 1)),
            begin_id=trainer.get(41, 1),
            end_id=trainer.get(42, 2),
        )

    def of_kind(self, kind: int) -> dict[int, bytes]:
        return {
            token: self.token_bytes[token]
            for token, token_kind in enumerate(self.kinds)
            if token_kind == kind
        }


class PieceEncoder:
    """Per-task encoder that caches the token ids of the words it has seen."""

    def __init__(self, model: PieceModel):
        self._adds_space = model.adds_space
        self._lexicon = Lexicon()
        pieces = model.of_kind(NORMAL)
        piece_texts = {token: piece.decode() for token, piece in pieces.items()}
        self._tables = PrefixTables(
            piece_texts,
            dict(zip(piece_texts.values(), (-model.scores[list(pieces)]).tolist())),
        )
        self._byte_tokens = np.array(
            sorted(model.of_kind(BYTE), key=model.token_bytes.__getitem__), np.int32
        )

        # Indexed by [second byte, first byte], so a byte pair read as a little-endian uint16 is its flat index.
        self._may_cut = np.ones((256, 256), bool)
        data, offsets = text_bytes(pa.array(pieces.values(), pa.binary()))
        non_initial = np.delete(np.arange(len(data)), offsets[:-1])
        self._may_cut[0x80:0xC0] = self._may_cut[
            data[non_initial], data[non_initial - 1]
        ] = False

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words to token ids. Out-of-vocabulary characters fall back to one token per byte."""
        data, byte_offsets = text_bytes(words)
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = char_starts.searchsorted(byte_offsets)
        tokens, ends = self._tables.encode(
            code_points(data.tobytes().decode()), offsets
        )
        is_unknown = tokens == NO_TOKEN
        counts = np.where(is_unknown, np.diff(char_starts)[ends], 1)
        ids = np.repeat(tokens, counts)
        ids[ids == NO_TOKEN] = self._byte_tokens[
            data[ranges(char_starts[ends[is_unknown]], counts[is_unknown])]
        ]
        return list_array(ids, lengths_to_offsets(counts)[ends.searchsorted(offsets)])

    def _cut(self, texts: pa.StringArray) -> PretokenizedTexts:
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._may_cut.take(
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = string_array(data, boundaries).dictionary_encode()
        return PretokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, without BOS and EOS ids, and the per-text offsets."""
        if self._lexicon.nbytes > _LEXICON_BYTES:
            self._lexicon = Lexicon()
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        words = self._cut(prepend_space(texts) if self._adds_space else texts)
        indices = self._lexicon.find(words.distinct)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._lexicon.words) + np.arange(len(misses))
        self._lexicon = self._lexicon.extended(
            new_words := words.distinct.take(misses), self._encode_words(new_words)
        )
        ids, offsets = self._lexicon.ids_at(indices[words.numbers])
        return ids.to_numpy(), offsets[words.offsets]


class PieceDecoder:
    """Per-task decoder from token ids to text."""

    def __init__(self, model: PieceModel):
        # The second half of the table is used for a text's first piece and omits the prefix space added by encoding.
        initial_pieces = (
            piece.removeprefix(b" ") if kind == NORMAL and model.adds_space else piece
            for piece, kind in zip(model.token_bytes, model.kinds)
        )
        self._spellings = pa.array([*model.token_bytes, *initial_pieces], pa.binary())
        self._is_control = np.frombuffer(model.kinds, np.uint8) == CONTROL
        self._continues = np.array(
            [b"\x80" <= piece < b"\xc0" for piece in model.token_bytes]
        )

    def _mended(self, pieces: pa.BinaryArray, is_control: np.ndarray) -> str:
        """Decode pieces, replacing each invalid UTF-8 byte with U+FFFD. A character cannot span a control token."""
        data, offsets = text_bytes(pieces)
        runs = (
            run.tobytes().decode(errors="surrogateescape")
            for run in np.split(data, offsets[:-1][is_control])
        )
        return re.sub("[\udc80-\udcff]", "�", "".join(runs))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_control):
            raise ValueError("An id lies outside the vocabulary")
        is_control = self._is_control[ids]
        indices = ids.astype(np.int32)
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control[non_control.searchsorted(offsets[:-1])]
        indices[first_positions[first_positions < offsets[1:]]] += len(self._is_control)
        pieces = self._spellings.take(indices)
        if not (is_control[:-1] & self._continues[ids[1:]]).any():
            data, piece_offsets = text_bytes(pieces)
            try:
                return (
                    string_array(data, piece_offsets[offsets])
                    .view(pa.binary())
                    .cast(pa.string())
                )
            except pa.ArrowInvalid:
                pass
        return pa.array(
            (self._mended(pieces[a:b], is_control[a:b]) for a, b in pairwise(offsets)),
            pa.string(),
        )


class _LazyCodec:
    """Codec that is serialized without its lookup tables and builds them lazily in each task."""

    def __init__(self, model: PieceModel, framed: bool):
        self._model, self._framed = model, framed

    @cached_property
    def _encoder(self) -> PieceEncoder:
        return PieceEncoder(self._model)

    @cached_property
    def _decoder(self) -> PieceDecoder:
        return PieceDecoder(self._model)

    def _encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._encoder.encode(texts)
        if not self._framed:
            return ids, offsets
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    def ids(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        return {"ids": list_array(*self._encode(texts))}

    def round_trip(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        ids, offsets = self._encode(texts)
        return {
            "packed_ids": pack_lists(ids.astype("<u4"), offsets),
            "decoded": self._decoder.decode(ids, offsets),
        }


def with_piece_ids(
    docs: DataFrame, model: PieceModel, framed: bool = True
) -> DataFrame:
    """Add ``ids``, the SentencePiece token ids of each full text, wrapped in BOS and EOS ids if ``framed``.

    A null or empty text yields no other ids. Merges with equal scores are applied leftmost first, out-of-vocabulary
    characters fall back to bytes, and control token strings are treated as ordinary text. Words may be of any length.
    Duplicate rows are each encoded. No shuffle is required.
    """
    return with_text_columns(
        docs, _LazyCodec(model, framed).ids, "ids ARRAY<INT>", LOOKUP_CHUNK_BYTES
    )


def with_round_trip(
    docs: DataFrame, model: PieceModel, framed: bool = True
) -> DataFrame:
    """Like ``with_piece_ids``, but add ``packed_ids`` (little-endian 32-bit integers) and their ``decoded`` text.

    The decoded text differs only where the input contains U+2581, which the model cannot distinguish from a space.
    """
    return with_text_columns(
        docs,
        _LazyCodec(model, framed).round_trip,
        "packed_ids BINARY, decoded STRING",
        LOOKUP_CHUNK_BYTES,
    )


def decode_piece_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array column of token ids to text, matching the SentencePiece library.

    Control tokens, null ids and null arrays decode to an empty string, and invalid UTF-8 bytes decode to U+FFFD.
    An id outside the vocabulary raises an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for batch in batches:
            values = batch.flatten().to_numpy()
            offsets = lengths_to_offsets(batch.value_lengths().to_numpy())
            for start, end in iter_chunk_ranges(offsets, LOOKUP_CHUNK_BYTES // 4):
                yield decoder.decode(
                    values[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )

    return arrow_udf(decode, "string")(
        array_compact(coalesce(ids.cast("array<int>"), array()))
    )
