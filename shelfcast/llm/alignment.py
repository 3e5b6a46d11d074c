"""Align the output of two tokenizers on the same texts, for distillation or embedding transfer.

Both token sequences decode to the same bytes. Within a batch, an as-of join (``pandas.merge_asof``) keyed by document
matches each token's start offset to the token covering it on the other side. Two tokens overlap if and only if one
starts inside the other, so joining in both directions yields all overlapping pairs, called *links*. A *group* ends
wherever tokens on both sides end at the same byte.

Texts are tokenised and aligned once and never shuffled. Only the id pair counts are shuffled, and their number is
bounded by the product of the two vocabulary sizes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfcast.functions.literals import exprs
from shelfcast.llm.columns import iter_text_chunks, small_batches, sanitize_text
from shelfcast.llm.lexicon import LOOKUP_CHUNK_BYTES
from shelfcast.llm.piece_model import PieceEncoder, PieceModel
from shelfcast.llm.ragged import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    pack_lists,
    iter_chunk_ranges,
    reduce_lists,
)
from shelfcast.llm.token_files import TextEncoder
from shelfcast.llm.words import prepend_space, string_array, text_bytes
from shelfcast.sources.workspace import stage

Encode = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

_MAX_BATCH_ID_BYTES = 256 << 10

# Links are delta-encoded as bit flags: relative to the previous link, advance the A token, the B token, or both.
_NEXT_A, _NEXT_B = np.uint8(1), np.uint8(2)

# Delimiters after an id in the serialised groups: within a side, between sides, between groups and at the end.
_SEPARATORS = (",", "|", ";", "")


class _Tokens(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray


class TokenizerSpec(NamedTuple):
    """A tokenizer's bytes for each id, and a per-task factory for an encoder that prepends a space to each text."""

    token_bytes: pa.BinaryArray
    start_encoder: Callable[[], Encode]

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.token_bytes) <= 1 << 16 else "<u4")

    def unpack(self, packed: pa.BinaryArray) -> _Tokens:
        data, byte_offsets = text_bytes(packed)
        return _Tokens(data.view(self.id_type), byte_offsets // self.id_type.itemsize)


def load_byte_level_tokenizer(path: str) -> TokenizerSpec:
    """Load a byte-level ``tokenizers`` file with GPT-2 pre-tokenisation. Special tokens are treated as plain text."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    # Byte-level vocabularies map visible bytes to themselves, and all others to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    id_to_token = {
        token_id: token
        for token, token_id in json.loads(tokenizer_json)["model"]["vocab"].items()
    }
    token_bytes = (
        id_to_token.get(token_id, "").translate(byte_decoder).encode("latin-1")
        for token_id in range(max(id_to_token) + 1)
    )

    def create_encoder() -> Encode:
        encoder = TextEncoder(tokenizer_json, by_word=True)
        return lambda texts: encoder.encode(prepend_space(texts))

    return TokenizerSpec(pa.array(token_bytes, pa.binary()), create_encoder)


def load_sentencepiece_tokenizer(path: str) -> TokenizerSpec:
    """Load a SentencePiece model supported by ``PieceModel``."""
    model = PieceModel.load(path)

    def create_encoder() -> Encode:
        encoder = PieceEncoder(model)
        return lambda texts: encoder.encode(
            texts if model.adds_space else prepend_space(texts)
        )

    return TokenizerSpec(pa.array(model.token_bytes, pa.binary()), create_encoder)


def _spans(packed: pa.BinaryArray, tokenizer: TokenizerSpec) -> pd.DataFrame:
    """Return each token's document, start byte offset and index. Offsets and indices run across all documents."""
    ids, offsets = tokenizer.unpack(packed)
    starts = lengths_to_offsets(
        pc.binary_length(tokenizer.token_bytes).to_numpy().take(ids)
    )[:-1]
    return pd.DataFrame(
        {"doc": parent_indices(offsets), "start": starts, "token": np.arange(len(ids))},
        copy=False,
    )


def _find_covering_tokens(spans: pd.DataFrame, other_spans: pd.DataFrame) -> np.ndarray:
    """For each token, return the index of the token in ``other_spans`` that contains its start offset."""
    return pd.merge_asof(spans[["doc", "start"]], other_spans, on="start", by="doc")[
        "token"
    ].to_numpy(np.int64)


def _compute_link_steps(
    rows: pa.RecordBatch, sides: tuple[TokenizerSpec, TokenizerSpec]
) -> pa.BinaryArray:
    a = _spans(rows["a"], sides[0])
    b = _spans(rows["b"], sides[1])
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    # Tokens with the same start offset match in both directions and share a link. Every other token adds its own.
    has_same_start = a["start"].to_numpy()[b_to_a] == b["start"].to_numpy()
    cumulative_b_links = np.cumsum(~has_same_start)
    a_positions = np.append(
        np.arange(len(a)) + cumulative_b_links[a_to_b],
        len(a) + np.count_nonzero(~has_same_start),
    )
    steps = np.full(a_positions[-1], _NEXT_B)
    steps[a_positions[:-1]] = _NEXT_A
    steps[a_positions[b_to_a[has_same_start]]] = _NEXT_A | _NEXT_B
    return pack_lists(steps, a_positions[sides[0].unpack(rows["a"]).offsets])


def _tokenize_and_align(
    sides: tuple[TokenizerSpec, TokenizerSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoders = [tokenizer.start_encoder() for tokenizer in sides]
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], LOOKUP_CHUNK_BYTES):
            encoded, prefixed_texts = [
                encode(texts) for encode in encoders
            ], prepend_space(texts)
            is_lossless = np.ones(len(texts), bool)
            for tokenizer, (ids, offsets) in zip(sides, encoded):
                data, token_offsets = text_bytes(tokenizer.token_bytes.take(ids))
                is_lossless &= np.asarray(
                    pc.equal(string_array(data, token_offsets[offsets]), prefixed_texts)
                )
            packed = (
                pc.if_else(
                    is_lossless, pack_lists(ids.astype(tokenizer.id_type), offsets), b""
                )
                for tokenizer, (ids, offsets) in zip(sides, encoded)
            )
            for chunk in _split_batches(
                [
                    pa.record_batch(
                        [batch["doc_id"][rows], *packed], ["doc_id", "a", "b"]
                    )
                ]
            ):
                yield chunk.append_column("steps", _compute_link_steps(chunk, sides))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in iter_chunk_ranges(
                text_bytes(batch["a"])[1], _MAX_BATCH_ID_BYTES
            )
        )


class _AlignedBatch:
    """Unpacked tokens and links for a batch of documents. Token indices run across the whole batch."""

    def __init__(
        self, rows: pa.RecordBatch, sides: tuple[TokenizerSpec, TokenizerSpec]
    ):
        self.rows = rows
        self.a = sides[0].unpack(rows["a"])
        self.b = sides[1].unpack(rows["b"])
        steps, self.link_offsets = text_bytes(rows["steps"])
        self.linked_a, self.linked_b = (
            np.cumsum(steps & flag != 0) - 1 for flag in (_NEXT_A, _NEXT_B)
        )
        # Tokens are contiguous, so two tokens share an end offset exactly when the next two share a start offset.
        group_starts = np.flatnonzero(steps == _NEXT_A | _NEXT_B)
        self.a_bounds = np.append(self.linked_a[group_starts], len(self.a.ids))
        self.b_bounds = np.append(self.linked_b[group_starts], len(self.b.ids))
        self.group_offsets = group_starts.searchsorted(self.link_offsets)

    @cached_property
    def pairs(self) -> np.ndarray:
        """The A and B token ids of each link, packed into one 64-bit key."""
        return (
            self.a.ids[self.linked_a].astype(np.int64) << 32 | self.b.ids[self.linked_b]
        )

    def groups_text(self, id_strings: pa.StringArray) -> pa.StringArray:
        a, b = (
            tokens.ids.astype(np.int32) * len(_SEPARATORS)
            for tokens in (self.a, self.b)
        )
        a[self.a_bounds[1:] - 1] += _SEPARATORS.index("|")
        b[self.b_bounds[1:] - 1] += _SEPARATORS.index(";")
        b[np.unique(self.b.offsets)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        sizes = np.column_stack(
            [np.diff(self.a_bounds), np.diff(self.b_bounds)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(sizes) // 2), sizes)
        indices = np.empty(len(is_a), np.int32)
        indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = a, b
        data, offsets = text_bytes(id_strings.take(indices))
        return string_array(data, offsets[self.a.offsets + self.b.offsets])


def _iter_aligned_batches(
    sides: tuple[TokenizerSpec, TokenizerSpec], batches: Iterable[pa.RecordBatch]
) -> Iterator[_AlignedBatch]:
    return (_AlignedBatch(rows, sides) for rows in _split_batches(batches))


def _expand_alignments(
    sides: tuple[TokenizerSpec, TokenizerSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _iter_aligned_batches(sides, batches):
        columns = [
            docs.rows["doc_id"],
            *(
                list_array(ids.astype(np.int32), id_offsets)
                for ids, id_offsets in (docs.a, docs.b)
            ),
        ]
        for a, b, offsets in (
            (docs.linked_a, docs.linked_b, docs.link_offsets),
            (docs.a_bounds[1:], docs.b_bounds[1:], docs.group_offsets),
        ):
            positions = (
                a - docs.a.offsets[parent_indices(offsets)],
                b - docs.b.offsets[parent_indices(offsets)],
            )
            columns.append(
                list_array(
                    pa.StructArray.from_arrays(
                        np.array(positions, np.int32), ["a", "b"]
                    ),
                    offsets,
                )
            )
        yield pa.record_batch(
            columns, ["doc_id", "a_ids", "b_ids", "links", "group_ends"]
        )


def _count_pairs(
    sides: tuple[TokenizerSpec, TokenizerSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = (
            np.unique_counts(docs.pairs)
            for docs in _iter_aligned_batches(sides, [batch])
        )
        partial_counts = pa.concat_tables(
            pa.table({"pair": pairs, "links": counts}) for pairs, counts in chunk_counts
        )
        totals = partial_counts.group_by("pair", use_threads=False).aggregate(
            [("links", "sum")]
        )
        yield from totals.rename_columns(["pair", "links"]).to_batches()


def _find_unlisted_links(
    sides: tuple[TokenizerSpec, TokenizerSpec],
    listed: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pair_index = pd.Index(listed.value["pair"])
    for docs in _iter_aligned_batches(sides, batches):
        links = pa.record_batch(
            {
                "row": docs.rows["row"].take(parent_indices(docs.link_offsets)),
                "pair": docs.pairs,
            }
        )
        yield links.filter(pair_index.get_indexer(docs.pairs) < 0)


def _summarize_alignments(
    sides: tuple[TokenizerSpec, TokenizerSpec],
    listed: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pair_index = pd.Index(listed.value["pair"])
    # Pairs missing from the broadcast get index -1, which selects the appended 0 and leaves the sums unchanged.
    counts, is_best = (
        np.append(listed.value[name], 0) for name in ("links", "is_best")
    )
    ids = range(max(len(tokenizer.token_bytes) for tokenizer in sides))
    id_strings = pa.array(
        f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS
    )
    for docs in _iter_aligned_batches(sides, batches):
        indices = pair_index.get_indexer(docs.pairs)
        offsets = docs.link_offsets
        yield pa.record_batch(
            {
                "doc_id": docs.rows["doc_id"],
                "n_a": np.diff(docs.a.offsets),
                "n_b": np.diff(docs.b.offsets),
                "n_groups": np.diff(docs.group_offsets),
                "n_links": np.diff(offsets),
                "n_best": reduce_lists(is_best[indices], offsets)
                + docs.rows["rare_best"].to_numpy(),
                "count_sum": reduce_lists(counts[indices], offsets)
                + docs.rows["rare_sum"].to_numpy(),
                "groups": docs.groups_text(id_strings),
            }
        )


class TokenAlignment:
    """Alignment between two tokenisations of a corpus.

    The constructor eagerly encodes each full text, prefixed with a space, with both tokenizers. A text has no tokens
    if it is null or empty, or if either tokenizer fails to round-trip it byte for byte. Every row is processed,
    including duplicate rows and null ids, and memory usage is proportional to the longest text. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, a: TokenizerSpec, b: TokenizerSpec):
        self._sides = a, b
        texts_df = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        schema = "doc_id BIGINT, a BINARY, b BINARY, steps BINARY"
        tokens_df = texts_df.mapInArrow(
            partial(_tokenize_and_align, self._sides), schema
        )
        with small_batches(docs.sparkSession, LOOKUP_CHUNK_BYTES * 3 // 4):
            indexed_df = tokens_df.withColumn("row", monotonically_increasing_id())
            self._tokens = stage(indexed_df, "tokens", compression="zstd")

    def alignments(self) -> DataFrame:
        """Return each document's ``a_ids``, ``b_ids``, ``links`` (zero-based indices into both) and ``group_ends``.

        Each group end holds the cumulative token count on each side, i.e. the group's exclusive end indices.
        """
        positions_type = "ARRAY<STRUCT<a: INT, b: INT>>"
        schema = f"doc_id BIGINT, a_ids ARRAY<INT>, b_ids ARRAY<INT>, links {positions_type}, group_ends {positions_type}"
        return self._tokens.mapInArrow(partial(_expand_alignments, self._sides), schema)

    @cached_property
    def _pair_counts(self) -> DataFrame:
        counts_df = self._tokens.mapInArrow(
            partial(_count_pairs, self._sides), "pair BIGINT, links BIGINT"
        )
        # The window is partitioned by B id, so each partition holds at most one row per id in vocabulary A.
        flagged_df = (
            counts_df.groupBy("pair")
            .agg(F.sum("links").alias("links"))
            .selectExpr(
                "*",
                "links = max(links) OVER (PARTITION BY pair & 4294967295) AS is_best",
            )
        )
        with small_batches(flagged_df.sparkSession, 2 * LOOKUP_CHUNK_BYTES):
            return stage(flagged_df, "pairs")

    def link_counts(self) -> DataFrame:
        """Count the ``links`` per ``a_id`` and ``b_id``. ``is_best`` flags the most frequent pairs for each B id."""
        id_exprs = "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id"
        return self._pair_counts.selectExpr(*id_exprs, "links", "is_best")

    def _with_rare_links(self, listed: Broadcast) -> DataFrame:
        """Add per-row totals for pairs missing from the broadcast. These pairs are rare, so the join has no hot key."""
        links_df = self._tokens.mapInArrow(
            partial(_find_unlisted_links, self._sides, listed),
            "row BIGINT, pair BIGINT",
        )
        grouped_by_row = links_df.join(self._pair_counts, "pair").groupBy("row")
        rare_totals_df = stage(
            grouped_by_row.agg(
                *exprs("count_if(is_best) AS rare_best", "sum(links) AS rare_sum")
            ),
            "rare-links",
        )
        return self._tokens.join(rare_totals_df, "row", "left").fillna(
            0, ["rare_best", "rare_sum"]
        )

    def summary(self, broadcast_pairs: int = 1 << 21) -> DataFrame:
        """Return each document's ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` counts and link frequency statistics.

        ``count_sum`` sums the ``link_counts`` of the document's links, and ``n_best`` counts the links that are the
        most frequent for their B id, including ties. ``groups`` serialises the ids, e.g. ``a1,a2|b1;a3|b2,b3``.

        At most ``broadcast_pairs`` pair counts are broadcast, at 17 bytes each. If there are more, only pairs with over
        ``1 / broadcast_pairs`` of all links are broadcast, and the rest are joined. The limit does not affect results.
        """
        num_pairs, num_links = self._pair_counts.selectExpr(
            "count(*)", "sum(links)"
        ).first()
        can_broadcast_all = num_pairs <= broadcast_pairs
        frequent_pairs = self._pair_counts.where(
            f"links > {0 if can_broadcast_all else num_links // broadcast_pairs}"
        ).toArrow()
        broadcast_counts = self._tokens.sparkSession.sparkContext.broadcast(
            {
                name: frequent_pairs[name].to_numpy()
                for name in frequent_pairs.column_names
            }
        )
        if can_broadcast_all:
            tokens_df = self._tokens.selectExpr(
                "*", "0L AS rare_best", "0L AS rare_sum"
            )
        else:
            tokens_df = self._with_rare_links(broadcast_counts)
        count_fields = ", ".join(
            f"{name} BIGINT"
            for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        )
        return tokens_df.mapInArrow(
            partial(_summarize_alignments, self._sides, broadcast_counts),
            f"doc_id BIGINT, {count_fields}, groups STRING",
        )
