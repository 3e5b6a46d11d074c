"""Byte-level BPE encoding and decoding as Spark expressions.

Each word starts as an array of bytes, and a higher-order fold applies the lowest-ranked merge until none remains.
The ranks are a map literal in the query plan. Spark evaluates these folds in interpreted mode, so words are
deduplicated: those that recur in the corpus are encoded once and then looked up, and the rest are encoded inline.

Words are encoded incrementally, a few bytes at a time, so the cost is linear rather than quadratic in word length.
This is exact, because a token sequence is a word's encoding if every adjacent pair is also adjacent in some encoding.
"""

from __future__ import annotations

import base64
import hashlib
import json
import threading
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from shelfcast.llm.columns import iter_text_chunks, sanitize_text, with_text_columns
from shelfcast.llm.lexicon import LOOKUP_CHUNK_BYTES, Lexicon, pretokenize
from shelfcast.llm.ragged import list_array, pack_lists
from shelfcast.llm.split_pattern import JVM_SPLIT_PATTERN
from shelfcast.sources.workspace import stage

# During the fold, each token is a single four-byte character at or above this code point. A token pair is then a
# substring of the word, and merging all its occurrences from left to right takes a single ``replace``.
_SYMBOL_OFFSET = 0x10000
_SYMBOL_BYTES = 4

# Map lookups in Spark are linear scans, so the rank map is split into this many hash buckets.
_RANK_BUCKETS = 1 << 15

# The number of new bytes consumed per round, and the numbers of trailing tokens to try re-encoding with them.
_ROUND_BYTES = 32
_REFOLD_TOKEN_LIMITS = (2, 8, 64, 1 << 28)

_session_variables: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_session_variables_lock = threading.Lock()


def _token_to_symbol(token: int) -> str:
    return chr(_SYMBOL_OFFSET + token)


def _declare_constant(spark: SparkSession, value: Any, sql_type: str) -> Column:
    """Declare a large constant as a session variable, which the optimiser constant-folds into a literal.

    The resulting literal is stored in Spark's binary format. If inlined in the plan instead, the value would be printed
    in every plan description, using hundreds of megabytes on the driver, and be rebuilt by every task.
    """
    payload = json.dumps(value, ensure_ascii=False, separators=",:")
    name = f"system.session.constant_{hashlib.sha256(f'{sql_type}{payload}'.encode()).hexdigest()[:32]}"
    with _session_variables_lock:
        if name not in _session_variables.setdefault(spark, set()):
            source = spark.createDataFrame(pa.table({"json": [payload]}))
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {sql_type}")
            spark.sql(
                f"SET VARIABLE ({name}) = (SELECT from_json(json, '{sql_type}') FROM {{source}})",
                source=source,
            )
            _session_variables[spark].add(name)
    return expr(name)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _symbols_to_ids(tokens: Column) -> Column:
    symbols = array_remove(split(tokens.cast("string"), ""), "")
    return transform(symbols, lambda symbol: F.ascii(symbol) - _SYMBOL_OFFSET)


def concat_pieces(spark: SparkSession, ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the binary pieces for the given token ids, skipping null and unknown ids."""
    table = _declare_constant(
        spark, [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    return array_join(
        transform(ids, lambda token: get(table, token).cast("string")), ""
    ).cast("binary")


class BytePairVocabulary:
    """A BPE vocabulary of binary pieces ordered by rank. A piece's rank is also its token id.

    Its expressions are bound to one Spark session, by default the one that is active when they are built.
    """

    def __init__(self, pieces: Sequence[bytes], spark: SparkSession | None = None):
        self.pieces, self._session = list(pieces), spark
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, path: str, spark: SparkSession | None = None) -> BytePairVocabulary:
        """Load a ``.tiktoken`` file, which has a base64-encoded piece and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], spark)

    @property
    def _spark(self) -> SparkSession:
        return self._session or SparkSession.active()

    def _halves(self, token: int) -> list[int]:
        """Return the only pair that merges into ``token``, found by applying lower-ranked merges to its bytes."""
        parts = [bytes([byte]) for byte in self.pieces[token]]
        while len(parts) > 2:
            rank, pos = min(
                (self._ranks.get(a + b, token), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= token:
                raise ValueError(
                    f"Token {token} cannot be built by merges of lower rank"
                )
            parts[pos : pos + 2] = [self.pieces[rank]]
        return [self._ranks[part] for part in parts]

    @cached_property
    def _rank_buckets(self) -> list[dict[str, str]]:
        """Bucketed map from token pair to merge rule: the merged token, so that rules sort by rank, then the pair."""
        buckets: list[dict[str, str]] = [{} for _ in range(_RANK_BUCKETS)]
        for token, piece in enumerate(self.pieces):
            if len(piece) > 1:
                pair = "".join(map(_token_to_symbol, self._halves(token)))
                buckets[zlib.crc32(pair.encode()) % _RANK_BUCKETS][pair] = (
                    _token_to_symbol(token) + pair
                )
        return buckets

    def _merged(self, raw_bytes: Column, rank_map: Column) -> Column:
        """Merge bytes into tokens, in one step per byte. The first applies an empty merge; surplus steps are no-ops."""

        def with_next_merge(tokens: Column) -> Column:
            starts = sequence(lit(1), octet_length(tokens), lit(_SYMBOL_BYTES))
            pairs = transform(
                starts,
                lambda start: substring(tokens, start, 2 * _SYMBOL_BYTES).cast(
                    "string"
                ),
            )
            merges = transform(
                pairs,
                lambda pair: rank_map[crc32(pair).bitwiseAND(_RANK_BUCKETS - 1)][pair],
            )
            return struct(
                tokens.cast("string").alias("tokens"), array_min(merges).alias("merge")
            )

        def apply_merge(state: Column, _: Column) -> Column:
            merged = replace(
                state["tokens"],
                substring(state["merge"], 2, 2),
                substring(state["merge"], 1, 1),
            )
            return when(state["merge"].isNull(), state).otherwise(
                _let(merged.cast("binary"), with_next_merge)
            )

        byte_tokens = "".join(
            _token_to_symbol(self._ranks[bytes([byte])]) for byte in range(256)
        )
        unmerged = translate(
            F.decode(raw_bytes, "ISO-8859-1"),
            bytes(range(256)).decode("ISO-8859-1"),
            byte_tokens,
        )
        initial = struct(unmerged.alias("tokens"), lit("").alias("merge"))
        return aggregate(
            array_repeat(lit(0), octet_length(raw_bytes)), initial, apply_merge
        )["tokens"].cast("binary")

    def _fold(self, word: Column, rank_map: Column, piece_lengths: Column) -> Column:
        """Encode the bytes of one pre-tokenized word as token ids.

        Each round encodes its new bytes together with those of the last few tokens. If the first of these is unchanged,
        all earlier tokens remain valid. Otherwise the round backtracks further, at most to the start of the word.
        """

        def encode_round(tokens: Column, offset: Column) -> Column:
            def reencode_suffix(prefix_len: Column) -> Column:
                suffix = substring(tokens, prefix_len + 1, octet_length(tokens))
                suffix_bytes = aggregate(
                    _symbols_to_ids(suffix),
                    lit(0),
                    lambda acc, token: acc + piece_lengths[token],
                )
                raw_bytes = _let(
                    suffix_bytes,
                    lambda lookback: substring(
                        word, offset - lookback + 1, lookback + _ROUND_BYTES
                    ),
                )

                def splice_if_valid(new_suffix: Column) -> Column:
                    same_start = substring(new_suffix, 1, _SYMBOL_BYTES) == substring(
                        suffix, 1, _SYMBOL_BYTES
                    )
                    return when(
                        (prefix_len == 0) | same_start,
                        concat(substring(tokens, 1, prefix_len), new_suffix),
                    )

                return _let(
                    _let(raw_bytes, lambda bound: self._merged(bound, rank_map)),
                    splice_if_valid,
                )

            def try_reencode(result: Column, token_limit: Column) -> Column:
                prefix_len = greatest(
                    octet_length(tokens) - _SYMBOL_BYTES * token_limit, lit(0)
                )
                return coalesce(result, _let(prefix_len, reencode_suffix))

            return aggregate(
                lit(list(_REFOLD_TOKEN_LIMITS)), lit(None).cast("binary"), try_reencode
            )

        round_offsets = sequence(lit(0), octet_length(word) - 1, lit(_ROUND_BYTES))
        single_round = when(
            octet_length(word) <= _ROUND_BYTES, self._merged(word, rank_map)
        )
        return _symbols_to_ids(
            single_round.otherwise(aggregate(round_offsets, lit(b""), encode_round))
        )

    def encode(self, text: Column) -> Column:
        """Encode text as ids, without special tokens. Null stays null. Letters and numbers follow Unicode 16."""
        rank_map = _declare_constant(
            self._spark, self._rank_buckets, "array<map<string, string>>"
        )
        piece_lengths = _declare_constant(
            self._spark, list(map(len, self.pieces)), "array<int>"
        )
        matches = regexp_extract_all(text, lit(JVM_SPLIT_PATTERN), 0).cast(
            "array<binary>"
        )
        return flatten(
            transform(matches, lambda word: self._fold(word, rank_map, piece_lengths))
        )

    def decode(self, ids: Column) -> Column:
        """Decode ids to bytes. Null stays null. Valid UTF-8 is guaranteed only for the ids of a complete text."""
        return concat_pieces(self._spark, ids, self.pieces)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], 2 * LOOKUP_CHUNK_BYTES):
            words = pretokenize(texts)
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.numbers)}
            )


def _get_frequent_words(docs: DataFrame, budget_bytes: int) -> DataFrame:
    """Return the most frequent words that occur more than once, up to a total size of ``budget_bytes``."""
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word STRING, uses BIGINT"
    )
    recurring = (
        counts.groupBy("word").agg(F.sum("uses").alias("uses")).where("uses > 1")
    )
    # Log-scale bucketing maps a 64-bit count to one of at most 256 buckets.
    bucketed = stage(
        recurring.selectExpr("word", "int(4 * log2(uses)) AS grade"), "words"
    )
    selected_buckets = []
    for bucket, size in sorted(
        bucketed.groupBy("grade").agg(F.sum(octet_length("word"))).collect(),
        reverse=True,
    ):
        if (budget_bytes := budget_bytes - size) >= 0:
            selected_buckets.append(bucket)
    return bucketed.where(col("grade").isin(selected_buckets)).select("word")


def _serialize_entries(entries: DataFrame) -> list[bytes]:
    """Collect a size-bounded table as compressed Arrow IPC streams, ready to broadcast."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch)
            yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})

    return [
        stream for (stream,) in entries.mapInArrow(compress, "stream BINARY").collect()
    ]


class _LexiconLookup:
    """Splits each text into segments: an optional word missing from the lexicon, then the ids of the known words after it."""

    def __init__(self, entries: Broadcast[list[bytes]], packed: bool):
        self._entries, self._packed = entries, packed

    @cached_property
    def _lexicon(self) -> Lexicon:
        batches = [
            pa.ipc.open_stream(stream).read_next_batch()
            for stream in self._entries.value
        ]
        return Lexicon(*pa.concat_batches(batches).columns) if batches else Lexicon()

    def __call__(self, texts: pa.StringArray) -> dict[str, pa.ListArray]:
        words = pretokenize(texts)
        entries = self._lexicon.find(words.distinct)[words.numbers]
        ids, id_offsets = self._lexicon.ids_at(entries)
        bounds = np.union1d(np.flatnonzero(entries < 0), words.offsets)
        starts = bounds[:-1]
        unknown = words.distinct.take(
            pa.array(words.numbers[starts], mask=entries[starts] >= 0)
        ).fill_null("")
        offsets = id_offsets[bounds]
        packed = (
            pack_lists(ids.to_numpy(), offsets)
            if self._packed
            else pa.nulls(len(unknown), pa.binary())
        )
        segments = pa.StructArray.from_arrays(
            [unknown, list_array(ids, offsets), packed], ["word", "known", "packed"]
        )
        return {"ids": list_array(segments, np.searchsorted(bounds, words.offsets))}


def encode_documents(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    lexicon_bytes: int = 12 << 20,
    packed: bool = False,
) -> DataFrame:
    """Add an ``ids`` column equal to ``vocabulary.encode`` of each full text. Null or empty text gives an empty array.

    Words may be of any length. Ties between merges go to the leftmost, and duplicate rows are each encoded. If
    ``packed`` is set, also add ``packed_ids``: the same ids as little-endian 32-bit integers.

    The texts are scanned twice and never shuffled. At most ``lexicon_bytes`` of frequent words are broadcast with their
    ids (at most one id per byte). This limit affects performance only.
    """
    spark = docs.sparkSession
    sc, vocabulary = spark.sparkContext, BytePairVocabulary(vocabulary.pieces, spark)
    words = (
        _get_frequent_words(docs, lexicon_bytes)
        .repartition(sc.defaultParallelism)
        .sortWithinPartitions("word")
    )
    entries = sc.broadcast(
        _serialize_entries(words.withColumn("ids", vocabulary.encode(col("word"))))
    )
    segments_schema = (
        "ids ARRAY<STRUCT<word: STRING, known: ARRAY<INT>, packed: BINARY>>"
    )
    encoded = with_text_columns(
        docs, _LexiconLookup(entries, packed), segments_schema, LOOKUP_CHUNK_BYTES
    ).withColumn(
        "ids",
        transform(
            "ids",
            lambda segment: segment.withField(
                "word", vocabulary.encode(segment["word"])
            ),
        ),
    )
    if packed:
        id_bytes = [
            token.to_bytes(4, "little") for token in range(len(vocabulary.pieces))
        ]
        parts = transform(
            "ids",
            lambda segment: concat(
                concat_pieces(spark, segment["word"], id_bytes), segment["packed"]
            ),
        )
        encoded = encoded.withColumn(
            "packed_ids", array_join(parts.cast("array<string>"), "").cast("binary")
        )
    return encoded.withColumn(
        "ids",
        flatten(
            transform("ids", lambda segment: concat(segment["word"], segment["known"]))
        ),
    )
