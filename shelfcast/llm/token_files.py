"""Compressed on-disk storage of token ids for training, in document order and with random access by position.

A folder contains ``.tokens`` files, which form a single token stream when sorted by name, and a ``manifest`` table
with each file's offset in that stream. The file layout is (little-endian 64-bit integers unless noted):

- the token ids, encoded as patched frame-of-reference (PFOR) blocks by ``packed_blocks``;
- the byte offset of each block, plus the end offset of the last one;
- all document ids, followed by all document token counts;
- a footer with the block count, document count, number of leading null ids, and the 8-byte magic ``PFORTOK1``.
"""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from shelfcast.llm.columns import (
    iter_text_chunks,
    small_batches,
    total_text_bytes,
    sanitize_text,
)
from shelfcast.llm.lexicon import LOOKUP_CHUNK_BYTES, Lexicon, pretokenize
from shelfcast.llm.packed_blocks import VALUES_PER_BLOCK, pack_blocks, unpack_blocks
from shelfcast.llm.ragged import list_array, lengths_to_offsets, iter_chunk_ranges
from shelfcast.llm.shards import (
    create_shard,
    repartition_by_file,
    open_shard,
    task_file_name,
    resolve_new_folder,
)
from shelfcast.llm.words import string_array, text_bytes
from shelfcast.operators.ranking import with_running_total
from shelfcast.sources import files
from shelfcast.sources.workspace import stage

_FOOTER_FORMAT = "<3q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"PFORTOK1"

_TOKEN_BATCH_SIZE = 512 * VALUES_PER_BLOCK
_TOKENIZER_BATCH_BYTES = 16 << 10
_WORDS_PER_TEXT = 200
_LEXICON_BYTES = 48 << 20
_MIN_FILE_TEXT_BYTES = 1 << 20


class TextEncoder:
    """Per-task wrapper around a ``tokenizers`` tokenizer. Special tokens in the input are encoded as plain text."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._lexicon = by_word, Lexicon()
        # Disable the library's word cache: it would never be hit, and its memory outlives the tokenizer.
        if by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._word_ends = np.array(
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)],
            np.int32,
        )

    def _tokenize(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        id_chunks = (
            [
                encoding.ids
                for encoding in encode(chunk.to_pylist(), add_special_tokens=False)
            ]
            for _, chunk in iter_text_chunks(texts, _TOKENIZER_BATCH_BYTES)
        )
        return pa.chunked_array(id_chunks, pa.list_(pa.int32())).combine_chunks()

    def _tokenize_plain(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenise space-prefixed alphabetic words, concatenating them if the vocabulary has end-of-word markers."""
        if len(self._word_ends):
            data, offsets = text_bytes(words)
            ids = self._tokenize(
                string_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
            ).values
            ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(ends) == len(words):
                return list_array(ids, np.append(0, ends))
        return self._tokenize(words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            id_lists = self._tokenize(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        if self._lexicon.nbytes > _LEXICON_BYTES:
            self._lexicon = Lexicon()
        words = pretokenize(texts)
        entries = self._lexicon.find(words.distinct)
        misses = np.flatnonzero(entries < 0)
        is_plain = pc.match_substring_regex(
            words.distinct.take(misses), r"^ \pL+$"
        ).to_numpy(zero_copy_only=False)
        for indices, tokenize in (
            (misses[is_plain], self._tokenize_plain),
            (misses[~is_plain], self._tokenize),
        ):
            entries[indices] = len(self._lexicon.words) + np.arange(len(indices))
            self._lexicon = self._lexicon.extended(
                new_words := words.distinct.take(indices), tokenize(new_words)
            )
        ids, offsets = self._lexicon.ids_at(entries[words.numbers])
        return ids.to_numpy(), offsets[words.offsets]


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Int64Array, np.ndarray, np.ndarray]],
    percentile: float,
) -> tuple[int, int]:
    """Write batches of (document ids, token counts, tokens) and return the total document and token counts."""
    doc_ids = []
    lengths = []
    block_sizes = [np.empty(0, np.int64)]
    pending = np.empty(0, np.int32)

    def write_blocks(tokens: np.ndarray) -> None:
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            packed, sizes = pack_blocks(
                tokens[start : start + _TOKEN_BATCH_SIZE], percentile
            )
            stream.write(packed)
            block_sizes.append(sizes)

    for ids, counts, tokens in batches:
        doc_ids.append(ids)
        lengths.append(counts)
        pending = np.concatenate([pending, tokens])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % VALUES_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    ids = pa.concat_arrays(doc_ids)
    counts = np.concatenate(lengths)
    starts = lengths_to_offsets(np.concatenate(block_sizes))
    stream.write(
        np.concatenate([starts, ids.fill_null(0), counts]).astype("<i8").tobytes()
    )
    stream.write(
        struct.pack(_FOOTER_FORMAT, len(starts) - 1, len(ids), ids.null_count, _MAGIC)
    )
    return len(ids), int(counts.sum())


class TokenFile:
    """Random-access token file reader. Document ``i`` has id ``doc_ids[i]`` and spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        n_blocks, n_documents, n_null_ids, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 1 + 2 * n_documents)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_starts, ids, counts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )
        self.doc_ids = pa.array(ids, mask=np.arange(n_documents) < n_null_ids)
        self.offsets = lengths_to_offsets(counts)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"The file has no tokens {start} to {end}")
        block_starts = self._block_starts[
            start // VALUES_PER_BLOCK : -(-end // VALUES_PER_BLOCK) + 1
        ]
        packed = np.frombuffer(
            self._source.read_at(block_starts[-1] - block_starts[0], block_starts[0]),
            np.uint8,
        )
        return unpack_blocks(packed, block_starts[:-1] - block_starts[0])[
            start % VALUES_PER_BLOCK :
        ][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    percentile: float = 0.9,
    file_text_bytes: int = 256 << 20,
) -> None:
    """Tokenise each text, append ``end_id``, and write the tokens to a new folder in ascending ``doc_id`` order.

    ``by_word`` tokenises each distinct word once per task and caches the result, which is about 10x faster. It is
    exact for tokenizers that pre-tokenise into runs of letters, digits, symbols and spaces; see ``pretokenize``.
    Each file covers about ``file_text_bytes`` of input text, or less if that would leave cores idle.

    A null or empty text produces only ``end_id``. Null ids sort first, and ties on id are broken by a hash of the
    text. Empty input produces a folder with no token files. Other columns are ignored.
    """
    if not 0 < percentile <= 1:
        raise ValueError("The percentile must be above 0 and at most 1")
    sc = docs.sparkSession.sparkContext
    output_uri = resolve_new_folder(docs.sparkSession, folder)
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Int64Array, np.ndarray, np.ndarray]]:
        encoder = TextEncoder(tokenizer_broadcast.value, by_word)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], LOOKUP_CHUNK_BYTES):
                ids, offsets = encoder.encode(texts)
                # Copy the ids, because a slice would keep the batch's texts in memory until the file is closed.
                doc_ids = pa.concat_arrays([batch["doc_id"][rows]])
                yield doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            with create_shard(
                output_uri, file_name := task_file_name(".tokens")
            ) as stream:
                n_documents, n_tokens = write_token_file(
                    stream, encode_batches(chain([first_batch], batches)), percentile
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    total_bytes = total_text_bytes(docs)
    n_partitions = max(
        total_bytes / file_text_bytes,
        min(sc.defaultParallelism, total_bytes / _MIN_FILE_TEXT_BYTES),
        1,
    )
    sort_keys = "doc_id", xxhash64("text")
    file_stats_df = (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(math.ceil(n_partitions), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file STRING, n_documents BIGINT, n_tokens BIGINT")
    )
    with small_batches(docs.sparkSession, LOOKUP_CHUNK_BYTES * 3 // 4):
        file_stats_df = stage(file_stats_df, "token-files")
    manifest_df = with_running_total(file_stats_df, ["file"], "n_tokens")
    manifest_df.selectExpr(
        "file", "n_documents", "n_tokens", "total_before AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit binary)."""
    input_uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(input_uri, entry["file"]) as stream:
                file = TokenFile(stream)
                for start, end in iter_chunk_ranges(
                    file.offsets, 2 * _TOKEN_BATCH_SIZE
                ):
                    offsets = file.offsets[start : end + 1]
                    ids = string_array(
                        file.read(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                    )
                    columns = (
                        file.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                    )
                    yield pa.record_batch(
                        [*columns, ids.view(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return repartition_by_file(manifest_df).mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
