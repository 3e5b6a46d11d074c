from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfcast.llm.lexicon import resolve_vocabulary_path
from shelfcast.llm.packed_blocks import pack_blocks, unpack_blocks
from shelfcast.llm.queries import WORD_TOKENIZER, read_table, token_file_round_trip
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.shards import create_shard
from shelfcast.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_file,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus, generate_text, collect_sorted_rows


def reference_token_ids(vocabulary_name: str, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9)),
    st.integers(1, 40),
    st.floats(0.01, 1),
)
def test_packed_blocks_round_trip_arbitrary_values(values, repeats, percentile):
    values = np.tile(np.array(values, np.uint32), repeats)
    packed, sizes = pack_blocks(values, percentile)
    assert (
        unpack_blocks(packed, lengths_to_offsets(sizes)[:-1])[: len(values)] == values
    ).all()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 60_000
    header_bytes = 7
    three_bit_payload_bytes = 48
    exception_bytes = 2 * (1 + 2)
    assert pack_blocks(values)[1].tolist() == [
        header_bytes + three_bit_payload_bytes + exception_bytes
    ]
    assert pack_blocks(np.full(128, 9))[1].tolist() == [header_bytes]


def test_token_file_supports_range_reads_and_rejects_truncated_input():
    tokens = np.random.default_rng(0).integers(50_000, size=1_000)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
        for doc_id, doc_tokens in enumerate(np.split(tokens, [1, 700]))
    ]
    assert write_token_file(sink, batches, 0.9) == (3, 1_000)
    token_file = TokenFile(pa.BufferReader(content := sink.getvalue()))
    for start, end in [(0, 1_000), (127, 129), (256, 256), (999, 1_000)]:
        assert token_file.read(start, end).tolist() == tokens[start:end].tolist()
    with pytest.raises(IndexError):
        token_file.read(0, 1_001)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    "name, by_word",
    [(WORD_TOKENIZER, True), (WORD_TOKENIZER, False), ("byte_bpe_50k.json", True)],
)
def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(0, 40_000),
        *(generate_text(seed, seed) for seed in range(100)),
    ]
    ids = [None, *range(-5, 2), 2, 2, *range(10, 111)]
    shuffled = random.Random(0).sample(list(zip(texts, ids, strict=True)), len(ids))
    docs = corpus(spark, *zip(*shuffled)).withColumn("file", lit("ignored"))
    output_dir = tmp_path / "token files"
    write_token_files(
        docs,
        str(output_dir),
        resolve_vocabulary_path(name),
        2,
        by_word,
        file_text_bytes=100_000,
    )

    rows = collect_sorted_rows(read_token_files(spark, str(output_dir)), "start")
    expected = reference_token_ids(name, texts)
    assert [(row["doc_id"], row["ids"]) for row in rows] == list(zip(ids, expected))
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(len(token_bytes) // 4 for token_bytes in expected[:-1]),
    ]
    assert len(list(output_dir.glob("*.tokens"))) == 3


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        corpus(spark, []),
        f"{tmp_path}/tokens",
        resolve_vocabulary_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_shard_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), create_shard(
        tmp_path.as_uri(), "shard"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_shard(tmp_path.as_uri(), "shard") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_sample_corpus_checksums_match_reference_tokenizer(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    ]
    actual = [
        (row["n_tokens"], row["ids_crc32"])
        for row in collect_sorted_rows(token_file_round_trip(spark, sample_dir))
    ]
    assert actual == [
        (len(ids) // 4, zlib.crc32(ids))
        for ids in reference_token_ids(WORD_TOKENIZER, texts)
    ]
