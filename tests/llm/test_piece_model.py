from __future__ import annotations

import hashlib
import random
import string
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import piece_model, prefix_table
from shelfcast.llm.lexicon import resolve_vocabulary_path
from shelfcast.llm.piece_model import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode_piece_ids,
    with_piece_ids,
)
from shelfcast.llm.queries import PIECE_MODEL, read_table, sentence_piece_round_trip
from shelfcast.llm.ragged import list_array, lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus, generate_text, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))


def encode_texts(encoder, texts):
    return list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


def write_model_file(directory, scores, model_type=2, adds_space=1):
    """Write a synthetic SentencePiece model with the given piece scores and byte fallback, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score=0.0, kind=piece_model.NORMAL):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([3 << 3, kind]),
        )

    pieces = [
        encode_piece("<unk>", kind=piece_model.UNKNOWN),
        *(encode_piece(s, kind=piece_model.CONTROL) for s in ("<s>", "</s>")),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", kind=piece_model.BYTE) for byte in range(256)
    ]
    pieces += [encode_piece(*entry) for entry in scores.items()]
    trainer_spec = bytes([3 << 3, model_type]) + b"\x98\x02\x01"
    normalizer_spec = bytes([3 << 3, adds_space, 4 << 3, 0])
    (directory / "made-up.model").write_bytes(
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(directory / "made-up.model")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text("thein   ▁\n\t.=-1é漢🙂\x00\U0001e4d0<s>", max_size=40)
        | st.text(max_size=12),
        max_size=3,
    )
)
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encode_texts(encoder, texts) == [library.encode(text) for text in texts]


def test_concatenated_pieces_and_repeated_spaces_match_sentencepiece(
    model, encoder, library
):
    rng = random.Random(1)
    pieces = [piece.decode() for piece in model.of_kind(piece_model.NORMAL).values()]
    texts = [*pieces, *("".join(rng.choices(pieces, k=4)) for _ in range(20_000))]
    texts += [
        f"{prefix}{' ' * n_spaces}{suffix}"
        for n_spaces in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "1")
    ]
    assert encode_texts(encoder, texts) == library.encode(texts)


@pytest.mark.parametrize("copies", [1, 50], ids=["alone", "abreast"])
def test_prefix_table_stores_last_token_of_each_prefix(encoder, library, copies):
    word = " internationalisationsbestrebungen"
    last_tokens = encoder._tables.last_tokens(
        prefix_table.code_points(word * copies), np.arange(copies + 1) * len(word)
    )
    assert last_tokens[1 - len(word) :].tolist() == [
        library.encode(word[1 : end + 1])[-1] for end in range(1, len(word))
    ]


@pytest.mark.parametrize("seed", range(30))
def test_tied_scores_and_out_of_order_merges_match_sentencepiece(tmp_path, seed):
    rng = random.Random(seed)
    pieces = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(60)),
    ]
    path = write_model_file(
        tmp_path, {piece: -rng.randint(0, 5) for piece in pieces}, adds_space=seed % 2
    )
    texts = [
        "".join(rng.choices("aaabbb  ?", k=rng.randint(0, 30))) for _ in range(300)
    ]
    assert encode_texts(
        PieceEncoder(PieceModel.load(path)), texts
    ) == SentencePieceProcessor(model_file=path).encode(texts)


def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(piece_model, "_LEXICON_BYTES", 100)
    monkeypatch.setattr(prefix_table, "_VERDICT_SLOTS", 5)
    small_cache_encoder = PieceEncoder(model)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert encode_texts(small_cache_encoder, [text]) == [library.encode(text)]


def test_decoding_matches_sentencepiece(model, library):
    rng = random.Random(2)
    decoder = PieceDecoder(model)
    edge_case_ids = [
        0,
        1,
        2,
        *library.encode(" \U0001e4d0"),
        *(3 + byte for byte in b" \xc3\xa9\xe2\x96\x81\xed\xa0\xff"),
    ]
    for _ in range(2_000):
        id_lists = [
            rng.choices([*edge_case_ids, rng.randrange(32_000)], k=rng.randint(0, 6))
            for _ in range(2)
        ]
        decoded = decoder.decode(
            np.array(sum(id_lists, []), np.int32),
            lengths_to_offsets(list(map(len, id_lists))),
        )
        assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        decoder.decode(np.array([32_000]), np.array([0, 1]))


def test_edge_case_duplicate_and_long_rows_round_trip(spark, model, library):
    long_word = "".join(random.Random(3).choices(string.ascii_lowercase, k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 50_000),
        long_word,
        "a" * 100_001,
        " " * 5_000,
    ]
    docs = corpus(spark, texts, [None, *range(7), 7, 7, 8, 9, 10, 11]).selectExpr(
        "*", "0 AS ids", "'kept' AS word"
    )
    rows = (
        with_piece_ids(docs, model)
        .withColumn("decoded", decode_piece_ids(col("ids"), model))
        .collect()
    )
    assert [row.ids for row in rows] == library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert [(row.decoded, row.word) for row in rows] == [
        (text or "", "kept") for text in texts
    ]
    assert with_piece_ids(corpus(spark, [None]), model, framed=False).first().ids == []


def test_empty_input_and_null_ids_return_empty_results(spark, model):
    assert with_piece_ids(corpus(spark, []), model).collect() == []
    null_ids_df = spark.createDataFrame([(None,), ([None],)], "ids ARRAY<INT>")
    assert [
        text
        for (text,) in null_ids_df.select(decode_piece_ids(col("ids"), model)).collect()
    ] == ["", ""]


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(write_model_file(tmp_path, {"a": 0}, model_type=1))
    with pytest.raises(ValueError, match="no pieces"):
        PieceModel.load(write_model_file(tmp_path, {"a": 0, "ab": 0}))


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, library):
    docs = collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    result_df = sentence_piece_round_trip(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    for doc, row in zip(docs, collect_sorted_rows(result_df), strict=True):
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4"), library.decode(ids).encode()
        assert tuple(row.values()) == (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
