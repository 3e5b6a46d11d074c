from __future__ import annotations

import hashlib
import random
import string
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, lit, regexp_extract_all

from shelfcast.llm.bpe import BytePairVocabulary, encode_documents
from shelfcast.llm.lexicon import pretokenize, resolve_vocabulary_path
from shelfcast.llm.queries import BYTE_PAIR_RANKS, byte_pair_round_trip, read_table
from shelfcast.llm.split_pattern import (
    JVM_LETTER,
    JVM_NUMBER,
    NEWER_LETTERS,
    NEWER_NUMBERS,
    SPLIT_PATTERN,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus, generate_text, collect_sorted_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
TINY_VOCABULARY = BytePairVocabulary(
    [*BYTE_TOKENS, b"aa", b"ab", b"aaaa", b" ab", b"co", b"cod"]
)


def make_tiktoken_encoder(vocabulary: BytePairVocabulary) -> tiktoken.Encoding:
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            "asltT'1.,é漢  \n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u3000", max_size=12
        ),
        max_size=3,
    )
)
def test_pretokenize_preserves_regex_split(texts):
    pretokenized = pretokenize(pa.array(texts, pa.string()))
    words = pretokenized.distinct.take(pretokenized.numbers).to_pylist()
    for text, start, end in zip(texts, pretokenized.offsets, pretokenized.offsets[1:]):
        matches = [
            match
            for word in words[start:end]
            for match in regex.findall(SPLIT_PATTERN, word)
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    vocabulary = BytePairVocabulary.load(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[-3:],
        generate_text(1, 50_000),
        "a" * 30_001,
        "=" * 5_000,
        " " * 999 + "x",
        "ab" * 4_000,
    ]
    encoded_df = encode_documents(corpus(spark, texts), vocabulary)
    rows = collect_sorted_rows(
        encoded_df.withColumn("decoded", vocabulary.decode(col("ids")))
    )
    encoder = make_tiktoken_encoder(vocabulary)
    assert [row["ids"] for row in rows] == [
        encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]


@pytest.mark.parametrize(
    ("jvm_class", "pattern"),
    [(JVM_LETTER, r"\p{L}"), (JVM_NUMBER, r"\p{N}")],
    ids=["L", "N"],
)
def test_jvm_character_classes_match_tiktoken(spark, jvm_class, pattern):
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {piece: rank for rank, piece in enumerate(BYTE_TOKENS)}
    encoder = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = array_join(regexp_extract_all("text", lit(f"{jvm_class}+"), 0), "")
    assert corpus(spark, [characters]).select(matched_chars).first()[
        0
    ] == encoder.decode(encoder.encode_ordinary(characters))


def test_newer_unicode_characters_and_long_random_words_match_tiktoken(spark):
    vocabulary = BytePairVocabulary.load(resolve_vocabulary_path(BYTE_PAIR_RANKS))
    rng = random.Random(1)
    range_bounds = (
        int(code_point, 16)
        for span in NEWER_LETTERS + NEWER_NUMBERS
        for code_point in span.split("-")
    )
    texts = [
        f"{chr(code_point)}'s a{chr(code_point)}1 {chr(code_point)}."
        for bound in range_bounds
        for code_point in (bound - 1, bound, bound + 1)
    ]
    words = [piece.decode() for piece in vocabulary.pieces if piece.isalpha()]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in (string.ascii_lowercase, "acgt")
    ]
    texts += [
        "".join(rng.choices(words, k=3_000)),
        "".join(rng.choices("漢字かな語文-=", k=3_000)),
    ]
    rows = collect_sorted_rows(
        corpus(spark, texts).withColumn("ids", vocabulary.encode(col("text")))
    )
    assert [row["ids"] for row in rows] == make_tiktoken_encoder(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_backtracks_when_last_byte_changes_all_earlier_tokens(spark):
    # Synthetic vocabulary that merges right to left: adjacent letter pairs are unique, and later pairs merge first.
    word = "".join(
        first + second
        for first, second in zip(
            string.ascii_lowercase * 3, string.ascii_uppercase[1:] * 3
        )
    )
    vocabulary = BytePairVocabulary(
        [
            *BYTE_TOKENS,
            *(word[i : i + 2].encode() for i in reversed(range(len(word) - 1))),
        ]
    )
    texts = [word[:length] for length in (33, 64, 65, 66, 129, 149)]
    rows = collect_sorted_rows(
        corpus(spark, texts).withColumn("ids", vocabulary.encode(col("text")))
    )
    assert [row["ids"] for row in rows] == make_tiktoken_encoder(
        vocabulary
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("lexicon_bytes", [0, 8, 10**6])
def test_lexicon_size_limit_does_not_change_token_ids(spark, lexicon_bytes):
    texts = ["aaaaaaa ab ab ab abab code", "aaa ab code code\n", "aaa ab code code\n"]
    docs = corpus(spark, texts, [1, 2, 2]).withColumns(
        {"ids": lit("replaced"), "word": lit("kept")}
    )
    rows = collect_sorted_rows(encode_documents(docs, TINY_VOCABULARY, lexicon_bytes))
    assert [row["ids"] for row in rows] == make_tiktoken_encoder(
        TINY_VOCABULARY
    ).encode_ordinary_batch(texts)
    assert {row["word"] for row in rows} == {"kept"}


def test_rank_map_is_constant_folded_without_bloating_explain_output(spark, capsys):
    vocabulary = BytePairVocabulary.load(resolve_vocabulary_path(BYTE_PAIR_RANKS))
    spark.range(3).select(
        vocabulary.encode(col("id").cast("string")).alias("ids")
    ).explain(extended=True)
    assert len(plan := capsys.readouterr().out) < 100_000
    assert "constant_" not in plan.partition("Physical Plan")[2]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(corpus(spark, []), TINY_VOCABULARY).collect() == []


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        BytePairVocabulary(BYTE_TOKENS[1:])
    with pytest.raises(ValueError, match="lower rank"):
        BytePairVocabulary([*BYTE_TOKENS, b"abc", b"ab"]).encode(lit("abc"))


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir):
    encoder = make_tiktoken_encoder(
        BytePairVocabulary.load(resolve_vocabulary_path(BYTE_PAIR_RANKS))
    )
    docs = collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    result_df = byte_pair_round_trip(spark, sample_dir)
    for doc, row in zip(docs, collect_sorted_rows(result_df), strict=True):
        ids = np.array(encoder.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )
        assert tuple(row.values()) == (doc["doc_id"], len(ids), *digests)
