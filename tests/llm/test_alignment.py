from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.alignment import (
    TokenAlignment,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from shelfcast.llm.lexicon import resolve_vocabulary_path
from shelfcast.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    BYTE_PAIR_RANKS,
    PIECE_MODEL,
    read_table,
    tokenizer_alignment,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus, generate_text, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁ that only one side spells",
    "<s> </s> <unk>",
    generate_text(1, 90_000),
    "twice",
    "twice",
    "no id",
]
IDS = [*range(len(TEXTS) - 3), 77, 77, None]


def reference_alignments(texts):
    """Yield each text's token IDs, links and group ends, by mapping every byte to its token in both tokenizers."""
    a_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_LEVEL_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(PIECE_MODEL)
    )
    ranks = map(
        bytes.split,
        Path(resolve_vocabulary_path(BYTE_PAIR_RANKS)).read_bytes().splitlines(),
    )
    a_token_bytes = {int(rank): base64.b64decode(piece) for piece, rank in ranks}

    def get_b_token_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text or "")
        tokenizations = [a_token_bytes[token_id] for token_id in ids[0]], [
            get_b_token_bytes(token_id) for token_id in ids[1]
        ]
        if not text or any(
            b"".join(pieces) != f" {text}".encode() for pieces in tokenizations
        ):
            yield [], [], [], []
            continue
        byte_to_token = (
            [index for index, piece in enumerate(pieces) for _ in piece]
            for pieces in tokenizations
        )
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, pieces)), start=1)}
            for pieces in tokenizations
        )
        yield *ids, sorted(set(zip(*byte_to_token))), [
            (n, b_ends[end]) for end, n in a_ends.items() if end in b_ends
        ]


def reference_counts(alignments):
    counts = Counter((a[i], b[j]) for a, b, links, _ in alignments for i, j in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_summaries(alignments):
    counts = reference_counts(alignments)
    for a, b, links, ends in alignments:
        link_stats = [counts[a[i], b[j]] for i, j in links]
        groups = ((a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *ends]))
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield len(a), len(b), len(ends), len(links), sum(
            is_best for _, is_best in link_stats
        ), sum(n for n, _ in link_stats), serialized


@pytest.fixture(scope="module")
def sides():
    return load_byte_level_tokenizer(
        resolve_vocabulary_path(BYTE_LEVEL_TOKENIZER)
    ), load_sentencepiece_tokenizer(resolve_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def alignment(spark, sides):
    return TokenAlignment(
        corpus(spark, TEXTS, IDS).selectExpr("*", "1 AS a", "2 AS row", "3 AS pair"),
        *sides,
    )


@pytest.fixture(scope="module")
def expected():
    return list(reference_alignments(TEXTS))


def test_links_and_groups_match_bytewise_reference(alignment, expected):
    actual = [
        (
            row["a_ids"],
            row["b_ids"],
            *(
                [(p["a"], p["b"]) for p in row[name]]
                for name in ("links", "group_ends")
            ),
        )
        for row in collect_sorted_rows(alignment.alignments())
    ]
    assert actual == expected
    assert [text for text, row in zip(TEXTS, actual) if not row[0]] == [
        None,
        "",
        TEXTS[len(EDGE_CASE_TEXTS)],
    ]


def test_link_counts_aggregate_all_rows_and_mark_ties_as_best(alignment, expected):
    actual = {
        (row.a_id, row.b_id): (row.links, row.is_best)
        for row in alignment.link_counts().collect()
    }
    assert actual == reference_counts(expected)
    assert (
        max(
            Counter(
                b_id for (_, b_id), (_, is_best) in actual.items() if is_best
            ).values()
        )
        > 1
    )


@pytest.mark.parametrize("broadcast_pairs", [1, 300, 10**6])
def test_summary_is_independent_of_broadcast_threshold(
    alignment, expected, broadcast_pairs
):
    rows = [
        tuple(row.values())
        for row in collect_sorted_rows(alignment.summary(broadcast_pairs))
    ]
    assert rows == [
        (doc_id, *summary)
        for doc_id, summary in zip(IDS, reference_summaries(expected))
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no tokens"])
def test_handles_empty_input(spark, sides, texts):
    alignment = TokenAlignment(corpus(spark, texts), *sides)
    assert [row[1:] for row in alignment.summary().collect()] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * len(texts)
    assert alignment.link_counts().collect() == []


def test_sample_corpus_alignment_matches_reference(spark, sample_dir):
    docs = collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    summaries = reference_summaries(
        list(reference_alignments(doc["text"] for doc in docs))
    )
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(tokenizer_alignment(spark, sample_dir))
    ] == [
        (
            doc["doc_id"],
            *counts,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )
        for doc, (*counts, serialized) in zip(docs, summaries)
    ]
