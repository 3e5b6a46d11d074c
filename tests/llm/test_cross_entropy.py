from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, median

from shelfcast.llm.blocks import BlockSizes
from shelfcast.llm.cross_entropy import NgramSettings, cross_entropy_difference
from shelfcast.llm.queries import read_table, target_similarity_scores
from tests.llm.corpus import corpus, generate_text, collect_sorted_rows


def reference_losses(
    texts: list[str | None], target_ids: set[int], settings: NgramSettings
) -> list[list[float]]:
    tokens = [
        re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (text or "").lower()) for text in texts
    ]
    target_counts = Counter(token for doc_id in target_ids for token in tokens[doc_id])
    padded = [
        ["<s>"] * (settings.order - 1)
        + [
            token if target_counts[token] >= settings.min_target_count else "<unk>"
            for token in doc_tokens
        ]
        + ["</s>"]
        for doc_tokens in tokens
    ]
    ngrams = [
        list(zip(*(doc_tokens[start:] for start in range(settings.order))))
        for doc_tokens in padded
    ]
    unigram_counts = Counter(ngram[-1] for doc_ngrams in ngrams for ngram in doc_ngrams)

    def leave_one_out_loss(doc_id: int, train_ids: set[int]) -> float:
        train_ngrams = [
            ngram for train_id in train_ids - {doc_id} for ngram in ngrams[train_id]
        ]
        ngram_counts = Counter(
            ngram[start:] for ngram in train_ngrams for start in range(settings.order)
        )
        context_counts = Counter(
            ngram[start:-1] for ngram in train_ngrams for start in range(settings.order)
        )
        bits = 0.0
        for ngram in ngrams[doc_id]:
            probability = unigram_counts[ngram[-1]] / unigram_counts.total()
            for suffix in (ngram[-length:] for length in range(1, settings.order + 1)):
                if context_counts[suffix[:-1]]:
                    probability += settings.weight * (
                        ngram_counts[suffix] / context_counts[suffix[:-1]] - probability
                    )
            bits -= math.log2(probability)
        return bits / len(ngrams[doc_id])

    return [
        [
            leave_one_out_loss(doc_id, target_ids),
            leave_one_out_loss(doc_id, set(range(len(texts)))),
        ]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "settings, sizes",
    [
        (NgramSettings(), BlockSizes()),
        (NgramSettings(3, 1, 0.5), BlockSizes(text_bytes=4_000, fan_out=3)),
    ],
)
def test_losses_match_reference(spread_spark, settings, sizes):
    texts = [
        None,
        "",
        "BA, ba!",
        *(generate_text(seed % 25, 10 + 9 * seed) for seed in range(30)),
        "ba co " * 500,
    ]
    target_ids = {1, 2, *range(5, 30, 2)}
    target_df = corpus(
        spread_spark, [None] * (len(target_ids) + 3), [*target_ids, 2, None, 999]
    ).select("doc_id")
    docs = corpus(spread_spark, texts).withColumns({"block": lit(1), "score": lit(2)})
    rows = collect_sorted_rows(
        cross_entropy_difference(docs, target_df, settings, sizes)
    )
    for row, (target_loss, background_loss) in zip(
        rows, reference_losses(texts, target_ids, settings), strict=True
    ):
        actual = row["target_loss"], row["background_loss"], row["score"]
        assert actual == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss)
        )
        assert row["in_target"] == (row["doc_id"] in target_ids)


def test_unseen_in_domain_documents_score_lowest(spark):
    texts = [
        (
            generate_text(seed, 200)
            if seed % 2
            else generate_text(seed, 200).replace("a", "y")
        )
        for seed in range(80)
    ]
    docs = corpus(spark, texts)
    rows = collect_sorted_rows(
        cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 40"))
    )[40:]
    correctly_ranked = [
        in_domain["score"] < out_of_domain["score"]
        for in_domain in rows[1::2]
        for out_of_domain in rows[::2]
    ]
    assert sum(correctly_ranked) >= 0.98 * len(correctly_ranked)


@pytest.mark.parametrize("ids", [[], [1], [1, 1, None]])
def test_scores_are_finite_with_empty_target(spark, ids):
    docs = corpus(spark, [generate_text(1, 30_000)] * len(ids), ids)
    scores = [
        row["score"] for row in cross_entropy_difference(docs, docs.limit(0)).collect()
    ]
    assert len(scores) == len(ids) and all(map(math.isfinite, scores))


def test_high_quality_sample_documents_have_lower_median_score(spark, sample_dir):
    scored_df = target_similarity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    medians = dict(scored_df.groupBy("quality").agg(median("score")).collect())
    assert medians[1] < medians[0]
