"""Score documents by how much better a target language model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis (2010). The two n-gram models share the same tokenisation,
vocabulary, order and smoothing, and differ only in their training documents. Their counts are exact and unpruned,
and remain distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.blocks import Blocks, BlockSizes, Columns, KeyCounts, distinct_keys
from shelfcast.llm.columns import sanitize_text
from shelfcast.llm.ragged import parent_indices, reduce_lists
from shelfcast.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    splitmix64,
    hash_pairs,
    tokenize,
)
from shelfcast.operators.joins import union_by_name

# Hashes of the special tokens, which never occur in text, and of the empty n-gram, whose count is the token total.
_START, _END, _UNKNOWN, _ANYTHING = splitmix64(np.arange(4))


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains the tokens that occur at least ``min_target_count`` times in the target documents; all
    others map to a single unknown token. Each order interpolates its own estimate, weighted by ``weight``, with the
    next lower order.
    """

    order: int = 2
    min_target_count: int = 2
    weight: float = 0.7

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.weight < 1:
            raise ValueError(
                "The order must be at least 1 and the weight between 0 and 1"
            )


class _Tokens(NamedTuple):
    """Token hashes for the documents in a block, with the end token appended to each document."""

    doc_ids: pa.ChunkedArray
    in_target: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def of_target(self) -> np.ndarray:
        return np.repeat(self.in_target, np.diff(self.offsets))


def _tokens(block: pa.Table) -> _Tokens:
    """Tokenise a block. Rows with null text are not documents; they flag their id as part of the target set."""
    docs = block.filter(block["text"].is_valid())
    target_markers = block.filter(block["text"].is_null())
    in_target = pc.is_in(
        docs["doc_id"], target_markers["doc_id"].combine_chunks()
    ).to_numpy()
    words = tokenize(
        pc.utf8_lower(docs["text"].combine_chunks()), ALPHANUMERIC_OR_PUNCTUATION
    )
    hashes = np.insert(words.hashes(), words.offsets[1:], _END)
    return _Tokens(
        docs["doc_id"], in_target, hashes, words.offsets + np.arange(len(words.offsets))
    )


def _count_hashes(hashes: np.ndarray, target_mask: np.ndarray) -> KeyCounts:
    keys, codes = distinct_keys(hashes[None])
    return KeyCounts(
        keys,
        np.stack(
            [
                np.bincount(part, minlength=keys.size)
                for part in (codes[target_mask], codes)
            ]
        ),
    )


def _count_tokens(block: pa.Table) -> KeyCounts:
    tokens = _tokens(block)
    return _count_hashes(tokens.hashes, tokens.of_target)


def _hash_ngrams(
    settings: NgramSettings, tokens: _Tokens, token_totals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for every n from 0 to the model order."""
    in_vocabulary = (
        token_totals[0][distinct_keys(tokens.hashes[None])[1]]
        >= settings.min_target_count
    )
    ngrams = unigrams = np.where(
        in_vocabulary | (tokens.hashes == _END), tokens.hashes, _UNKNOWN
    )
    yield np.full_like(unigrams, _ANYTHING)
    yield unigrams
    for length in range(1, settings.order):
        contexts = np.roll(ngrams, 1)
        contexts[tokens.offsets[:-1]] = _START ^ length
        yield (ngrams := hash_pairs(contexts, unigrams))


def _count_ngrams(
    settings: NgramSettings, block: pa.Table, token_totals: np.ndarray
) -> KeyCounts:
    tokens = _tokens(block)
    by_length = [
        _count_hashes(ngrams, tokens.of_target)
        for ngrams in _hash_ngrams(settings, tokens, token_totals)
    ]
    keys, counts = map(np.hstack, zip(*by_length))
    order = np.argsort(keys[0], stable=True)
    return KeyCounts(keys.take(order, axis=1), counts.take(order, axis=1))


def _compute_token_losses(
    weight: float, offsets: np.ndarray, prior: np.ndarray, counts: list[np.ndarray]
) -> np.ndarray:
    """Return each token's loss in bits under one model, given that model's counts of the n-grams ending at it."""
    doc_counts = counts[1][offsets[1:] - 1]
    probability, context_counts = prior, counts[0]
    for ngram_counts in counts[1:]:
        interpolated = (
            weight * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weight) * probability
        )
        probability = np.where(context_counts > 0, interpolated, probability)
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = doc_counts
    return -np.log2(probability)


def _scores(
    settings: NgramSettings,
    block: pa.Table,
    token_totals: np.ndarray,
    totals: np.ndarray,
) -> Columns:
    tokens = _tokens(block)
    lengths = np.diff(tokens.offsets)
    doc_indices = parent_indices(tokens.offsets)
    by_length = [
        distinct_keys(ngrams[None])
        for ngrams in _hash_ngrams(settings, tokens, token_totals)
    ]
    sorted_keys = np.sort(np.concatenate([keys[0] for keys, _ in by_length]))
    key_indices, in_doc_counts = [], []
    for keys, codes in by_length:
        key_indices.append(np.searchsorted(sorted_keys, keys[0])[codes])
        doc_ngram_codes = distinct_keys((doc_indices << 32 | codes)[None])[1]
        in_doc_counts.append(np.bincount(doc_ngram_codes)[doc_ngram_codes])

    prior = totals[1][key_indices[1]] / totals[1][key_indices[0]]

    def compute_mean_loss(
        model_totals: np.ndarray, in_model: np.ndarray | bool
    ) -> np.ndarray:
        leave_one_out = [
            model_totals[idx] - count * in_model
            for idx, count in zip(key_indices, in_doc_counts)
        ]
        return (
            reduce_lists(
                _compute_token_losses(
                    settings.weight, tokens.offsets, prior, leave_one_out
                ),
                tokens.offsets,
            )
            / lengths
        )

    target_loss = compute_mean_loss(totals[0], tokens.of_target)
    background_loss = compute_mean_loss(totals[1], True)
    return {
        "doc_id": tokens.doc_ids,
        "in_target": tokens.in_target,
        "n_tokens": lengths,
        "target_loss": target_loss,
        "background_loss": background_loss,
        "score": target_loss - background_loss,
    }


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings = NgramSettings(),
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens``, both mean losses in bits and their difference for each document.

    A lower ``score`` means the document is more similar to the target. The target model is trained on the documents
    whose ``doc_id`` is in ``target_ids``, and the background model on all documents. To target an external corpus, add
    it to ``docs`` under separate ids. Tokens are lower-cased runs of letters and digits or of punctuation, plus an end
    token. A document's own n-grams are excluded from both models (leave-one-out), so target membership gives it no
    advantage. Below the unigram level, both models back off to the token frequencies of the whole corpus.

    Null or empty text is scored on its end token. Duplicate rows are counted and scored as separate documents.
    Null, duplicate and unmatched target ids have no effect; with an empty target set, every word is out of vocabulary.
    Other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    target_markers = (
        target_ids.select(target_ids["doc_id"].cast("long")).dropna().distinct()
    )
    blocks = Blocks(union_by_name([texts, target_markers]), sizes)
    token_totals = blocks.totals(_count_tokens, up_to=settings.min_target_count)
    ngram_totals = blocks.totals(partial(_count_ngrams, settings), token_totals)
    schema = """doc_id BIGINT, in_target BOOLEAN, n_tokens BIGINT,
        target_loss DOUBLE, background_loss DOUBLE, score DOUBLE"""
    return blocks.apply(partial(_scores, settings), schema, token_totals, ngram_totals)
