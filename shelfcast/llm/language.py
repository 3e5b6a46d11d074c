"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftleft,
    struct,
    when,
)

from shelfcast.llm.columns import iter_text_chunks, sanitize_text, with_text_columns
from shelfcast.llm.ragged import lengths_to_offsets, reduce_lists

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing settings: n-grams of 1 to ``longest`` characters, ``bits``-bit hashes, additive ``smoothing``.

    The model has ``2 ** bits`` weights per language (1 MB by default), so ``max_languages`` caps the broadcast size.
    """

    longest: int = 4
    bits: int = 18
    smoothing: float = 0.1
    max_languages: int = 200


class LanguageModel(NamedTuple):
    """A fitted model. ``log_likelihood`` has shape (languages, hashes); ``log_unseen`` is its zero-count value."""

    hashing: NgramHashing
    languages: list[str]
    log_prior: np.ndarray
    log_unseen: np.ndarray
    log_likelihood: np.ndarray


def _iter_sparse_features(
    hashing: NgramHashing, texts: pa.StringArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram hashes and counts, after lowercasing and collapsing non-letters to a space."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    for text in pc.replace_substring_regex(
        padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    ).to_pylist():
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes_by_length = [code_points * _HASH_MULTIPLIER]
        for prefix_len in range(1, hashing.longest):
            prefix_hashes = hashes_by_length[-1][:-1]
            hashes_by_length.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + code_points[prefix_len:])
                * _HASH_MULTIPLIER
            )
        yield np.unique(
            np.concatenate(hashes_by_length) >> 32 - hashing.bits, return_counts=True
        )


def _count_ngrams(
    hashing: NgramHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << hashing.bits, np.int64)
    )
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            for language, (hashes, freqs) in zip(
                batch["lang"][rows].to_pylist(), _iter_sparse_features(hashing, texts)
            ):
                totals[language][hashes] += freqs
    for language, freqs in totals.items():
        seen = np.flatnonzero(freqs)
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(seen)), "hash": seen, "uses": freqs[seen]}
        )


def _count_by_language(
    docs: DataFrame, hashing: NgramHashing
) -> tuple[dict[str, int], np.ndarray]:
    """Return the document count per language and an n-gram count matrix of shape (languages, hashes)."""
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.where(col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(hashing.max_languages + 1)
        .collect()
    )
    if len(doc_counts) > hashing.max_languages:
        raise ValueError(f"The labels name more than {hashing.max_languages} languages")

    languages = list(doc_counts)
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    totals = (
        labelled.mapInArrow(
            partial(_count_ngrams, hashing), "lang STRING, hash BIGINT, uses BIGINT"
        )
        .groupBy((shiftleft(lang_index, hashing.bits) + col("hash")).alias("cell"))
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << hashing.bits), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return doc_counts, counts


def fit_language_model(
    docs: DataFrame, hashing: NgramHashing = NgramHashing()
) -> LanguageModel:
    """Fit a model from n-gram counts per ``lang``. Null and ``und`` labels are ignored; duplicate rows all count."""
    doc_counts, counts = _count_by_language(docs, hashing)
    counts += hashing.smoothing
    lang_totals = counts.sum(axis=1)
    log_prior = np.log(
        np.array(list(doc_counts.values()), float) / sum(doc_counts.values())
    )
    log_unseen = np.log(hashing.smoothing / lang_totals)
    return LanguageModel(
        hashing,
        list(doc_counts),
        log_prior,
        log_unseen,
        np.log(counts / lang_totals[:, None]),
    )


def _extract_ngram_features(
    hashing: NgramHashing, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in CSR layout: each text's distinct n-gram hashes, their counts, and per-text offsets."""
    rows = list(_iter_sparse_features(hashing, texts))
    return *map(np.concatenate, zip(*rows)), lengths_to_offsets(
        [len(hashes) for hashes, _ in rows]
    )


def _predict_top_language(
    hashing: NgramHashing, log_likelihood: np.ndarray, log_prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and posterior probability of each text's most likely language."""
    # Each character is counted once per n-gram length, so scale the log-likelihood down to avoid overconfidence.
    log_joint = log_likelihood / hashing.longest + log_prior
    return log_joint.argmax(axis=0), 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
        axis=0
    )


def _verdicts(
    texts: pa.StringArray,
    languages: list[str],
    predicted: np.ndarray,
    scores: np.ndarray,
) -> dict[str, np.ndarray]:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return {
        "lang_pred": np.where(
            has_letter, np.array(languages, object)[predicted], UNDETERMINED
        ),
        "score": np.where(has_letter, scores, 0),
    }


def _detect_language(
    model: LanguageModel, texts: pa.StringArray
) -> dict[str, np.ndarray]:
    hashes, freqs, offsets = _extract_ngram_features(model.hashing, texts)
    log_likelihood = np.array(
        [
            reduce_lists(weights[hashes] * freqs, offsets)
            for weights in model.log_likelihood
        ]
    )
    predicted, posterior = _predict_top_language(
        model.hashing, log_likelihood, model.log_prior[:, None]
    )

    lang_per_ngram = np.repeat(predicted, np.diff(offsets))
    is_seen = ~np.isclose(
        model.log_likelihood[lang_per_ngram, hashes], model.log_unseen[lang_per_ngram]
    )
    seen_fraction = reduce_lists(freqs * is_seen, offsets) / reduce_lists(
        freqs, offsets
    )
    return _verdicts(texts, model.languages, predicted, posterior * seen_fraction)


def _detect_language_leave_one_out(
    hashing: NgramHashing,
    doc_counts: dict[str, int],
    counts: np.ndarray,
    texts: pa.StringArray,
    labels: np.ndarray,
) -> dict[str, np.ndarray]:
    """Like ``_detect_language``, but subtract each text from the counts of the language its label indexes, if any."""
    hashes, freqs, offsets = _extract_ngram_features(hashing, texts)
    lengths = np.diff(offsets)
    text_totals = reduce_lists(freqs, offsets)
    label_mask = np.arange(len(doc_counts))[:, None] == labels
    freqs = freqs.astype(np.float32)
    lang_totals = counts.sum(axis=1, dtype=float)[:, None] - label_mask * text_totals
    log_likelihood = -text_totals * np.log(
        lang_totals + hashing.smoothing * counts.shape[1]
    )
    for lang_index, lang_counts in enumerate(counts):
        remaining_counts = lang_counts[hashes] - freqs * np.repeat(
            label_mask[lang_index], lengths
        )
        log_likelihood[lang_index] += reduce_lists(
            np.log(remaining_counts + hashing.smoothing) * freqs, offsets
        )
    # A language with no remaining documents gets a log prior of -inf, so it cannot be predicted.
    with np.errstate(divide="ignore"):
        log_prior = np.log(np.array(list(doc_counts.values()))[:, None] - label_mask)
    predicted, posterior = _predict_top_language(hashing, log_likelihood, log_prior)

    is_seen = counts[np.repeat(predicted, lengths), hashes] > freqs * np.repeat(
        predicted == labels, lengths
    )
    return _verdicts(
        texts,
        list(doc_counts),
        predicted,
        posterior * reduce_lists(freqs * is_seen, offsets) / text_totals,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language based on the text alone, and a ``score`` between 0 and 1.

    The score is that language's posterior probability times the fraction of the text's n-grams seen in its training
    data, so text in an unknown script scores low. Ties go to the language that sorts first. Texts without letters,
    and all texts if the model has no languages, get ``und`` with score 0. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihood)
    model_without_weights = model._replace(log_likelihood=None)
    return with_text_columns(
        docs,
        lambda texts: _detect_language(
            model_without_weights._replace(log_likelihood=broadcast_weights.value),
            texts,
        ),
        "lang_pred STRING, score DOUBLE",
    )


def with_language_leave_one_out(
    docs: DataFrame, hashing: NgramHashing = NgramHashing()
) -> DataFrame:
    """Like ``with_language``, but score each row with a model fitted on all other rows, avoiding label leakage.

    N-grams are counted once, and each row's own counts are subtracted at scoring time. A row gets ``und`` with a null
    score if no other row is labelled.
    """
    doc_counts, counts = _count_by_language(docs, hashing)
    if not doc_counts:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(None).cast("double")}
        )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            labels = batch.field("label").to_numpy()
            for rows, texts in iter_text_chunks(batch.field("text")):
                predictions = _detect_language_leave_one_out(
                    hashing, doc_counts, broadcast_counts.value, texts, labels[rows]
                )
                yield pa.record_batch(predictions).to_struct_array()

    label = (
        coalesce(
            array_position(lit(list(doc_counts)), col("lang").cast("string")), lit(0)
        )
        - 1
    )
    has_training_data = lit(sum(doc_counts.values()) > 1) | (label < 0)
    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on the score and again for the output.
    predict_udf = arrow_udf(
        predict, "lang_pred STRING, score DOUBLE"
    ).asNondeterministic()
    return docs.withColumn(
        "score",
        predict_udf(struct(sanitize_text().alias("text"), label.alias("label"))),
    ).withColumns(
        {
            "lang_pred": when(has_training_data, col("score.lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": when(has_training_data, col("score.score")),
        }
    )
