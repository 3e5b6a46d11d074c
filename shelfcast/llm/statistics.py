"""Language-agnostic text statistics (counts and ratios) and sampling of labelled training data."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, xxhash64

from shelfcast.llm.columns import with_text_columns
from shelfcast.llm.ragged import ranges_to_mask, parent_indices, reduce_lists
from shelfcast.llm.words import (
    WHITESPACE,
    Words,
    byte_lookup_table,
    hash_pairs,
    hash_spans,
    tokenize,
    text_bytes,
    hash_windows,
)
from shelfcast.sources.workspace import stage

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_BYTES = 3

_CHARACTER_CLASSES = {
    "n_symbols": byte_lookup_table(b"#*$%&|<>"),
    "n_punctuation": byte_lookup_table(string.punctuation.encode()),
    "n_capitals": byte_lookup_table(string.ascii_uppercase.encode()),
    "n_digits": byte_lookup_table(string.digits.encode()),
}
_IS_SPACE = byte_lookup_table(WHITESPACE)
_IS_SENTENCE_END = byte_lookup_table(b".!?")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_single_words",
    "top_word_uses",
    "n_short_words",
    "n_sentences",
)

_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "single_word_share": ("n_single_words", "n_words"),
    "top_word_share": ("top_word_uses", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
}

# Input features for the document quality models.
FEATURE_COLUMNS = ("n_words", *_RATIOS)


def _count_occurrences_per_text(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the frequency of each element within its own text."""
    _, inverse, counts = np.unique(
        hash_pairs(hashes, doc_indices), return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _compute_line_counts(
    words: Words, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, text_offsets[1:]]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, text_offsets)
    is_duplicate = np.ones(len(starts), bool)
    line_hashes = hash_pairs(
        hash_spans(words.data, starts, ends), parent_indices(offsets)
    )
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": reduce_lists(is_duplicate, offsets),
    }


def _compute_word_counts(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    doc_indices = parent_indices(words.offsets)
    frequencies = _count_occurrences_per_text(hashes, doc_indices)
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    repeated_starts = starts[
        _count_occurrences_per_text(
            hash_windows(hashes, REPEAT_WINDOW_WORDS)[starts], doc_indices[starts]
        )
        > 1
    ]
    masks = {
        "n_repeat_words": ranges_to_mask(
            repeated_starts, repeated_starts + REPEAT_WINDOW_WORDS, len(hashes)
        ),
        "n_single_words": frequencies == 1,
        "n_short_words": words.ends - words.starts <= SHORT_WORD_BYTES,
        "n_sentences": _IS_SENTENCE_END[words.data[words.ends - 1]],
    }
    return {
        "n_words": words.counts,
        "top_word_uses": reduce_lists(frequencies, words.offsets, np.maximum),
        **{name: reduce_lists(mask, words.offsets) for name, mask in masks.items()},
    }


def _compute_text_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    (data, offsets), words = text_bytes(texts), tokenize(texts)
    return {
        "word_chars": pc.utf8_length(texts).to_numpy()
        - reduce_lists(_IS_SPACE.take(data), offsets),
        **{
            name: reduce_lists(lookup.take(data), offsets)
            for name, lookup in _CHARACTER_CLASSES.items()
        },
        **_compute_line_counts(words, offsets),
        **_compute_word_counts(words),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``FEATURE_COLUMNS`` for each text. All values are 0 for a text with no words.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on line feeds
    and blank lines are ignored; a line is a duplicate if it matches an earlier one. ``n_repeat_words`` counts words
    covered by a five-word window that occurs at least twice in the text, and ``n_single_words`` counts words that
    occur exactly once. Character classes are ASCII-only.
    """
    counts_df = with_text_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )
    return counts_df.withColumns(
        {
            name: expr(f"{numerator} / greatest({denominator}, 1)")
            for name, (numerator, denominator) in _RATIOS.items()
        }
    )


def collect_labelled_sample(
    statistics: DataFrame, labels: DataFrame, features: Sequence[str], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a feature matrix and boolean labels (``quality == 1``) for at most ``max_rows`` documents.

    Documents are sampled and ordered by a hash of their id, so the result is independent of partitioning. They are
    deduplicated by id, and dropped if they have no 0/1 label, conflicting labels or a missing feature.
    """
    valid_labels_df = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    features_df = statistics.dropna(subset=list(features)).select(
        "doc_id", array(*features).cast("array<double>").alias("values")
    )
    joined_df = (
        features_df.join(valid_labels_df, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("values").alias("values"))
    )
    labelled_df = stage(
        joined_df.withColumn("draw", xxhash64("doc_id") / 2.0**64 + 0.5), "labelled"
    )
    # Downsample before the limit so that each task does not emit ``max_rows`` rows of its own.
    fraction = (1.1 * max_rows + 100) / max(labelled_df.count(), 1)
    sample = (
        labelled_df.where(col("draw") <= fraction)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    matrix = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    return matrix, sample["quality"].to_numpy() == 1
