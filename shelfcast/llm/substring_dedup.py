"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

1. Build a count-min sketch of the word windows in each block of documents. The sketches are merged by summing
   their cells, partitioned by cell range, so the merged sketch scales with the corpus and is never collected on
   a single node.
2. Estimate each window's count as the minimum of its cells. This never undercounts, so an estimate of 1 means
   the window is unique.
3. Group the remaining candidate windows by a 128-bit digest and count them exactly.
4. Remove every word covered by a window that occurs at least twice.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfcast.functions.literals import identifier
from shelfcast.llm.blocks import Blocks, BlockSizes, Columns, KeyCounts, distinct_keys
from shelfcast.llm.columns import sanitize_text
from shelfcast.llm.ragged import (
    ranges_to_mask,
    list_array,
    lengths_to_offsets,
    reduce_lists,
)
from shelfcast.llm.words import (
    Words,
    splitmix64,
    tokenize,
    string_array,
    text_bytes,
    hash_windows,
)

_RESULT_COLUMN_TYPES = {
    "text": "STRING",
    "n_words": "BIGINT",
    "n_removed": "BIGINT",
    "removed_spans": "ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>",
}


class WindowSketch(NamedTuple):
    """Parameters of a count-min sketch over word windows: ``depth`` rows of ``2 ** width_bits`` cells."""

    window_words: int
    depth: int
    width_bits: int

    def digests(self, words: Words, seed: int = 0) -> np.ndarray:
        return hash_windows(words.hashes(seed), self.window_words)[
            words.window_starts(self.window_words)
        ]

    def cells(self, digests: np.ndarray) -> np.ndarray:
        """Return each window's cell key in each row. The top bits encode the column, followed by the row."""
        shift = 64 - self.width_bits
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return (
            splitmix64(digests + rows) >> shift << shift
            | rows << shift - (self.depth - 1).bit_length()
        )

    def estimates(self, digests: np.ndarray, merged_cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on each window's count, given the merged counts of the windows' cells in key order."""
        _, inverse = distinct_keys(self.cells(digests).reshape(1, -1))
        return merged_cells[inverse].reshape(self.depth, -1).min(axis=0)


def _split_block_words(block: pa.Table) -> Words:
    return tokenize(block["text"].combine_chunks())


def _build_block_sketch(sketch: WindowSketch, block: pa.Table) -> KeyCounts:
    cells, counts = np.unique(
        sketch.cells(sketch.digests(_split_block_words(block))), return_counts=True
    )
    return KeyCounts(cells[None], counts[None])


def _find_candidate_windows(
    sketch: WindowSketch, words: Words, merged: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions, distinct digests and inverse indices of windows with an estimated count above 1."""
    digests = sketch.digests(words)
    is_candidate = sketch.estimates(digests, merged[0]) > 1
    keys, inverse = distinct_keys(
        np.stack([digests[is_candidate], sketch.digests(words, seed=1)[is_candidate]])
    )
    return words.window_starts(sketch.window_words)[is_candidate], keys, inverse


def _count_candidate_windows(
    sketch: WindowSketch, block: pa.Table, merged: np.ndarray
) -> KeyCounts:
    _, keys, inverse = _find_candidate_windows(
        sketch, _split_block_words(block), merged
    )
    return KeyCounts(keys, np.bincount(inverse)[None])


def _cut(texts: pa.StringArray, words: Words, is_removed: np.ndarray) -> Columns:
    """Remove each span of flagged words, along with its trailing whitespace."""
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1

    data, text_offsets = text_bytes(texts)
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[doc_indices + 1]
    )
    keep_mask = ~ranges_to_mask(words.starts[starts], byte_ends, len(data))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices], ends - starts], ["first_word", "n_words"]
    )
    return {
        "text": string_array(
            data[keep_mask], lengths_to_offsets(reduce_lists(keep_mask, text_offsets))
        ),
        "n_words": words.counts,
        "n_removed": reduce_lists(is_removed, words.offsets),
        "removed_spans": list_array(spans, np.searchsorted(starts, words.offsets)),
    }


def _remove_repeated_windows(
    sketch: WindowSketch, block: pa.Table, merged: np.ndarray, exact: np.ndarray
) -> Columns:
    texts = block["text"].combine_chunks()
    words = tokenize(texts)
    starts, _, inverse = _find_candidate_windows(sketch, words, merged)
    repeated_starts = starts[exact[0][inverse] > 1]
    is_removed = ranges_to_mask(
        repeated_starts, repeated_starts + sketch.window_words, len(words.starts)
    )
    return {"carried": block["carried"], **_cut(texts, words, is_removed)}


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    sketch_depth: int = 2,
    cells_per_byte: float = 0.5,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    repeats within a document, and duplicates are detected on the input only, not on the remaining text. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word positions). The remaining
    text keeps its formatting.

    Each sketch row has at least ``cells_per_byte`` cells per byte of text. A smaller sketch passes more candidates
    to the exact count but does not change the result.

    Texts shorter than one window are unchanged, and null texts become empty strings. Repeated rows count as
    duplicates of each other regardless of their ids. Rows are still returned if all their words are removed.
    """
    if window_words < 1 or not 1 <= sketch_depth <= 16:
        raise ValueError("A window needs at least one word, and a sketch 1 to 16 rows")
    passthrough_cols = [
        col(identifier(name))
        for name in docs.columns
        if name.lower() not in _RESULT_COLUMN_TYPES
    ]
    input_df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        struct(*passthrough_cols).alias("carried"),
    )
    blocks = Blocks(input_df, sizes)
    width_bits = int(blocks.text_bytes * cells_per_byte).bit_length()
    sketch = WindowSketch(window_words, sketch_depth, min(max(width_bits, 1), 60))

    merged = blocks.totals(partial(_build_block_sketch, sketch), up_to=2)
    exact = blocks.totals(partial(_count_candidate_windows, sketch), merged, up_to=2)
    fields = [
        input_df.select("carried").schema.toNullable().toDDL(),
        *map(" ".join, _RESULT_COLUMN_TYPES.items()),
    ]
    deduplicated_df = blocks.apply(
        partial(_remove_repeated_windows, sketch), ", ".join(fields), merged, exact
    )
    return deduplicated_df.select("carried.*", *_RESULT_COLUMN_TYPES)
