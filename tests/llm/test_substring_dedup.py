from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.blocks import BlockSizes, distinct_keys
from shelfcast.llm.queries import repeated_passage_removal
from shelfcast.llm.statements import REPEATED_PASSAGE_REMOVAL_SQL
from shelfcast.llm.substring_dedup import WindowSketch, remove_repeated_passages
from shelfcast.llm.words import splitmix64
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_sorted_rows,
    words_of,
)

SHARED_PASSAGE = generate_text(0, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(seed, seed % 50)}\n{SHARED_PASSAGE}  {generate_text(-seed - 1000, seed % 7)}"
        for seed in range(1, 40)
    ),
    *(generate_text(seed, 80) for seed in range(100, 160)),
    f"{generate_text(200, 35)} in between {generate_text(200, 35)}",
    f"one {generate_text(201, 34)} two {generate_text(201, 34)} three",
    "again " * 5_000,
    generate_text(202, 60_000) + " " + SHARED_PASSAGE.replace(" ", "\t\t"),
]


def reference_removed_positions(
    texts: list[str | None], window_words: int
) -> list[set[int]]:
    windows = [
        list(zip(*(words[start:] for start in range(window_words))))
        for words in map(words_of, texts)
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(window_words)
        }
        for doc_windows in windows
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"cells_per_byte": 0.0001, "sketch_depth": 3},
        {"window_words": 3, "sizes": BlockSizes(text_bytes=25_000, fan_out=3)},
    ],
    ids=["default", "saturated sketch", "three hops"],
)
def test_removes_exactly_the_words_in_repeated_windows(spread_spark, options):
    rows = collect_sorted_rows(
        remove_repeated_passages(corpus(spread_spark, TEXTS), **options)
    )
    expected = reference_removed_positions(TEXTS, options.get("window_words", 35))
    for text, row, removed in zip(TEXTS, rows, expected, strict=True):
        words = words_of(text)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_of(row["text"]) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert {
            span["first_word"] + offset
            for span in row["removed_spans"]
            for offset in range(span["n_words"])
        } == removed
        assert removed or row["text"] == (text or "")


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = corpus(
        spark, ["a b c", "a b c", "x\n\nd e f y", "d e f", "g h i"], [1, 1, 2, None, 3]
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("block", "carried", "n_words", "odd.`name")}
    )
    rows = collect_sorted_rows(remove_repeated_passages(docs, window_words=3))
    assert [(row["doc_id"], row["text"], row["n_words"]) for row in rows] == [
        (1, "", 3),
        (1, "", 3),
        (2, "x\n\ny", 5),
        (3, "g h i", 3),
        (None, "", 3),
    ]
    assert all(
        row[name] == name for row in rows for name in ("block", "carried", "odd.`name")
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_removes_nothing_from_corpus_without_windows(spark, texts):
    assert [
        row["n_removed"]
        for row in remove_repeated_passages(corpus(spark, texts)).collect()
    ] == [0] * len(texts)


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    digests = splitmix64(np.concatenate([np.arange(20_000), np.arange(1_000)]))
    sketch = WindowSketch(window_words=35, depth=2, width_bits=17)
    estimates = sketch.estimates(
        digests, np.unique(sketch.cells(digests), return_counts=True)[1]
    )
    assert estimates[:1_000].min() >= 2
    assert (estimates[1_000:20_000] > 1).mean() < 0.03


def test_keys_with_first_hash_collision_remain_distinct():
    keys, inverse_indices = distinct_keys(
        np.array([[5, 5, 1, 5], [2, 1, 9, 2]], np.uint64)
    )
    assert (keys.tolist(), inverse_indices.tolist()) == (
        [[1, 5, 5], [9, 1, 2]],
        [2, 1, 0, 2],
    )


def test_sample_corpus_matches_reference_sql_with_single_file_scan(spark, sample_dir):
    result = repeated_passage_removal(spark, sample_dir)
    assert_same_table(result, run_sql(sample_dir, REPEATED_PASSAGE_REMOVAL_SQL))
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
