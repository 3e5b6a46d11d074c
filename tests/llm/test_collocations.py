from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.collocations import (
    CountSettings,
    PhraseCounts,
    association_score,
    collocations,
    get_top_collocations,
)
from shelfcast.llm.count_automata import CountAutomaton
from shelfcast.llm.queries import strongest_collocations
from shelfcast.llm.statements import STRONGEST_COLLOCATIONS_SQL
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.metrics import measured

PATHS = st.lists(
    st.lists(st.sampled_from(["a", "ab", "b", "é", "￿", "🙂"]), min_size=1, max_size=4),
    max_size=25,
)


def accepting(paths):
    return CountAutomaton.accepting(pa.array(paths, pa.list_(pa.string())), 4)


def weights(automaton):
    return {
        tuple(entry["path"]): entry["weight"]
        for entry in automaton.entries().to_pylist()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(PATHS, PATHS, PATHS)
def test_automaton_operations_match_counter(left_paths, right_paths, query_paths):
    counts = Counter(map(tuple, left_paths + right_paths))
    merged = CountAutomaton.union(
        [
            CountAutomaton.from_bytes(accepting(paths).to_bytes())
            for paths in (left_paths, right_paths)
        ]
    )
    assert weights(merged) == counts
    assert weights(merged.pruned(2)) == {
        path: count for path, count in counts.items() if count >= 2
    }
    assert weights(merged.composed_with(accepting(query_paths))) == {
        p: n for p, n in counts.items() if list(p) in query_paths
    }
    expected_ranges = {}
    for path, count in counts.items():
        expected_ranges.setdefault(
            sum(boundary < list(path) for boundary in query_paths), {}
        )[path] = count
    assert {
        range_index: weights(part) for range_index, part in merged.split(query_paths)
    } == expected_ranges


def test_weights_beyond_32_bits_are_summed_exactly():
    automaton = accepting([["a", "b"]])
    automaton.depths[1].weight[:] = 2**61 + 1
    assert weights(
        CountAutomaton.union([CountAutomaton.from_bytes(automaton.to_bytes())] * 2)
    ) == {("a", "b"): 2**62 + 2}


def reference_counts(rows, min_count):
    counts = Counter()
    for language, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if language is None else language, *words[start:end]
                    ] += 1
    return {path: count for path, count in counts.items() if count >= min_count}


def reference_collocations(counts, percent):
    candidates = {
        (path[0], " ".join(path[1:])): count
        for path, count in counts.items()
        if len(path) > 2
    }
    for (language, phrase), phrase_count in candidates.items():
        containing_counts = (
            n
            for (lang, other), n in candidates.items()
            if lang == language and f" {phrase} " in f" {other} "
        )
        if (
            sum(100 * count >= percent * phrase_count for count in containing_counts)
            == 1
        ):
            words, n = phrase.split(" "), counts[language,]
            splits = [
                (counts[language, *words[:k]], counts[language, *words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits,
                key=lambda split: 1000 * phrase_count * n // (split[0] * split[1]),
            )
            yield language, phrase, phrase_count, left, right, n, 1000 * phrase_count * n // (
                left * right
            )


def documents(spark, rows):
    languages, texts = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    return table(spark, lang=languages, text=texts).selectExpr(
        "*", "1 AS path", "2 AS first", "3 AS part"
    )


def make_mixed_rows():
    rng = random.Random(1)
    words = [
        "of",
        "The",
        "the",
        "É",
        "é",
        "🙂",
        "￿",
        "a b",
        "new york",
        "ha ha ha",
        "end.",
        "\t",
    ]
    languages = ["xx", "", None, "und"]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(words, k=rng.randint(0, 25))))
        for _ in range(150)
    ]
    rows += [("xx", text) for text in EDGE_CASE_TEXTS] * 4 + [
        ("yy", "one two three four five six seven")
    ] * 5
    return [*rows, ("zz", generate_text(1, 20_000)), ("rare", "too few words")]


@pytest.mark.parametrize(
    ("layout", "percent"),
    [
        ({}, 100),
        ({"shard_bytes": 900, "range_bytes": 5_000}, 60),
        ({"range_bytes": 6_000, "fan_out": 3}, 100),
    ],
    ids=["one range", "many shards and ranges", "several hops"],
)
def test_counts_scores_and_ranks_match_reference(spread_spark, layout, percent):
    rows = make_mixed_rows()
    counts = PhraseCounts(
        documents(spread_spark, rows), CountSettings(min_count=4, **layout)
    )
    expected = reference_counts(rows, 4)
    assert sorted(
        (tuple(path), weight) for path, weight in counts.frequent().collect()
    ) == sorted(expected.items())

    ranks, ranked = Counter(), []
    for language, *rest in sorted(
        reference_collocations(expected, percent),
        key=lambda row: (-row[6], -row[2], row[1]),
    ):
        ranks[language] += 1
        ranked.append((language, ranks[language], *rest))
    actual = get_top_collocations(collocations(counts, percent), 60).collect()
    assert sorted(actual) == sorted(row for row in ranked if row[1] <= 60)
    assert max(ranks.values()) > 60 and ranks["yy"] == 3


def test_lookup_returns_only_frequent_paths(spark):
    counts = PhraseCounts(
        documents(spark, [("xx", "a b c"), ("xx", "A b")]),
        CountSettings(longest=2, min_count=2),
    )
    query_paths = [["xx"], ["xx", "a", "b"], ["xx", "a", "b"], ["xx", "c"], ["yy", "a"]]
    query_paths += [["xx", *"abc"], ["xx", None], [], None]
    actual = counts.look_up(table(spark, path=pa.array(query_paths))).collect()
    assert sorted(actual) == [(["xx"], 5), (["xx", "a", "b"], 2)]


def test_skewed_phrase_is_aggregated_before_shuffle(spark):
    docs = spark.range(60_000, numPartitions=4).selectExpr(
        "'xx' AS lang", "'again and again' AS text"
    )
    with measured(spark) as metrics:
        counts = PhraseCounts(docs)
    assert metrics.rows_shuffled < 100
    assert collocations(counts).collect() == [
        ("xx", "again and again", 60_000, 120_000, 60_000, 180_000, 1_500)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("xx", " . ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        get_top_collocations(
            collocations(PhraseCounts(documents(spark, rows))), 5
        ).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15 - 1, 10**16 + 1, 10**15, 10**16),
        (3 * 10**13 + 1, 9 * 10**16 + 7, 10**14 + 3, 7 * 10**13 + 9),
    ]
    counts_df = spark.createDataFrame(cases, "a BIGINT, n BIGINT, l BIGINT, r BIGINT")
    scores = counts_df.selectExpr(association_score("a", "n", "l", "r")).collect()
    assert scores == [(1000 * a * n // (left * right),) for a, n, left, right in cases]


def test_sample_corpus_matches_reference_sql(spark, larger_dir):
    actual = strongest_collocations(spark, larger_dir).toArrow()
    assert actual.num_rows > 20
    assert_same_table(actual, run_sql(larger_dir, STRONGEST_COLLOCATIONS_SQL))
