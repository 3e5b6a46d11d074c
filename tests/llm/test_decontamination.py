from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.decontamination import (
    MatchSettings,
    with_benchmark_excerpts,
    with_benchmark_matches,
)
from shelfcast.llm.queries import benchmark_contamination, read_table
from shelfcast.llm.shingle_index import WINDOW_BATCH_SIZE
from shelfcast.llm.simhash import SimHashParams, fingerprints, within_radius
from shelfcast.llm.words import splitmix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    words_of,
)

ITEMS = [generate_text(seed, 12 + 3 * seed) for seed in range(16)]
EXACT_MATCH_SETTINGS = MatchSettings(recall=1)


def benchmark(spark, texts, ids=None):
    return corpus(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_fingerprint_is_weighted_simhash_of_window():
    rng = np.random.default_rng(1)
    hashes = np.concatenate([splitmix64(np.arange(200)), np.full(100, 7, np.uint64)])
    weights = rng.uniform(0.1, 1, 300)
    starts = rng.integers(0, 230, 40)
    sizes = rng.integers(1, 70, 40)
    actual = fingerprints(hashes, weights, starts, sizes, 3)
    for (window_index, (start, size)), (seed_index, seed) in product(
        enumerate(zip(starts, sizes)), enumerate(splitmix64(np.arange(3)))
    ):
        window = slice(start, start + size)
        signs = (
            2
            * np.unpackbits(splitmix64(hashes[window] ^ seed).view(np.uint8))
            .reshape(-1, 64)
            .astype(int)
            - 1
        )
        bit_sums = np.ceil(255 * np.sqrt(weights[window])) @ signs
        assert actual[window_index, seed_index] == np.packbits(bit_sums > 0).view(
            np.uint64
        )


@pytest.mark.parametrize(
    ("common", "recall"), [(30, 0.9), (30, 0.99), (36, 0.99), (20, 0.9)]
)
def test_simhash_params_reach_target_recall_at_threshold(common, recall):
    params = SimHashParams.reaching(common / (80 - common), recall)
    starts = np.arange(0, 160_000, 80)
    left, right = (
        fingerprints(
            splitmix64(np.arange(160_000)),
            np.ones(160_000),
            starts + shift,
            np.full(2_000, 40),
            params.fingerprints,
        )
        for shift in (0, 40 - common)
    )
    assert (np.bitwise_count(left ^ right) <= params.radius).any(
        axis=1
    ).mean() > recall - 0.02


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 14])
def test_radius_search_matches_brute_force_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    simhashes = splitmix64(np.arange(50) // 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(18), replace=False))
        for _ in range(5_000)
    ]
    queries = rng.choice(simhashes, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.bitwise_count(queries[:, None] ^ simhashes) <= radius
    assert (
        within_radius(queries[:, None], simhashes[:, None], radius) == expected
    ).all()
    assert (
        within_radius(simhashes[:, None], queries[:, None], radius) == expected.T
    ).all()


@pytest.mark.parametrize(
    "settings",
    [MatchSettings(), EXACT_MATCH_SETTINGS, MatchSettings(shingles_per_pass=200)],
)
def test_finds_items_at_correct_offset_ignoring_case_and_punctuation(spark, settings):
    contaminated = [
        f"{generate_text(100 + item_id, 1_500 * item_id)} {text.upper().replace(' ', ' — ') if item_id % 2 else text} {generate_text(50, item_id)}"
        for item_id, text in enumerate(ITEMS)
    ]
    halves = " ".join(words_of(ITEMS[9])[:20]), " ".join(words_of(ITEMS[9])[20:])
    clean = [
        *EDGE_CASE_TEXTS,
        *halves,
        " ".join(reversed(words_of(ITEMS[9]))),
        generate_text(200, 5_000),
    ]
    rows = collect_sorted_rows(
        with_benchmark_matches(
            corpus(spark, contaminated + clean), benchmark(spark, ITEMS), settings
        )
    )
    for item_id, row in enumerate(rows[: len(contaminated)]):
        assert row["matches"] == [
            {
                "item_id": item_id,
                "first_word": 1_500 * item_id,
                "n_words": 12 + 3 * item_id,
                "similarity": 1.0,
            }
        ]
    assert [row["contaminated"] for row in rows] == [True] * len(contaminated) + [
        False
    ] * len(clean)


def test_finds_most_items_with_one_word_replaced(spark):
    contaminated = [
        f"{generate_text(seed + 100, 30)} {replace_random_words(ITEMS[6 + seed % 10], seed, 1)} {generate_text(99, 9)}"
        for seed in range(200)
    ]
    rows = collect_sorted_rows(
        with_benchmark_matches(corpus(spark, contaminated), benchmark(spark, ITEMS))
    )
    similarities = [
        row["matches"][0]["similarity"] for row in rows if row["contaminated"]
    ]
    assert (
        len(similarities) >= 190
        and 0.85 < np.median(similarities)
        and max(similarities) < 1
    )


def test_handles_long_items_short_documents_nulls_and_duplicates(spark):
    long_item_words = words_of(generate_text(300, 500))
    items = benchmark(
        spark,
        [" ".join(long_item_words), ITEMS[12], ITEMS[12], ITEMS[3], "ba co", None],
        [1, 2, 2, None, 3, 4],
    )
    texts = [
        " ".join(long_item_words[200:330]),
        " ".join(words_of(ITEMS[12])[1:]),
        ITEMS[3],
        ITEMS[3],
        "ba co",
    ]
    docs = corpus(spark, texts, [1, 2, 3, 3, None]).withColumns(
        {"matches": lit(0), "row": lit("kept")}
    )
    rows = collect_sorted_rows(with_benchmark_matches(docs, items))
    assert [[match["item_id"] for match in row["matches"]] for row in rows] == [
        [],
        [2],
        [None],
        [None],
        [3],
    ]
    excerpts = collect_sorted_rows(with_benchmark_excerpts(docs, items))
    assert [{match["item_id"] for match in row["excerpts"]} for row in excerpts] == [
        {1},
        *[set()] * 4,
    ]
    assert {row["row"] for row in rows} == {"kept"}


@pytest.mark.parametrize("settings", [MatchSettings(), EXACT_MATCH_SETTINGS])
def test_window_size_equals_item_length_for_very_short_and_long_items(spark, settings):
    # The questions are synthetic test data.
    items = ["Who wrote Hamlet?", "What is 17*23?", "Why?", generate_text(300, 5_000)]
    texts = [
        *items[:3],
        f"{generate_text(1, 3_000)} {replace_random_words(items[3], 1, 200)} {generate_text(2, 3_000)}",
        items[3][:9_000],
    ]
    rows = collect_sorted_rows(
        with_benchmark_matches(corpus(spark, texts), benchmark(spark, items), settings)
    )
    actual = [
        [(match["item_id"], match["n_words"]) for match in row["matches"]]
        for row in rows
    ]
    assert actual == [[(0, 3)], [(1, 4)], [(2, 1)], [(3, 5_000)], []]
    assert 0.8 < rows[3]["matches"][0]["similarity"] < 0.9


def test_boilerplate_shared_by_all_items_does_not_match(spark):
    boilerplate = generate_text(400, 45)
    items = benchmark(
        spark,
        [f"{boilerplate} {generate_text(500 + item_id, 6)}" for item_id in range(60)],
    )
    docs = corpus(
        spark,
        [
            f"{boilerplate} {generate_text(600, 6)}",
            f"{boilerplate} {generate_text(507, 6)}",
        ],
    )
    rows = collect_sorted_rows(with_benchmark_matches(docs, items))
    assert [[match["item_id"] for match in row["matches"]] for row in rows] == [[], [7]]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        with_benchmark_matches(corpus(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert (
        not with_benchmark_matches(corpus(spark, ITEMS), benchmark(spark, []))
        .where("contaminated")
        .collect()
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    docs = collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    result_df = benchmark_contamination(spark, sample_dir)
    expected = [
        [item_id for item_id, text in items if text.lower() in doc["text"].lower()]
        for doc in docs
    ]
    assert [row["item_ids"] for row in collect_sorted_rows(result_df)] == expected
    assert any(expected)


def reference_window_similarities(texts, items, threshold):
    """Return the best weighted Jaccard similarity of each matching (text, item) pair by comparing every window."""

    def get_shingles(text):
        return list(pairwise(re.findall(r"\w+", text)))

    shingles_by_item = [Counter(get_shingles(item)) for item in items]
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    best = {}
    for (doc_id, doc_shingles), (item_id, item_shingles) in product(
        enumerate(map(get_shingles, texts)), enumerate(shingles_by_item)
    ):
        weights = {
            shingle: 1 / (1 + math.log(item_frequency[shingle]))
            for shingle in item_shingles
        }
        for start in range(
            max(len(doc_shingles) - item_shingles.total(), 0) + 1
            if item_shingles.keys() & doc_shingles
            else 0
        ):
            window = Counter(doc_shingles[start : start + item_shingles.total()])
            intersection, union = (
                sum(weights.get(s, 1) for s in multiset.elements())
                for multiset in (item_shingles & window, item_shingles | window)
            )
            if intersection / union >= best.get((doc_id, item_id), threshold):
                best[doc_id, item_id] = intersection / union
    return best


@pytest.mark.parametrize("threshold", [0.6, 0.35])
def test_matches_agree_with_brute_force_across_item_sizes(
    spark, threshold, record_property
):
    items = [generate_text(700 + size, size) for size in range(5, 66)]
    items += [
        f"{generate_text(800, 12)} {generate_text(801 + i, 4 + i)}" for i in range(4)
    ] + ["ba co di " * 6, "fu " * 9]
    texts = []
    for seed, item in enumerate(items):
        words = words_of(item)
        prefix_length = len(words) * 4 // 5
        midpoint = len(words) // 2
        variants = [
            replace_random_words(item, seed, n_changes)
            for n_changes in (1, len(words) // 8, len(words) // 5)
        ]
        variants += [
            " ".join(words[:prefix_length]),
            " ".join([*words[:midpoint], "put in", *words[midpoint:]]),
        ]
        texts += [
            f"{generate_text(seed, seed % 7 * 3)} {variant} {generate_text(900, seed % 5 * 4)}"
            for variant in variants
        ]

    def find_matches(**options):
        settings = MatchSettings(threshold=threshold, **options)
        rows = with_benchmark_matches(
            corpus(spark, texts), benchmark(spark, items), settings
        ).collect()
        return {
            (row.doc_id, match.item_id): match.similarity
            for row in rows
            for match in row.matches
        }

    expected = reference_window_similarities(texts, items, threshold)
    simhash_matches = find_matches()
    assert find_matches(recall=1) == pytest.approx(expected)
    record_property("found", f"{len(simhash_matches)} of {len(expected)}")
    assert len(simhash_matches) >= 0.98 * len(expected)
    assert all(
        threshold <= similarity <= expected[pair] + 1e-9
        for pair, similarity in simhash_matches.items()
    )


def test_finds_item_on_both_sides_of_window_batch_boundary(spark):
    for offset in (WINDOW_BATCH_SIZE - 1, WINDOW_BATCH_SIZE):
        docs = corpus(spark, [f"{generate_text(1_000, offset)} {ITEMS[5]} {ITEMS[5]}"])
        (match,) = with_benchmark_matches(
            docs, benchmark(spark, ITEMS), EXACT_MATCH_SETTINGS
        ).first()["matches"]
        assert (match.item_id, match.first_word, match.similarity) == (5, offset, 1.0)


@pytest.mark.parametrize("length", [49, 65])
def test_finds_excerpt_of_long_item_at_any_offset(spark, length):
    words = [f"word{i}" for i in range(300)]
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
    docs = corpus(
        spark,
        [
            f"{generate_text(1, 70)} {excerpt} {generate_text(2, 70)}"
            for excerpt in excerpts
        ],
    )
    n_matched = (
        with_benchmark_excerpts(docs, benchmark(spark, [" ".join(words)]))
        .where("size(excerpts) > 0")
        .count()
    )
    assert n_matched == len(excerpts)


def test_finds_short_items_and_items_in_scripts_without_spaces(spark):
    # The questions and their modified copies are synthetic test data.
    items = [
        "一列火车每小时行驶八十公里，三小时后它走了多远？",
        "りんごが五つあります。二つ食べると残りはいくつですか",
        "รถไฟวิ่งได้ไกลเท่าไรในสามชั่วโมง",
        "Define mitochondrial oxidative phosphorylation",
        "Kartoffelsalatschüsselverordnung",
        "谢谢你的帮助",
        "thank you very much",
    ]
    expected = {
        items[0]: [0],
        "请回答一列火车每小时行驶八十公里三小时后它走了多远并说明理由": [0],
        "请回答一列火车每小时行驶九十公里，三小时后它走了多远？": [0],
        f"問題{items[1]}答えは三つ": [1],
        f"คำถาม{items[2]}ครับ": [2],
        f"{generate_text(1, 20)} {items[3].upper()}. {generate_text(2, 20)}": [3],
        f"{generate_text(1, 20)} {items[4]}? {generate_text(2, 20)}": [4],
        items[4]: [4],
        f"{generate_text(1, 20)} mitochondrial oxidative phosphorylation {generate_text(2, 20)}": [],
        "一列火车到站了，谢谢你的帮助, thank you very much": [5, 6],
    }
    rows = collect_sorted_rows(
        with_benchmark_matches(corpus(spark, list(expected)), benchmark(spark, items))
    )
    assert sum(row["contaminated"] for row in rows) == 9
    assert [[match["item_id"] for match in row["matches"]] for row in rows] == list(
        expected.values()
    )
