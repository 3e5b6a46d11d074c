from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.groups import connected_components
from shelfcast.llm.jaccard_join import JaccardJoin, JoinSettings, drop_near_duplicates
from shelfcast.llm.queries import near_duplicate_clusters, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    table,
    words_of,
)
from tests.metrics import measured


def reference_links(texts: list[str | None]) -> dict[tuple[int, int], float]:
    tokenized = list(map(words_of, texts))
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = combinations([doc_id for doc_id, words in enumerate(tokenized) if words], 2)
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_classes(texts: list[str | None]) -> list[dict]:
    links, cluster_ids = reference_links(texts), list(range(len(texts)))
    for pair in links:
        low, high = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return [
        {
            "doc_id": doc_id,
            "class_id": cluster_ids[doc_id],
            "n_links": sum(doc_id in pair for pair in links),
        }
        for doc_id in range(len(texts))
    ]


def test_links_and_clusters_match_brute_force(spread_spark):
    long_doc_words = words_of(generate_text(1, 400))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 4)
            for seed in range(90)
        ),
        *(" ".join(long_doc_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_text(3, 20) + " " + generate_text(seed, 15)
            for seed in range(100, 130)
        ),
        " ".join(words_of(generate_text(4, 14))[:12]),
        generate_text(4, 14),
        generate_text(5, 8_000),
        replace_random_words(generate_text(5, 8_000), 0, 100),
    ]
    random.Random(0).shuffle(texts)
    join = JaccardJoin(corpus(spread_spark, texts), JoinSettings(cell_ngrams=8_000))
    expected_clusters = reference_classes(texts)
    assert collect_sorted_rows(join.classes_with_link_counts()) == expected_clusters
    assert [row["class_id"] for row in collect_sorted_rows(join.classes())] == [
        row["class_id"] for row in expected_clusters
    ]

    canonical_ids = dict(join.membership().collect())
    expected_links = {
        pair: similarity
        for pair, similarity in reference_links(texts).items()
        if all(canonical_ids[d] == d for d in pair)
    }
    assert sorted(join.links().collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected_links.items()
    )
    assert 0.8 in expected_links.values()


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_lsh_banding_reaches_target_recall_with_fewest_bands(threshold, recall):
    settings = JoinSettings(threshold=threshold, recall=recall)
    bands, rows = settings.banding()
    assert bands * rows <= settings.max_hashes
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(1, 100)
    docs = corpus(
        spark,
        [
            text,
            text,
            replace_random_words(text, 0, 1),
            text,
            None,
            "",
            generate_text(2, 9),
        ],
        [4, 4, 5, None, 6, 7, 8],
    )
    docs = docs.withColumns({name: lit(name) for name in ("digest", "row", "class_id")})
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs))
    assert deduplicated == [collect_sorted_rows(docs)[i] for i in (0, 3, 4, 5, 6)]


def test_clusters_large_near_duplicate_group_without_comparing_all_cells(spark):
    text, n_copies = generate_text(1, 60), 6_000
    docs = corpus(
        spark,
        [f"{text} {i}" for i in range(n_copies)] + [replace_random_words(text, 0, 2)],
    )
    join = JaccardJoin(
        docs, JoinSettings(recall=0.99, max_hashes=16, cell_ngrams=10_000)
    )
    with measured(spark) as metrics:
        assert dict(join.classes().groupBy("class_id").count().collect()) == {
            0: n_copies,
            n_copies: 1,
        }
    assert (
        metrics.rows_shuffled < 60 * n_copies
    ), "each of about 340 cells would be sent every document"


def test_empty_input_has_no_clusters(spark):
    assert JaccardJoin(corpus(spark, [])).classes_with_link_counts().collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(100, 3_000)),
        (7_000, 7_000),
    ]
    components_df = connected_components(
        table(spark, a=[a for a, _ in edges], b=[b for _, b in edges]), "a", "b"
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 3_000), 5_000], 100)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in collect_sorted_rows(read_table(spark, sample_dir, "documents"))
    ]
    assert collect_sorted_rows(
        near_duplicate_clusters(spark, sample_dir)
    ) == reference_classes(texts)
