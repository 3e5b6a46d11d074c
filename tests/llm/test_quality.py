from __future__ import annotations

import math
import shutil
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from shelfcast.llm.quality_rules import (
    Condition,
    RuleLearningSettings,
    Rule,
    fit_sequential_covering,
    learn_quality_rules,
    with_rule_verdicts,
)
from shelfcast.llm.quality_trees import (
    BoostingSettings,
    fit_boosted_trees,
    fit_quality_trees,
    with_quality_score,
)
from shelfcast.llm.queries import quality_rule_verdicts, quality_scores, read_table
from shelfcast.llm.statements import BASE_QUALITY_COUNTS_SQL
from shelfcast.llm.statistics import (
    COUNT_COLUMNS,
    collect_labelled_sample,
    with_statistics,
)
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_sorted_rows,
    table,
)


def make_two_region_data(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return three random features and labels: a row is good unless the first is high or the other two are both low."""
    matrix = np.random.default_rng(seed).random((n_rows, 3))
    return matrix, ~((matrix[:, 0] > 0.8) | (matrix[:, 1] < 0.4) & (matrix[:, 2] < 0.3))


def test_text_statistics_match_hand_computed_values(spark):
    row = with_statistics(
        corpus(spark, ["A b c d é. #1\n\nA b c d é. #1\nlonger"])
    ).first()
    assert [row[name] for name in COUNT_COLUMNS] == [
        13,
        22,
        2,
        4,
        2,
        2,
        3,
        1,
        12,
        1,
        2,
        12,
        2,
    ]
    assert row["dup_line_share"] == 1 / 3


def test_base_counts_match_reference_sql_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "x " * 9,
        "x " * 10,
        "a b c d e 1 a b c d e " + generate_text(0, 39),
        generate_text(1, 30_000),
        "\n\na",
    ]
    edge_case_docs = corpus(spark, texts, range(-len(texts), 0))
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_case_docs)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    verdicts = quality_rule_verdicts(spark, str(tmp_path))
    assert_same_table(
        verdicts.drop("kept", "failed_rule"),
        run_sql(str(tmp_path), BASE_QUALITY_COUNTS_SQL),
    )
    assert verdicts.where("base_failed AND kept").isEmpty()


def test_labelled_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "id AS x", "int(id % 2) AS quality"
    )
    matrix, is_good = collect_labelled_sample(df, df, ["x"], 500)
    assert matrix.shape == (500, 1) and (matrix[:, 0] % 2 == is_good).all()
    assert (
        collect_labelled_sample(df.repartition(5), df, ["x"], 500)[0] == matrix
    ).all()

    labels = table(
        spark, doc_id=[1, 1, 2, 2, 3, 4, None], quality=[1, 1, 0, 1, None, 7, 0]
    )
    assert collect_labelled_sample(df.union(df), labels, ["x"], 500)[0].tolist() == [
        [1.0]
    ]


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    model = fit_boosted_trees(
        *make_two_region_data(0, 4_000), "abc", BoostingSettings()
    )
    matrix, is_good = make_two_region_data(1, 1_000)
    assert np.mean((model.probabilities(matrix) >= 0.5) == is_good) > 0.98

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.threshold.shape[1]:
            return model.leaf_value[tree, node - model.threshold.shape[1]]
        goes_left = row[model.split_feature[tree, node]] <= model.threshold[tree, node]
        return traverse_tree(row, tree, 2 * node + (1 if goes_left else 2))

    log_odds = np.array(
        [
            model.prior + sum(traverse_tree(row, tree) for tree in range(60))
            for row in matrix[:50]
        ]
    )
    np.testing.assert_allclose(
        model.probabilities(matrix[:50]), 1 / (1 + np.exp(-log_odds))
    )


def reference_boosting_scores(matrix, is_good, settings):
    def compute_tree_updates(rows, depth):
        def score_node(node_rows):
            return gradient[node_rows].sum() ** 2 / (
                hessian[node_rows].sum() + settings.l2_penalty
            )

        splits = [
            (rows[column <= value], rows[column > value])
            for column in matrix[rows].T
            for value in set(column)
        ]
        valid_splits = [
            split
            for split in splits
            if min(map(len, split)) >= settings.min_rows_per_leaf
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if depth and best_split and sum(map(score_node, best_split)) > score_node(rows):
            return sum(
                compute_tree_updates(child_rows, depth - 1) for child_rows in best_split
            )
        return (
            np.isin(all_rows, rows)
            * gradient[rows].sum()
            / (hessian[rows].sum() + settings.l2_penalty)
        )

    all_rows = np.arange(len(matrix))
    log_odds = np.full(
        len(matrix), math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    )
    for _ in range(settings.trees):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = is_good - probability, probability * (1 - probability)
        log_odds = log_odds + settings.learning_rate * compute_tree_updates(
            all_rows, settings.depth
        )
    return 1 / (1 + np.exp(-log_odds))


def make_noisy_grid_data(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``make_two_region_data`` with label noise, discretized so each feature value gets its own bin."""
    matrix, is_good = make_two_region_data(seed, n_rows)
    return np.floor(matrix * 10) + 1, is_good ^ (
        np.random.default_rng(seed + 1).random(n_rows) < 0.03
    )


@pytest.mark.parametrize("seed", range(3))
def test_histogram_splits_match_exhaustive_search(seed):
    (matrix, is_good), settings = make_noisy_grid_data(seed, 500), BoostingSettings(
        trees=5, depth=3, min_rows_per_leaf=15
    )
    actual = fit_boosted_trees(matrix, is_good, "abc", settings).probabilities(matrix)
    np.testing.assert_allclose(
        actual, reference_boosting_scores(matrix, is_good, settings)
    )


def test_split_ties_are_broken_by_first_feature_and_lowest_threshold():
    column = np.repeat([0.0, 1.0, 1.0, 2.0], 64)
    model = fit_boosted_trees(
        np.column_stack([column, column]),
        column == 1,
        "ab",
        BoostingSettings(trees=1, depth=1),
    )
    assert (model.split_feature.item(), model.threshold.item()) == (0, 0.5)


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = read_table(spark, larger_dir, "labels")
    scores = quality_scores(spark, larger_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in held_out)
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97

    flipped_labels = labels.withColumn(
        "quality", expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    shutil.copy(f"{larger_dir}/documents.parquet", tmp_path)
    assert_same_table(quality_scores(spark, str(tmp_path)), scores)


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    matrix, is_good = make_two_region_data(2, 6_000)
    rules = fit_sequential_covering(
        matrix,
        is_good ^ (np.arange(6_000) % 50 == 0),
        ["a", "b", "c"],
        RuleLearningSettings(min_rejected=10),
    )
    condition_sets = [
        {
            (name, above, round(threshold, 1))
            for name, above, threshold in rule.conditions
        }
        for rule in rules
    ]
    assert condition_sets == [
        {("a", True, 0.8)},
        {("b", False, 0.4), ("c", False, 0.3)},
    ]


def reference_covering_rules(matrix, is_good, settings):
    """Yield each rule's (feature, direction) pairs and the counts of bad and good rows it rejects."""

    def filter_rows(rows, conditions):
        return [
            row
            for row in rows
            if all(
                (matrix[row, feature] > threshold) == above
                for feature, above, threshold in conditions
            )
        ]

    def count_bad(rows):
        return sum(not is_good[row] for row in rows)

    def score_conditions(rows):
        for feature, above in product(range(matrix.shape[1]), (True, False)):
            for low, high in pairwise(sorted(set(matrix[rows, feature]))):
                covered = filter_rows(
                    rows, [condition := (feature, above, (low + high) / 2)]
                )
                gain = count_bad(covered) and count_bad(covered) * math.log2(
                    count_bad(covered) * len(rows) / (len(covered) * count_bad(rows))
                )
                yield gain, (high - low) / (high + low), condition

    remaining = list(range(len(matrix)))
    while count_bad(remaining) >= settings.min_rejected:
        prune_rows = [
            row
            for label in (True, False)
            for row in [r for r in remaining if is_good[r] == label][1::3]
        ]
        grow_rows, grown_rule = sorted(set(remaining) - set(prune_rows)), []
        while (
            len(grown_rule) < settings.max_conditions
            and (best := max(score_conditions(grow_rows), default=(0,)))[0] > 0
        ):
            grow_rows = filter_rows(grow_rows, grown_rule := [*grown_rule, best[2]])
        covered_by_prefix = [
            filter_rows(prune_rows, grown_rule[: size + 1])
            for size in range(len(grown_rule))
        ]
        margins = [
            0,
            *(2 * count_bad(covered) - len(covered) for covered in covered_by_prefix),
        ]
        rejected = filter_rows(
            remaining, pruned_rule := grown_rule[: margins.index(max(margins))]
        )
        if not pruned_rule or count_bad(rejected) < max(
            settings.min_rejected, settings.min_precision * len(rejected)
        ):
            return
        yield [("abc"[feature], above) for feature, above, _ in pruned_rule], count_bad(
            rejected
        ), len(rejected) - count_bad(rejected)
        remaining = sorted(set(remaining) - set(rejected))


@pytest.mark.parametrize("seed", range(3))
def test_rules_and_case_expression_match_exhaustive_search(spark, seed):
    matrix, is_good = make_noisy_grid_data(seed, 900)
    rules = fit_sequential_covering(
        matrix, is_good, ["a", "b", "c"], RuleLearningSettings()
    )
    rule_summaries = [
        ([condition[:2] for condition in conditions], n_bad, n_good)
        for conditions, n_bad, n_good in rules
    ]
    assert len(rules) > 1 and rule_summaries == list(
        reference_covering_rules(matrix, is_good, RuleLearningSettings())
    )

    df = table(spark, **dict(zip("abc", matrix.T))).selectExpr(
        "*", "50 AS n_words", "0 AS n_repeat_words"
    )
    for row in with_rule_verdicts(df, rules).collect():
        matched_rules = [
            str(rule)
            for rule in rules
            if all(
                (row[name] > threshold) == above
                for name, above, threshold in rule.conditions
            )
        ]
        assert (row.failed_rule, row.kept) == (
            matched_rules[0] if matched_rules else None,
            not matched_rules,
        )


def test_condition_ties_are_broken_by_widest_gap_and_threshold_is_exclusive(spark):
    matrix = np.repeat([[10.0, 1.0], [11.0, 9.0]], 30, axis=0)
    rules = fit_sequential_covering(
        matrix, matrix[:, 0] == 10, ["narrow", "wide"], RuleLearningSettings()
    )
    assert rules == [Rule((Condition("wide", True, 5.0),), 30, 0)]
    df = table(spark, wide=[5.0, 5.1], n_words=[50, 50], n_repeat_words=[0, 0])
    assert [row.kept for row in with_rule_verdicts(df, rules).collect()] == [
        True,
        False,
    ]


def test_learned_rules_generalize_to_held_out_documents(spark, larger_dir):
    statistics = with_statistics(read_table(spark, larger_dir, "documents"))
    labels = read_table(spark, larger_dir, "labels")
    rules = learn_quality_rules(statistics, labels.where("doc_id % 2 = 0"))
    verdicts = with_rule_verdicts(statistics, rules).where(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    rows = (
        verdicts.join(labels, "doc_id")
        .select("kept", "quality", "failed_rule")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in rows]) >= 0.98
    assert {row.failed_rule for row in rows} == {None, *map(str, rules)}


@pytest.mark.parametrize("qualities", [[], [1, 1, 1], [0, 0, 0], [0, 1, 0]])
def test_every_row_gets_a_verdict_with_uninformative_labels(spark, qualities):
    docs = corpus(spark, [generate_text(0, 50)] * 4 + [None, ""], [0, 1, 2, 2, 3, None])
    statistics = with_statistics(
        docs.withColumns({name: lit("x") for name in ("n_words", "score", "kept")})
    )
    labels = table(
        spark,
        doc_id=pa.array(range(len(qualities)), pa.int64()),
        quality=pa.array(qualities, pa.int32()),
    )
    verdicts = with_rule_verdicts(statistics, learn_quality_rules(statistics, labels))
    rows = collect_sorted_rows(
        with_quality_score(verdicts, fit_quality_trees(statistics, labels))
    )
    assert [row["kept"] for row in rows] == [True] * 4 + [False] * 2
    assert [row["score"] for row in rows] == pytest.approx(
        [np.mean(qualities or [0.5])] * 6, abs=0.05
    )


def test_empty_corpus_has_no_verdicts(spark):
    statistics = with_statistics(corpus(spark, []))
    labels = table(spark, doc_id=[1], quality=[1])
    assert (
        learn_quality_rules(statistics, labels)
        == with_rule_verdicts(statistics, []).collect()
        == []
    )
    assert (
        with_quality_score(statistics, fit_quality_trees(statistics, labels)).collect()
        == []
    )
