from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from shelfcast.llm.language import (
    NgramHashing,
    fit_language_model,
    with_language,
    with_language_leave_one_out,
)
from shelfcast.llm.queries import language_predictions, read_table
from tests.llm.corpus import corpus, generate_text, collect_sorted_rows, table

LATIN_TO_GREEK = str.maketrans("abcdefghijklmnoprstuv", "αβχδεφγηιξκλμνοπρστυω")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(1, 2_000),
        generate_text(2, 2_000)[::-1],
        generate_text(3, 2_000).translate(LATIN_TO_GREEK),
        "unlabelled",
        None,
        "zzz",
    ]
    return table(
        spark, text=texts, lang=["forward", "backward", "greek", None, "greek", "und"]
    )


def test_predicts_language_and_handles_edge_cases(spark, labelled):
    texts = [
        generate_text(4, 20).upper(),
        generate_text(5, 20)[::-1],
        generate_text(6, 90_000).translate(LATIN_TO_GREEK),
        None,
        "",
        "12 + 3 🙂",
        "漢字",
    ]
    docs = corpus(spark, texts, [1, 2, 3, 4, 4, 5, None]).withColumns(
        {"score": lit("x"), "lang": lit("greek")}
    )
    rows = collect_sorted_rows(with_language(docs, fit_language_model(labelled)))
    assert [row["lang_pred"] for row in rows[:6]] == [
        "forward",
        "backward",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row["score"] <= 1 for row in rows[:3]) and all(
        row["score"] == 0 for row in rows[3:6]
    )
    assert rows[6]["lang_pred"] != "und" and rows[6]["score"] < 0.3


def test_model_is_normalized_and_independent_of_partitioning(labelled):
    model = fit_language_model(labelled)
    np.testing.assert_allclose(np.exp(model.log_likelihood).sum(axis=1), 1, rtol=1e-4)
    np.testing.assert_allclose(np.exp(model.log_prior), [0.25, 0.25, 0.5])
    assert (
        fit_language_model(labelled.coalesce(1)).log_likelihood == model.log_likelihood
    ).all()


def test_predictions_and_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    def count_ngrams(text):
        padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        return Counter(
            padded[i : i + size]
            for size in range(1, 5)
            for i in range(len(padded) - size + 1)
        )

    hashing = NgramHashing(bits=22)
    examples = {
        "a": [generate_text(1, 12), generate_text(2, 12)],
        "b": [generate_text(3, 20)],
    }
    counts = {
        language: sum(map(count_ngrams, texts), Counter())
        for language, texts in examples.items()
    }
    model = fit_language_model(
        table(spark, text=sum(examples.values(), []), lang=["a", "a", "b"]), hashing
    )
    rows = collect_sorted_rows(
        with_language(
            corpus(spark, [generate_text(seed, 2).title() for seed in range(10, 30)]),
            model,
        )
    )
    for row in rows:
        doc_counts, joint_probs = count_ngrams(row["text"]), {}
        for language, language_counts in counts.items():
            total = language_counts.total() + hashing.smoothing * 2**hashing.bits
            log_likelihood = sum(
                math.log((language_counts[ngram] + hashing.smoothing) / total)
                for ngram in doc_counts.elements()
            )
            joint_probs[language] = (
                len(examples[language]) / 3 * math.exp(log_likelihood / hashing.longest)
            )
        best_language = max(joint_probs, key=joint_probs.get)
        coverage = (
            sum(ngram in counts[best_language] for ngram in doc_counts.elements())
            / doc_counts.total()
        )
        assert row["lang_pred"] == best_language
        assert row["score"] == pytest.approx(
            joint_probs[best_language] / sum(joint_probs.values()) * coverage, rel=1e-3
        )
    assert {row["lang_pred"] for row in rows} == {"a", "b"}


def test_leave_one_out_matches_refitting_without_each_row(spark):
    texts = [
        generate_text(1, 30),
        "ba",
        generate_text(2, 30),
        generate_text(3, 3),
        generate_text(4, 9).translate(LATIN_TO_GREEK),
        generate_text(5, 2),
        None,
    ]
    docs = table(
        spark,
        doc_id=list(range(7)),
        text=texts,
        lang=["a", "a", "b", "b", "greek", None, "b"],
    )
    for row in collect_sorted_rows(with_language_leave_one_out(docs)):
        is_held_out = col("doc_id") == row["doc_id"]
        expected = with_language(
            docs.where(is_held_out), fit_language_model(docs.where(~is_held_out))
        ).first()
        assert (row["lang_pred"], row["score"]) == (
            expected.lang_pred,
            pytest.approx(expected.score, abs=1e-3),
        )


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, doc_id=[1, 2], text=["same words"] * 2, lang=["b", "a"])
    assert {
        (row.lang_pred, row.score)
        for row in with_language(docs, fit_language_model(docs)).collect()
    } == {("a", 0.5)}


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, labelled):
    assert (
        with_language(corpus(spark, []), fit_language_model(labelled)).collect() == []
    )
    assert (
        with_language(
            corpus(spark, ["text"]), fit_language_model(labelled.limit(0))
        ).first()["lang_pred"]
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labelled, NgramHashing(max_languages=2))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    rows = collect_sorted_rows(language_predictions(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, collect_sorted_rows(docs), strict=True)
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97

    relabelled_df = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 5 = 0, 'other', lang)")
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(language_predictions(spark, str(tmp_path))) == rows
