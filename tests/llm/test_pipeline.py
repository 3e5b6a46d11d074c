from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from shelfcast.sources.workspace import stage
from tests.llm.corpus import (
    corpus,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    table,
)

PASSAGE = generate_text(1, 55)
ITEM = generate_text(2, 25)
TEXTS = {
    "clean": generate_text(3, 300),
    "original": generate_text(4, 300),
    "copy": generate_text(4, 300),
    "near copy": replace_random_words(generate_text(4, 300), 0, 2),
    "quotes": f"{generate_text(5, 100)}\n{PASSAGE}\n{generate_text(6, 100)}",
    "only the passage": PASSAGE,
    "leak": f"{generate_text(7, 80)} {ITEM} {generate_text(8, 80)}",
    "no letters": "123 456",
    "null": None,
}
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "row",
    "digest",
    "n_words",
    "n_removed",
    "has_text",
    "matches",
    "contaminated",
    "ids",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = table(
        spark,
        doc_id=list(range(len(TEXTS))),
        text=list(TEXTS.values()),
        source=list(TEXTS),
    )
    docs.withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long")}
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, item_id=[1], text=[ITEM]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    remaining, dropped = set(TEXTS), []
    for name, transform in STAGES[:-1]:
        result = stage(transform(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs, rows = result, {row["source"]: row for row in result.collect()}
        dropped.append(remaining - rows.keys())
        remaining = set(rows)

    assert dropped == [
        {"no letters", "null"},
        {"copy", "near copy"},
        {"only the passage"},
        {"leak"},
    ]
    assert (
        rows["clean"]["text"] == TEXTS["clean"]
        and rows["quotes"]["text"]
        == f"{generate_text(5, 100)}\n{generate_text(6, 100)}"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())
    assert all(
        row[name] == name for row in rows.values() for name in CONFLICTING_COLUMNS
    )


def test_pipeline_tokenizes_retained_documents(spark, data_dir):
    rows = collect_sorted_rows(run(spark, data_dir))
    assert [list(TEXTS)[row["doc_id"]] for row in rows] == [
        "clean",
        "original",
        "quotes",
    ]
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["ids"]) > 200
        for row in rows
    )


@pytest.mark.parametrize("ids", [[], [1, None]], ids=["empty", "nulls"])
def test_stages_pass_through_empty_and_null_text_input(spark, data_dir, ids):
    docs = corpus(spark, [None] * len(ids), ids).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    for _, transform in STAGES[:-1]:
        assert collect_sorted_rows(
            transform(spark, docs, data_dir)
        ) == collect_sorted_rows(docs)
    assert [row["ids"] for row in STAGES[-1][1](spark, docs, data_dir).collect()] == [
        []
    ] * len(ids)


@pytest.mark.parametrize("label", ["xx", "its own", "und", None])
def test_language_id_drops_unknown_script_regardless_of_label(spark, data_dir, label):
    # The Greek sentence is synthetic test data.
    texts = [
        generate_text(10, 300),
        generate_text(11, 300),
        generate_text(12, 300),
        "το τρένο φεύγει νωρίς το πρωί από τον σταθμό",
    ]
    docs = table(spark, doc_id=[0, 1, 2, 3], text=texts, lang=["xx", "xx", "xx", label])
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(
            dict(STAGES)["language_id"](spark, docs, data_dir)
        )
    ] == [0, 1, 2]


def test_language_id_treats_corpus_with_single_labelled_document_as_unlabelled(
    spark, data_dir
):
    docs = table(
        spark,
        doc_id=[0, 1, 2],
        text=[generate_text(10, 300), generate_text(11, 300), "123"],
        lang=["xx", None, None],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(
            dict(STAGES)["language_id"](spark, docs, data_dir)
        )
    ] == [0, 1]


def test_stages_handle_duplicate_ids_ties_and_very_long_texts(spark, data_dir):
    long_text = f"{generate_text(20, 60_000)} {generate_text(21, 2_000).translate(dict.fromkeys(map(ord, ' ,.')))}"
    duplicate_text = generate_text(22, 300)
    ids = [1, 2, 2, 3, 4, 4]
    texts = [
        long_text,
        duplicate_text,
        duplicate_text,
        duplicate_text,
        TEXTS["leak"],
        TEXTS["clean"],
    ]
    docs = table(spark, doc_id=ids, text=texts, lang=["xx"] * len(ids))
    rows_by_stage = {
        name: collect_sorted_rows(transform(spark, docs, data_dir))
        for name, transform in STAGES
    }
    assert {
        name: [row["doc_id"] for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "language_id": ids,
        "ngram_jaccard_join": [1, 2, 4],
        "substring_dedup": [1, 4, 4],
        "benchmark_decontamination": [1, 2, 2, 3, 4],
        "byte_pair_encoding": ids,
    }
    assert all(
        rows[0]["text"] == long_text for rows in list(rows_by_stage.values())[:-1]
    )
    assert all(row["decodes_to_text"] for row in rows_by_stage["byte_pair_encoding"])
