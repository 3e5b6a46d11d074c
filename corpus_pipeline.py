"""Pipeline from raw documents to training tokens: language filtering, deduplication, decontamination, tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the columns of ``docs``, regardless of their names. Every stage accepts an empty table. Very long texts and
words are never truncated, so memory usage is proportional to the longest one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, struct, when

from shelfcast.llm.bpe import BytePairVocabulary, encode_documents
from shelfcast.llm.columns import BATCH_BYTES_CONFIG_KEY, small_batches, sanitize_text
from shelfcast.llm.decontamination import with_benchmark_matches
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.language import with_language_leave_one_out
from shelfcast.llm.lexicon import resolve_vocabulary_path
from shelfcast.llm.queries import BYTE_PAIR_RANKS, read_table
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.sources.workspace import (
    release_finished_jobs,
    new_scratch_path,
    working_tables,
)

MIN_LANGUAGE_SCORE = 0.5

# The executor and its Python worker each buffer one or two batches of text per running task.
BATCH_BYTES = 7 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Limit the batch size, and release resources left over from the previous stage and from this stage's setup."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_finished_jobs(spark)
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        result = stage(spark, docs, sf_dir)
        release_finished_jobs(spark)
        return result

    return wrapper


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the rest of the row into a struct to avoid column name collisions."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_row(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


@_with_memory_cleanup
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the languages in ``lang``.

    Scoring is leave-one-out: a document's own label, null or not, is ignored. It is kept if no other document is
    labelled. Duplicate rows are scored individually, and a tie between two languages scores at most 0.5.
    """
    scored_df = with_language_leave_one_out(
        _pack_row(docs).withColumn("lang", col("row.lang"))
    )
    return _unpack_row(
        scored_df.where(col("score").isNull() | (col("score") >= MIN_LANGUAGE_SCORE))
    )


@_with_memory_cleanup
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the lowest ``doc_id`` in each group.

    Null and empty texts never count as duplicates and are kept, as are rows with a null id. Among rows with the same
    id but different texts, the one with the smallest digest is kept.
    """
    return drop_near_duplicates(docs)


@_with_memory_cleanup
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once, and drop documents left empty.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty ones, are unchanged.
    A duplicate row counts as a second occurrence, and all occurrences are removed, including the first.
    """
    deduped_df = remove_repeated_passages(
        _pack_row(docs).withColumn("has_text", col("text").isNotNull())
    )
    deduped_df = deduped_df.where("n_removed = 0 OR n_removed < n_words").withColumn(
        "text", expr("IF(has_text, text, NULL)")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_row(deduped_df)


@_with_memory_cleanup
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Each row is checked on its own text, so duplicate rows are either all kept or all dropped.
    """
    matched_df = with_benchmark_matches(
        _pack_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_row(matched_df.where("NOT contaminated"))


@_with_memory_cleanup
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE ``ids``, ``n_tokens`` and whether the ids decode back to its text.

    A null text has no ids. Duplicate rows are encoded individually, and ties between merges go to the leftmost.
    """
    vocabulary = BytePairVocabulary.load(
        resolve_vocabulary_path(BYTE_PAIR_RANKS), spark
    )
    return encode_documents(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (vocabulary.decode(col("ids")) == sanitize_text().cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet on shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with working_tables(spark), small_batches(spark, BATCH_BYTES):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
