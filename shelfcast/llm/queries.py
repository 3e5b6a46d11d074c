"""Predefined queries over a directory of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from shelfcast.llm.alignment import (
    TokenAlignment,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from shelfcast.llm.bpe import BytePairVocabulary, encode_documents
from shelfcast.llm.collocations import PhraseCounts, collocations, get_top_collocations
from shelfcast.llm.cross_entropy import cross_entropy_difference
from shelfcast.llm.decontamination import with_benchmark_matches
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.language import fit_language_model, with_language
from shelfcast.llm.lexicon import resolve_vocabulary_path
from shelfcast.llm.piece_model import PieceModel, with_round_trip
from shelfcast.llm.quality_rules import learn_quality_rules, with_rule_verdicts
from shelfcast.llm.quality_trees import fit_quality_trees, with_quality_score
from shelfcast.llm.statistics import with_statistics
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.warc import read_archives, resolve_revisits, write_archives
from shelfcast.sources.workspace import new_scratch_path, stage

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _materialize_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize text statistics so that training and applying a quality model scan the texts only once."""
    return stage(with_statistics(_texts(spark, data_dir)).drop("text"), "statistics")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = BytePairVocabulary.load(
        resolve_vocabulary_path(BYTE_PAIR_RANKS), spark
    )
    return encode_documents(_texts(spark, data_dir), vocabulary, packed=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(vocabulary.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good with boosted trees, holding out a third from training."""
    statistics = _materialize_statistics(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_trees(
        statistics, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return with_quality_score(statistics, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using documents labelled good and not toxic as the target."""
    target_df = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy_difference(_texts(spark, data_dir), target_df)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents sharing 80% of its word 5-grams."""
    return JaccardJoin(_texts(spark, data_dir)).classes_with_link_counts()


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a SHA-256 digest of the rest."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, token count and CRC-32."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, data_dir),
        output_dir,
        resolve_vocabulary_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = with_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the base and learned rules, and the first failed rule."""
    statistics = _materialize_statistics(spark, data_dir)
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_rule_verdicts(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item ids, and max similarity and match length (0 if none)."""
    matches_df = with_benchmark_matches(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.selectExpr(
        "doc_id",
        "contaminated",
        "array_distinct(matches.item_id) AS item_ids",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "coalesce(array_max(matches.n_words), 0) AS matched_words",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's payload size, digest and record type."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = resolve_revisits(read_archives(spark, output_dir).drop("url"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return with_round_trip(
        _texts(spark, data_dir), PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how common the links are in the corpus."""
    tokenizers = load_byte_level_tokenizer(
        resolve_vocabulary_path(BYTE_LEVEL_TOKENIZER)
    ), load_sentencepiece_tokenizer(resolve_vocabulary_path(PIECE_MODEL))
    summary = TokenAlignment(_texts(spark, data_dir), *tokenizers).summary()
    return summary.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 phrases of two to five words, ranked by frequency relative to their parts."""
    return get_top_collocations(
        collocations(PhraseCounts(read_table(spark, data_dir, "documents"))),
        PHRASES_PER_LANGUAGE,
    )
