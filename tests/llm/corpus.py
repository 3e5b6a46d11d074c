"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba co di fu ge ho ji ka lu me ni po ra su ti vo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "  leading and trailing  ",
    "It's what they'LL say:\n\n\n  don't 12345 3.14 <|endoftext|> a\x00b \x1c\x1f x\x85y",
    "naïve café ΣΟΦΟΣ e\u0301 straße\u00a0\u00a0no-break \u2003 em\u3000\u3000wide 漢字かな 🙂👍🏽",
    "line\r\nline\r\nline\n \n \nline",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, **columns: pa.Array | list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    return table(
        spark,
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=texts,
    )


def collect_sorted_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()
