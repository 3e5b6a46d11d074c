"""Helpers for deriving Spark columns from functions over Arrow text arrays."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.ragged import iter_chunk_ranges
from shelfcast.llm.words import text_bytes

# Intermediate arrays take tens of times as much memory as the input text.
CHUNK_BYTES = 512 << 10

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column in the form all operators use: valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def iter_text_chunks(
    texts: pa.Array, most_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield size-bounded chunks of whole texts as ``(row_slice, texts)`` pairs."""
    texts = texts.cast(pa.string())
    for start, end in iter_chunk_ranges(text_bytes(texts)[1], most_bytes):
        yield slice(start, end), texts[start:end]


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``most_bytes``. The JVM and Python each hold one or two in memory."""
    previous_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_limit)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.StringArray], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from the texts. All other columns stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    compute(texts), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on its output and again for the result.
    compute_udf = arrow_udf(compute_batches, spark_schema).asNondeterministic()
    struct_col = spark_schema.names[0]
    return docs.withColumn(struct_col, compute_udf(sanitize_text())).withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    )
