"""File and table fingerprints for recording and later verifying a run's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.literals import identifier, string


def compute_file_fingerprints(files: DataFrame) -> DataFrame:
    """Return the size and SHA-256 digest of each delivered file, exactly as stored."""
    return files.selectExpr(
        "file_id",
        "delivery_id",
        "file_name",
        "bigint(octet_length(csv_text)) AS size_bytes",
        "sha2(csv_text, 256) AS sha256",
    )


def row_hash(df: DataFrame) -> str:
    """Return a SQL expression that hashes all columns of a row to a decimal that can be summed without overflow."""
    hashable_columns = (
        f"string({identifier(name)})" if "map<" in dtype else identifier(name)
        for name, dtype in sorted(df.dtypes)
    )
    # xxhash64 skips nulls, so without null indicators a value could shift to an adjacent column undetected.
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in hashable_columns)
    return f"CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))"


def fingerprint_aggregates(count_expr: str, hash_expr: str) -> dict[str, str]:
    """Return aggregate expressions that combine partial row counts and ``row_hash`` sums into a table fingerprint."""
    return {
        "row_count": f"coalesce(sum({count_expr}), 0)",
        "row_hash_sum": f"string(coalesce(sum({hash_expr}), 0))",
    }


def compute_table_fingerprint(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count and the exact sum of row hashes for a table of any size.

    Unlike a file digest, it is computed in parallel and is independent of row order and file layout. It detects
    accidental changes but does not protect against tampering.
    """
    agg_exprs = (
        f"{aggregate} AS {column}"
        for column, aggregate in fingerprint_aggregates("1", row_hash(df)).items()
    )
    return df.selectExpr(f"{string(table_name)} AS source_table", *agg_exprs)
