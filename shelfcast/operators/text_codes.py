"""Encode a text column as two 64-bit integers, and decode it again.

Spark uses hash aggregation only when every aggregation buffer field is fixed-width. A single string column forces a
sort aggregation of the whole table on both sides of the shuffle. Short strings, such as currency codes, are therefore
packed losslessly into an integer. Longer ones are encoded as a 127-bit hash and decoded with a dictionary lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.literals import identifier
from shelfcast.sources.workspace import stage

_PACKED_BYTES = 7


def code_columns(name: str) -> list[str]:
    return [f"_code_{name}", f"_check_{name}"]


def encode_text_column(name: str) -> dict[str, str]:
    """Map a text column's ``code_columns`` to SQL. The code is 0 for null, positive if packed, negative if hashed."""
    text_col, (code_col, check_col) = identifier(name), map(
        identifier, code_columns(name)
    )
    # The leading 1 preserves the length of a string that starts with zero bytes.
    packed = f"bigint(conv('1' || hex({text_col}), 16, 10))"
    hashed = f"xxhash64(1, {text_col}) | shiftleft(1L, 63)"
    is_short = f"octet_length({text_col}) <= {_PACKED_BYTES}"
    return {
        code_col: f"IF({text_col} IS NULL, 0, IF({is_short}, {packed}, {hashed}))",
        check_col: f"xxhash64({text_col})",
    }


def is_hashed(name: str) -> str:
    return f"{identifier(code_columns(name)[0])} < 0"


def decoded(df: DataFrame, name: str, text_values: DataFrame | None) -> DataFrame:
    """Decode a column back to text. If any row ``is_hashed``, ``text_values`` must contain the original values."""
    code_col = identifier(code_columns(name)[0])
    if text_values is None:
        df = df.selectExpr("*", "string(NULL) AS _long_text")
    else:
        code_exprs = (
            f"{expr} AS {column}" for column, expr in encode_text_column(name).items()
        )
        dictionary = (
            text_values.distinct()
            .selectExpr(f"{identifier(name)} AS _long_text", *code_exprs)
            .where(is_hashed(name))
        )
        # Materialise the dictionary so Spark can broadcast it when small, or split a skewed join when it is large.
        df = df.join(stage(dictionary, "dictionary"), code_columns(name), "left")
    decode_expr = f"IF({code_col} > 0, string(unhex(substring(hex({code_col}), 2))), _long_text) AS {identifier(name)}"
    return df.selectExpr("*", decode_expr).drop("_long_text", *code_columns(name))
