"""Parse raw string cells as labels, product codes, dates and numbers. Unparseable values become null.

These expressions run on every raw row. Almost all values are already clean, so each expression first tries a cheap
fast-path check that proves no trimming is needed, and only then falls back to the general case.
"""

import string

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Spark's casts accept values that are invalid in the extracts, such as '12d', 'inf', '2024' or a time of day.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def _trim_whitespace(cell: str) -> str:
    return f"btrim({cell}, '{WHITESPACE}')"


def _ends_with_any(cell: str, characters: str) -> str:
    return f"contains('{characters}', substring({cell}, -1))"


def label(cell: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    is_trimmed = f"{cell} >= '!' AND {cell} < '~' AND {_ends_with_any(cell, string.digits + string.ascii_letters)}"
    return f"CASE WHEN {is_trimmed} THEN {cell} ELSE nullif({_trim_whitespace(cell)}, '') END"


def code(cell: str) -> str:
    """Trim and uppercase a case-insensitive code, such as a SKU or a currency."""
    return f"upper({label(cell)})"


def parse_date(cell: str) -> str:
    """Parse a valid calendar date with a four-digit year and a one- or two-digit month and day."""
    return f"""try_cast(CASE
        WHEN {cell} RLIKE r'{_DATE_PATTERN}' THEN {cell}
        WHEN {_trim_whitespace(cell)} RLIKE r'{_DATE_PATTERN}' THEN {_trim_whitespace(cell)}
    END AS DATE)"""


def number(cell: str) -> str:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double. Overflow gives infinity."""
    # For values that start and end with a digit, the only extra format the cast accepts is hexadecimal: '0x...'.
    has_decimal_prefix = (
        f"({cell} >= '1' AND {cell} < ':' OR {cell} >= '0' AND {cell} < '0:')"
    )
    return f"""try_cast(CASE
        WHEN {has_decimal_prefix} AND {_ends_with_any(cell, string.digits)} THEN {cell}
        WHEN {_trim_whitespace(cell)} RLIKE r'{_NUMBER_PATTERN}' THEN {_trim_whitespace(cell)}
    END AS DOUBLE)"""
