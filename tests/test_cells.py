"""Test the cell parsers, including their fast paths, against reference implementations. All inputs are synthetic."""

import itertools
import math
import re
import statistics
from datetime import date

import pyarrow as pa
import pytest

from shelfcast.functions import arrays, cells, numbers

WHITESPACE_CHARS = " \t\n\xa0" + chr(0x3000)


def evaluate(spark, values, *expressions):
    rows = (
        spark.createDataFrame(pa.table({"cell": values}))
        .selectExpr("cell", *expressions)
        .collect()
    )
    return [tuple(row) for row in rows]


def trimmed(text):
    return text.strip(cells.WHITESPACE) or None


def test_whitespace_matches_unicode_white_space_property():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(cells.WHITESPACE) == {
        chr(codepoint) for codepoint in range(0x10000) if chr(codepoint).isspace()
    } - set(separators)


def test_parsers_match_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01.e-+dx \xa0\x01", repeat=length)
    ]
    texts += [
        "0x1p3",
        "0X1P3",
        "1f",
        "NaN",
        "Infinity",
        "１２",
        "1_000",
        "5\n",
        "1e999",
        "straße",
        "~é~",
        "9" * 400,
    ]
    parse_exprs = cells.label("cell"), cells.code("cell"), cells.number("cell")
    for text, label, code, number in evaluate(spark, texts, *parse_exprs):
        stripped = trimmed(text)
        is_number = stripped and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        assert (label, code, number) == (
            stripped,
            stripped and stripped.upper(),
            float(stripped) if is_number else None,
        ), repr(text)


def test_parse_date_accepts_only_valid_year_month_day_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2024-3-5": date(2024, 3, 5)}
    valid[f"{WHITESPACE_CHARS}1999-12-1{WHITESPACE_CHARS}"] = date(1999, 12, 1)
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "24-3-5",
        "20240305",
        "2024-03",
        "2024-03-05T00",
    ]
    invalid += ["+2024-03-05", "0000-01-01", ""]
    assert dict(
        evaluate(spark, [*valid, *invalid], cells.parse_date("cell"))
    ) == valid | dict.fromkeys(invalid)


def test_rounding_preserves_double_type_and_nulls(spark):
    expressions = (
        numbers.round_up("cell"),
        numbers.round_down("cell"),
        numbers.clip_at_zero("cell"),
    )
    assert evaluate(spark, [1.2, -1.2, 1e300, None], *expressions) == [
        (1.2, 2, 1, 1.2),
        (-1.2, -1, -2, 0),
        (1e300, 1e300, 1e300, 1e300),
        (None, None, None, None),
    ]


def test_array_std_is_numerically_stable_and_exactly_zero_for_equal_values(spark):
    samples = [[0.1] * 28, [1e9 + 1, 1e9 + 2, 1e9 + 4], [math.pi], []]
    stddevs = [
        stddev for _, stddev in evaluate(spark, samples, arrays.array_std("cell"))
    ]
    assert stddevs == [0.0, pytest.approx(statistics.stdev([1, 2, 4])), None, None]
