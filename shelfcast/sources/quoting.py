"""Parallel record boundary detection for CSV files with multiline quoted fields or unclosed quotes.

The result matches a sequential parse: a line that leaves a quote open starts a record, which ends at the next line that
closes it. If the quote closes mid-field, or does not close within ``MAX_RECORD_LINES``, it is treated as unclosed: the
first line alone becomes a malformed record (``is_broken``), and parsing resumes on the following line.

No task scans a whole file. Window functions summarize each file block independently, and these small summaries give
each block the parser state before and after it. Line text is grouped only for multiline records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfcast.functions.literals import exprs, string
from shelfcast.sources.workspace import stage

FILE_PATH = "_metadata.file_path"
MAX_RECORD_LINES = 10_000

_MAX_LISTED_FILES = 1_000

# Only a quote at the start of a field opens a quoted field; any other, such as an inch mark, is literal text.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"[^,]*+|[^",][^,]*+|)'
_UNCLOSED_CELL_PATTERN = f'(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\\z'

# Quote state transitions for a line, both when it starts a record and when it starts inside a quoted field.
_HAS_QUOTE_SQL = """contains(value, '"')"""
_OPENS_QUOTE_SQL = f"{_HAS_QUOTE_SQL} AND value RLIKE " + string(
    f"^{_UNCLOSED_CELL_PATTERN}"
)
_QUOTE_STAYS_OPEN_SQL = f"NOT {_HAS_QUOTE_SQL} OR value RLIKE " + string(
    f'^{_QUOTED_TEXT_PATTERN}(?:\\z|",{_UNCLOSED_CELL_PATTERN})'
)
_MALFORMED_CLOSE_SQL = f"{_HAS_QUOTE_SQL} AND value RLIKE " + string(
    f'^{_QUOTED_TEXT_PATTERN}"(?!,|\\r?\\z)'
)


def _preceding_rows_window(within: str, order: str) -> str:
    return f"OVER (PARTITION BY {within} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def build_open_quote_file_filter(lines_df: DataFrame) -> Column | None:
    """Return a filter for files in which a line leaves a quote open, or None if every line is a complete record.

    If more than ``_MAX_LISTED_FILES`` files qualify, the filter matches all files instead of listing them.
    """
    matches = (
        lines_df.where(_OPENS_QUOTE_SQL)
        .select(FILE_PATH)
        .distinct()
        .limit(_MAX_LISTED_FILES + 1)
        .collect()
    )
    if not matches:
        return None
    if len(matches) > _MAX_LISTED_FILES or len(matches) == len(lines_df.inputFiles()):
        return lit(True)
    return col(FILE_PATH).isin([path for (path,) in matches])


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers. The scan is materialized because a rescan could split the blocks differently."""
    flagged_df = lines_df.selectExpr(
        f"{FILE_PATH} AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
        "value",
        r"btrim(value, ' \t\r') = '' AS is_blank",
        f"{_OPENS_QUOTE_SQL} AS opens",
        f"{_QUOTE_STAYS_OPEN_SQL} AS stays_open",
        f"{_MALFORMED_CLOSE_SQL} AS closes_badly",
    )
    flagged_df = stage(flagged_df, "lines")
    block_offsets_df = (
        flagged_df.groupBy("path", "block")
        .agg(
            *exprs(
                "count(*) AS lines",
                "min(id) AS first_id",
                "min(IF(is_blank, NULL, id)) AS first_filled",
            )
        )
        .selectExpr(
            "*",
            f"coalesce(sum(lines) {_preceding_rows_window('path', 'block')}, 0) - first_id AS shift",
        )
        .selectExpr(
            "path",
            "block",
            "shift",
            "min(first_id) OVER (PARTITION BY path) AS file",
            "min(first_filled + shift) OVER (PARTITION BY path) AS header_line",
        )
    )
    return flagged_df.join(
        stage(block_offsets_df, "blocks"), ["path", "block"]
    ).selectExpr("*", "id + shift AS line")


def _find_record_ends(lines_df: DataFrame) -> DataFrame:
    """Return the lines that open or close a quote, with their quote state transitions.

    ``turns`` is true if a record starting on the line has a valid closing quote, on ``last_line``. ``settles`` is true
    if the line alone determines the quote state after it. Otherwise the previous state carries over, toggled if
    ``turns`` is true.
    """
    quote_lines_df = lines_df.where("opens OR NOT stays_open").selectExpr(
        "file",
        "block",
        "line",
        "opens",
        "stays_open",
        "IF(stays_open, NULL, 2 * line + int(closes_badly)) AS closing",
    )
    block_lookahead_df = (
        quote_lines_df.groupBy("file", "block")
        .agg(F.min("closing").alias("closing"))
        .selectExpr(
            "file",
            "block",
            f"min(closing) {_preceding_rows_window('file', 'block DESC')} AS beyond",
        )
    )
    return (
        quote_lines_df.join(block_lookahead_df, ["file", "block"])
        .selectExpr(
            "*",
            f"coalesce(min(closing) {_preceding_rows_window('file, block', 'line DESC')}, beyond) AS next_closing",
        )
        .selectExpr(
            "file",
            "block",
            "line",
            "next_closing DIV 2 AS last_line",
            f"(opens AND next_closing % 2 = 0 AND last_line - line < {MAX_RECORD_LINES}) IS TRUE AS turns",
            "turns = stays_open AS settles",
        )
    )


def _add_toggle_counts(transitions_df: DataFrame, within: str, order: str) -> DataFrame:
    """Add the number of toggles before each row (``turned``) and before the last state reset (``settled``)."""
    counts_df = transitions_df.selectExpr(
        "*", f"count_if(turns) {_preceding_rows_window(within, order)} AS turned"
    )
    return counts_df.selectExpr(
        "*",
        f"max(IF(settles, turned, NULL)) {_preceding_rows_window(within, order)} AS settled",
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return every line that belongs to a multiline record, with that record's ``first_line``."""
    transitions_df = _add_toggle_counts(
        _find_record_ends(lines_df), "file, block", "line"
    )
    # Each block reduces to one transition that resets or toggles the quote state, just like a single line.
    block_aggs = exprs(
        "bool_or(settles) AS settles",
        "(count_if(turns) - coalesce(max(IF(settles, turned, NULL)), 0)) % 2 = 1 AS turns",
    )
    blocks_df = _add_toggle_counts(
        transitions_df.groupBy("file", "block").agg(*block_aggs), "file", "block"
    )
    return (
        transitions_df.join(
            blocks_df.selectExpr(
                "file", "block", "turned - coalesce(settled, 0) AS carried"
            ),
            ["file", "block"],
        )
        .where("turns AND (turned - coalesce(settled, -carried)) % 2 = 0")
        .selectExpr(
            "file", "line AS first_line", "explode(sequence(line, last_line)) AS line"
        )
    )


def assemble_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    """Assemble text lines into CSV records, with columns ``path``, ``record``, ``is_header`` and ``is_broken``.

    Blank lines between records are dropped. Line breaks within a record are preserved.
    """
    numbered_df = _add_line_numbers(lines_df)
    # Materialize so that Spark knows this side of the join is small and can avoid shuffling the other lines.
    multiline_index_df = stage(
        _find_multiline_record_lines(numbered_df), "long-records"
    )
    single_line_df = numbered_df.join(
        multiline_index_df, ["file", "line"], "left_anti"
    ).where("NOT is_blank")
    multiline_df = (
        numbered_df.join(multiline_index_df, ["file", "line"])
        .groupBy("path", "header_line", "first_line")
        .agg(
            expr(
                f"array_join(sort_array(collect_list(struct(line, value))).value, {string(line_sep)}) AS value"
            )
        )
    )
    record_sql = (
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS record"
    )
    return single_line_df.selectExpr(
        "path", record_sql, "line = header_line AS is_header", "opens AS is_broken"
    ).union(
        multiline_df.selectExpr("path", record_sql, "first_line = header_line", "false")
    )
