"""Parse and validate many small CSV deliveries in bulk, from a DataFrame with one row per file.

Each file has its own header, which Spark's CSV source cannot handle, so the text is parsed with regular
expressions in the JVM. A malformed file yields malformed cells rather than an error, so it cannot fail the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions import cells
from shelfcast.functions.literals import any_of, exprs, case_when, string, string_array
from shelfcast.operators import cleaning
from shelfcast.operators.joins import union_by_name
from shelfcast.sources.specs import (
    CALENDAR,
    EXTRACTS,
    MASTER,
    SALES,
    FieldKind,
    TableSpec,
)

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BYTE_ORDER_MARK = chr(0xFEFF)
_TEXT_WITHOUT_BOM = (
    f"IF(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substring(csv_text, 2), csv_text)"
)

# Per-file validation rules, in the order they are checked.
_FILE_RULES = (
    "ambiguous_columns",
    "missing_columns",
    *cleaning.ROW_RULES,
    cleaning.KEY_CONFLICT,
)
_CODE_HEADERS = sorted(
    {
        field.header
        for spec in EXTRACTS
        for field in spec.fields
        if field.kind is FieldKind.CODE
    }
)


def _split_record(record: str) -> str:
    unquoted_cell = """IF(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    quote_aware_split = f"transform(regexp_extract_all({record} || ',', r'({_CELL_PATTERN}),', 1), cell -> {unquoted_cell})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _matches_file_name(spec: TableSpec) -> str:
    return f"file_name = {string(spec.file_name)}"


def _with_header(files: DataFrame) -> DataFrame:
    """Add the parsed ``header``, with provider aliases resolved, and any header violation for recognized files."""
    aliases = [
        (spec, field) for spec in EXTRACTS for field in spec.fields if field.alias
    ]
    rename_cases = " ".join(
        f"WHEN {_matches_file_name(spec)} AND name = {string(field.alias)} THEN {string(field.header)}"
        for spec, field in aliases
    )
    alias_checks = {
        field: f"{_matches_file_name(spec)} AND array_contains(written, {string(field.alias)})"
        for spec, field in aliases
    }
    required_cases = " ".join(
        f"WHEN {_matches_file_name(spec)} THEN {string_array(sorted(field.header for field in spec.required))}"
        for spec in EXTRACTS
    )
    header_rules = {
        "ambiguous_columns": any_of(
            f"{has_alias} AND array_contains(written, {string(field.header)})"
            for field, has_alias in alias_checks.items()
        ),
        "missing_columns": "size(missing) > 0",
    }
    return files.selectExpr(
        "*",
        f"regexp_extract({_TEXT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0) AS first_record",
    ).selectExpr(
        "*",
        f"IF(first_record != '', {_split_record('first_record')}, array()) AS written",
        f"transform(written, name -> CASE {rename_cases} ELSE name END) AS header",
        f"{' + '.join(f'int({has_alias})' for has_alias in alias_checks.values())} AS aliases_found",
        f"array_except(CASE {required_cases} END, header) AS missing",
        f"{case_when(header_rules)} AS header_fault",
    )


def _explode_records(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per data record, numbered from 1, with its ``cells`` and its file's ``passthrough_columns``."""
    records_expr = f"posexplode(regexp_extract_all({_TEXT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0)) AS (record_no, record)"
    return (
        files.selectExpr(*passthrough_columns, records_expr)
        .where("record_no > 0")
        .selectExpr(
            *passthrough_columns, "record_no", f"{_split_record('record')} AS cells"
        )
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Return one row per file, record and header column. Cells are unquoted, and null if empty or missing."""
    return (
        _explode_records(_with_header(files), "file_id", "header")
        .selectExpr(
            "file_id",
            "record_no",
            "cells",
            "posexplode_outer(header) AS (position, column_name)",
        )
        .selectExpr(
            "file_id",
            "record_no",
            "position + 1 AS column_no",
            "column_name",
            "nullif(get(cells, position), '') AS cell",
        )
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Check the header of each recognized file for missing required columns and ambiguous column names."""
    return _with_header(
        files.where(any_of(map(_matches_file_name, EXTRACTS)))
    ).selectExpr(
        "file_id",
        "delivery_id",
        "file_name",
        "aliases_found",
        "array_join(missing, ',') AS missing_columns",
        "coalesce(header_fault, 'ok') AS verdict",
    )


def _violation_rank(rule: str) -> str:
    """Build a SQL expression that ranks violations by file and then by rule; null if the rule is null."""
    file_order = f"array_position({string_array(spec.file_name for spec in EXTRACTS)}, file_name)"
    return f"{file_order} * {len(_FILE_RULES)} + array_position({string_array(_FILE_RULES)}, {rule}) - 1"


def _validate_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key, violation rank and a comparable ``version`` for each record of one file type."""
    fields = [
        field for field in spec.fields if field.required or field.kind is FieldKind.FLAG
    ]
    positions = ", ".join(
        f"int(array_position(header, {string(field.header)})) - 1" for field in fields
    )
    files_with_positions = _with_header(
        files.where(_matches_file_name(spec))
    ).selectExpr(
        "*",
        f"array({positions}) AS known_at",
        "array_except(transform(header, (name, position) -> position), known_at) AS extra_at",
    )
    extras_expr = f"""transform(extra_at, position -> IF(
        array_contains({string_array(_CODE_HEADERS)}, header[position]),
        {cells.code('get(cells, position)')}, {cells.label('get(cells, position)')}))"""
    # A missing flag column defaults to 0, which passes validation. Any other missing column is a header violation.
    raw = _explode_records(
        files_with_positions,
        "delivery_id",
        "file_name",
        "header",
        "known_at",
        "extra_at",
    ).selectExpr(
        "delivery_id",
        "file_name",
        f"{extras_expr} AS extras",
        *(
            f"IF(known_at[{i}] < 0, '0', get(cells, known_at[{i}])) AS raw_{f.name}"
            for i, f in enumerate(fields)
        ),
    )
    parsed = cleaning.project_with_pushdown_barrier(
        raw,
        {
            field.name: cleaning.parse_value(field, f"raw_{field.name}")
            for field in fields
        },
        {name: name for name in raw.columns},
    )
    has_blank = any_of(
        f"{cells.label(f'raw_{field.name}')} IS NULL" for field in spec.required
    )
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would be cast to different strings.
    values = ", ".join(
        f"string({field.name}{' + 0D' if field.kind.is_numeric else ''})"
        for field in fields
    )
    return parsed.selectExpr(
        "delivery_id",
        "file_name",
        "sku" if "sku" in spec.key else "string(NULL) AS sku",
        f"{next((name for name in spec.key if name != 'sku'), 'date(NULL)')} AS key_date",
        f"{_violation_rank(cleaning.rejection_reason(fields, has_blank))} AS fault",
        f"to_json(concat(array({values}), extras)) AS version",
    )


def _validate_contents(files: DataFrame) -> DataFrame:
    """Return each delivery's first record-level violation and its cross-file consistency flags.

    Records are aggregated in stages (by key, then by SKU and by date, then by delivery), so a delivery of any
    size is distributed across the cluster.
    """
    conflict_rank = _violation_rank(
        f"IF(min(version) != max(version), {string(cleaning.KEY_CONFLICT)}, NULL)"
    )
    per_key = (
        union_by_name(_validate_records(files, spec) for spec in EXTRACTS)
        .groupBy("delivery_id", "file_name", "sku", "key_date")
        .agg(*exprs(f"least(min(fault), {conflict_rank}) AS fault"))
        .selectExpr(
            "*", f"IF({_matches_file_name(SALES)}, key_date, NULL) AS sale_date"
        )
    )
    skus_and_dates = per_key.groupingSets(
        [["delivery_id", "sku"], ["delivery_id", "key_date"]],
        "delivery_id",
        "sku",
        "key_date",
    ).agg(
        *exprs(
            "min(fault) AS fault",
            "max(sale_date) AS last_sale",
            "date_add(min(sale_date), int(count(sale_date)) - 1) AS last_sale_if_unbroken",
            f"bool_or({_matches_file_name(MASTER)} OR {_matches_file_name(CALENDAR)}) AS is_listed",
        )
    )
    is_unmatched_sale = "last_sale IS NOT NULL AND NOT is_listed"
    return skus_and_dates.groupBy("delivery_id").agg(
        *exprs(
            "min(fault) AS record_fault",
            "min(IF(sku IS NOT NULL, last_sale_if_unbroken, NULL)) < max(last_sale) AS has_broken_series",
            f"bool_or(sku IS NOT NULL AND {is_unmatched_sale}) AS has_unlisted_sku",
            f"bool_or(key_date IS NOT NULL AND {is_unmatched_sale}) AS has_unlisted_date",
        )
    )


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Return the first strict ingestion rule that each delivery violates.

    ``strict_verdict`` requires all four files, while ``partial_verdict`` requires only the sales file.
    """
    header_summary = (
        _with_header(files)
        .groupBy("delivery_id")
        .agg(
            *exprs(
                f"min({_violation_rank('header_fault')}) AS header_fault",
                *(
                    f"bool_or({_matches_file_name(spec)}) AS has_{spec.name}"
                    for spec in EXTRACTS
                ),
            )
        )
    )
    file_violation = f"{string_array(_FILE_RULES)}[int(least(header_fault, record_fault) % {len(_FILE_RULES)})]"
    cross_file_rules = {
        "broken_series": "has_broken_series",
        "unknown_sku": f"has_{MASTER.name} AND has_unlisted_sku",
        "missing_calendar_date": f"has_{CALENDAR.name} AND has_unlisted_date",
    }
    has_all_extracts = " AND ".join(f"has_{spec.name}" for spec in EXTRACTS)
    return (
        header_summary.join(_validate_contents(files), "delivery_id", "left")
        .selectExpr(
            "*",
            f"coalesce({file_violation}, {case_when(cross_file_rules, 'accepted')}) AS verdict",
        )
        .selectExpr(
            "delivery_id",
            f"IF({has_all_extracts}, verdict, 'missing_extract') AS strict_verdict",
            f"IF(has_{SALES.name}, verdict, 'missing_extract') AS partial_verdict",
        )
    )
