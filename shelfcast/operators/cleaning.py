"""Parse, validate and deduplicate raw rows into one typed row per key.

A row is *valid* if it violates none of the ``ROW_RULES``. Valid rows that match on every column except the arrival
time are duplicates and count once. A key whose valid rows differ is a *conflict*: there is no way to tell which is
correct, so all of them are excluded from the *clean* output. Values are never imputed.

A key may have any number of duplicates. They are only ever aggregated, so partial aggregation combines them before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.errors import DataValidationError
from shelfcast.functions import cells
from shelfcast.functions.literals import any_of, exprs, case_when, identifier
from shelfcast.functions.numbers import is_finite
from shelfcast.operators import folding, text_codes
from shelfcast.settings import MAX_LEAD_TIME_DAYS
from shelfcast.sources.specs import Field, FieldKind, TableSpec
from shelfcast.sources.workspace import stage_with_metrics

# A row is reported under the first rule it violates.
ROW_RULES = ("missing_required", "invalid_date", "invalid_number", "out_of_domain")
KEY_CONFLICT = "key_conflict"


def normalize_cell(field: Field, cell: str) -> str:
    return cells.code(cell) if field.kind is FieldKind.CODE else cells.label(cell)


def parse_value(field: Field, cell: str, source_type: str = "string") -> str:
    """Build an expression that parses a cell, or is null on failure. All numbers stay doubles until validated."""
    if field.kind is FieldKind.DATE:
        return (
            cells.parse_date(cell)
            if source_type == "string"
            else f"try_cast({cell} AS DATE)"
        )
    if not field.kind.is_numeric:
        return normalize_cell(field, f"string({cell})")
    value = (
        cells.number(cell) if source_type == "string" else f"try_cast({cell} AS DOUBLE)"
    )
    if field.kind is FieldKind.FLAG and source_type == "string":
        return f"CASE {cell} WHEN '0' THEN 0D WHEN '1' THEN 1D ELSE {value} END"
    return value if field.required else f"IF({is_finite(value)}, {value}, NULL)"


def _violation_conditions(field: Field) -> dict[str, str]:
    """Map each rule that applies to the field to the condition under which its parsed value violates it."""
    column = identifier(field.name)
    conditions = {}
    if field.required and field.kind.is_numeric:
        conditions["invalid_number"] = (
            f"{column} IS NULL OR {column} < 0 OR NOT {is_finite(column)}"
        )
    elif field.required:
        conditions[
            "invalid_date" if field.kind is FieldKind.DATE else "missing_required"
        ] = f"{column} IS NULL"
    if field.kind is FieldKind.FLAG:
        conditions["out_of_domain"] = (
            f"{column} IS NULL OR {column} != 0 AND {column} != 1"
        )
    if field.kind is FieldKind.LEAD_TIME:
        conditions["out_of_domain"] = (
            f"{column} != rint({column}) OR {column} NOT BETWEEN 1 AND {MAX_LEAD_TIME_DAYS}"
        )
    return conditions


def rejection_reason(fields: Sequence[Field], has_blank: str) -> str:
    """Build an expression for the first rule a parsed row violates, or null if it is valid.

    ``has_blank`` is a condition that is true if a required cell was empty.
    """
    violations: dict[str, list[str]] = {rule: [] for rule in ROW_RULES}
    violations["missing_required"].append(has_blank)
    for field in fields:
        for rule, condition in _violation_conditions(field).items():
            violations[rule].append(condition)
    return case_when(
        {rule: any_of(conditions) for rule, conditions in violations.items()}
    )


def get_validated_fields(raw_columns: Sequence[str], spec: TableSpec) -> list[Field]:
    """Return the fields to validate, skipping optional columns that are missing from the table."""
    return [
        field for field in spec.fields if field.required or field.name in raw_columns
    ]


def violates_any_rule(fields: Iterable[Field]) -> str:
    return any_of(
        condition
        for field in fields
        for condition in _violation_conditions(field).values()
    )


def is_valid(raw: DataFrame, spec: TableSpec) -> str:
    """Build a predicate that matches the valid rows in the ``parse_cells`` output for this raw table."""
    return f"(NOT {violates_any_rule(get_validated_fields(raw.columns, spec))})"


def project_with_pushdown_barrier(
    df: DataFrame, projections: Mapping[str, str], carried: Mapping[str, str]
) -> DataFrame:
    """Select ``projections`` through a single-row generator, along with the ``carried`` passthrough columns.

    Catalyst pushes a filter below a plain projection by inlining the projected expressions. Validation
    would then parse each cell several times, in a method too large for the JVM to compile. Filters on a
    generator's output are not pushed down.
    """
    projected = df.selectExpr(
        *(
            f"{expression} AS {identifier(name)}"
            for name, expression in {**projections, **carried}.items()
        )
    )
    struct_expr = f"struct({', '.join(map(identifier, projections))})"
    return projected.selectExpr(
        f"inline_outer(array({struct_expr}))", *map(identifier, carried)
    )


def parse_cells(raw: DataFrame, spec: TableSpec, **carried: str) -> DataFrame:
    """Normalize and parse every raw row, adding the ``carried`` expressions evaluated on the raw columns."""
    dtypes = dict(raw.dtypes)
    missing_columns = [
        field.name for field in spec.required if field.name not in dtypes
    ]
    if missing_columns:
        raise DataValidationError(
            "missing_columns", f"{spec.name} lacks {', '.join(missing_columns)}"
        )
    parse_exprs = {
        field.name: (
            parse_value(field, identifier(field.name), dtypes[field.name])
            if field.name in dtypes
            else f"CAST(NULL AS {field.kind.sql_type})"
        )
        for field in spec.fields_for(dtypes)
    }
    return project_with_pushdown_barrier(raw, parse_exprs, carried)


def filter_valid_rows(raw: DataFrame, spec: TableSpec, **carried: str) -> DataFrame:
    """Return valid rows cast to their final types, including duplicates and conflicts. Supports streaming input."""
    cast_exprs = (
        f"CAST({identifier(field.name)} AS {field.kind.sql_type}) AS {identifier(field.name)}"
        for field in spec.fields_for(raw.columns)
    )
    parsed = parse_cells(raw, spec, **carried)
    return parsed.where(is_valid(raw, spec)).selectExpr(*cast_exprs, *carried)


def has_conflicting_values(fields: Sequence[Field]) -> str:
    """Build an aggregate that is true if a group's rows differ in any of the fields, using null-safe equality.

    Strings are compared by their 64-bit hash. With only fixed-width buffers, Spark can aggregate without sorting.
    """
    conditions = []
    for field in fields:
        column = identifier(field.name)
        compare_expr = (
            f"xxhash64({column})" if field.kind.sql_type == "STRING" else column
        )
        conditions.append(f"NOT min({compare_expr}) <=> max({compare_expr})")
        if not field.required and compare_expr == column:
            conditions.append(f"count({column}) NOT IN (0, count(*))")
    return any_of(conditions)


def _get_fields_to_encode(raw: DataFrame, spec: TableSpec) -> list[Field]:
    """Return the non-key string fields of a composite-key table.

    These tables grow daily. Single-key tables (products or dates) are small enough for sort-based aggregation.
    """
    value_fields = (
        field for field in spec.fields_for(raw.columns) if field.name not in spec.key
    )
    return [
        field
        for field in value_fields
        if field.kind.sql_type == "STRING" and len(spec.key) > 1
    ]


def deduplicate_by_key(
    raw: DataFrame, spec: TableSpec, with_codes: bool = False
) -> DataFrame:
    """Deduplicate valid rows to one per key in a single shuffle. Values are unreliable where ``in_conflict`` is true.

    String columns that would make Spark sort a large table are still checked for conflicts, but are either dropped
    or, if ``with_codes`` is set, encoded with ``text_codes``.
    """
    value_fields = [f for f in spec.fields_for(raw.columns) if f.name not in spec.key]
    encoded_fields = _get_fields_to_encode(raw, spec)
    value_exprs = {
        identifier(field.name): identifier(field.name)
        for field in value_fields
        if field not in encoded_fields
    }
    for field in encoded_fields if with_codes else ():
        value_exprs |= text_codes.encode_text_column(field.name)
    min_exprs = (
        f"min({expression}) AS {name}" for name, expression in value_exprs.items()
    )
    # Group by date first: if Spark has to sort, this is close to arrival order and enables data skipping by date.
    grouped = filter_valid_rows(raw, spec).groupBy(*reversed(spec.key))
    deduplicated = grouped.agg(
        *exprs(f"{has_conflicting_values(value_fields)} AS in_conflict", *min_exprs)
    )
    return deduplicated.selectExpr(*spec.key, f"* EXCEPT ({', '.join(spec.key)})")


def _deduplicate_clustered_by_sku(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``deduplicate_by_key`` for a large SKU-day table, but keeps string columns and clusters rows by SKU."""
    value_columns = [
        field.name
        for field in spec.fields_for(raw.columns)
        if field.name not in spec.key
    ]
    valid_df = filter_valid_rows(raw, spec).selectExpr("*", "false AS in_conflict")
    return folding.deduplicate_rows(
        valid_df, folding.DedupSpec(spec.key, compared=value_columns)
    )


def stage_deduplicated(
    raw: DataFrame, spec: TableSpec, with_text: bool = True, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the ``deduplicate_by_key`` result to a staging table and return it with its string columns decoded.

    Also returns the metrics observed during the write: ``rows``, ``conflicts`` and any ``metric_exprs``.
    """
    metric_exprs = {"conflicts": "count_if(in_conflict)", **metric_exprs}
    if len(spec.key) > 1 and folding.is_large(raw):
        columns_to_drop = (
            []
            if with_text
            else [field.name for field in _get_fields_to_encode(raw, spec)]
        )
        return stage_with_metrics(
            _deduplicate_clustered_by_sku(raw, spec).drop(*columns_to_drop),
            spec.name,
            **metric_exprs,
        )
    encoded_fields = _get_fields_to_encode(raw, spec) if with_text else []
    hash_count_exprs = {
        f"hashed {field.name}": f"count_if({text_codes.is_hashed(field.name)})"
        for field in encoded_fields
    }
    staged, metrics = stage_with_metrics(
        deduplicate_by_key(raw, spec, with_text),
        spec.name,
        **hash_count_exprs,
        **metric_exprs,
    )
    for field, metric_name in zip(encoded_fields, hash_count_exprs):
        value_expr = (
            f"{parse_value(field, identifier(field.name))} AS {identifier(field.name)}"
        )
        staged = text_codes.decoded(
            staged,
            field.name,
            raw.selectExpr(value_expr) if metrics[metric_name] else None,
        )
    ordered_columns = (
        field.name
        for field in spec.fields_for(raw.columns)
        if field.name in staged.columns
    )
    return staged.selectExpr(*map(identifier, ordered_columns), "in_conflict"), metrics


def drop_conflicts(deduplicated: DataFrame, spec: TableSpec) -> DataFrame:
    renames = {
        field.name: field.clean_name for field in spec.fields if field.clean_name
    }
    return (
        deduplicated.where("NOT in_conflict")
        .drop("in_conflict")
        .withColumnsRenamed(renames)
    )


def clean_rows_without_text(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``clean_rows``, but as a single lazy plan without the string columns that ``deduplicate_by_key`` drops."""
    return drop_conflicts(deduplicate_by_key(raw, spec), spec)


def clean_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one typed row per key, dropping invalid rows and conflicts. Decoding strings requires a staging table."""
    if not _get_fields_to_encode(raw, spec):
        return clean_rows_without_text(raw, spec)
    return drop_conflicts(stage_deduplicated(raw, spec)[0], spec)
