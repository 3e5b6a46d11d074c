"""Quarantine rows rejected by cleaning, with their rejection reason and raw values, so they can be fixed upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.errors import DataValidationError
from shelfcast.functions import cells
from shelfcast.functions.literals import any_of, exprs, identifier, string
from shelfcast.operators.cleaning import (
    KEY_CONFLICT,
    ROW_RULES,
    violates_any_rule,
    get_validated_fields,
    parse_cells,
    rejection_reason,
)
from shelfcast.sources.specs import FieldKind, TableSpec

QUARANTINE_SCHEMA = "source_table STRING, sku STRING, date_text STRING, reason STRING, cells MAP<STRING, STRING>"

_MAX_COPIES_PER_CHUNK = 10_000


def _raw_text(name: str) -> str:
    return cells.label(f"string(_raw_{name})")


def with_raw_cells(raw: DataFrame, spec: TableSpec, **carried: str) -> DataFrame:
    """Parse every raw row, preserving the original values as strings in ``_raw_*`` columns."""
    return parse_cells(
        raw,
        spec,
        **{f"_raw_{name}": f"string({identifier(name)})" for name in raw.columns},
        **carried,
    )


def _rejection_exprs(
    parsed: DataFrame, spec: TableSpec, key_reason: str
) -> tuple[str, str]:
    """Return the rejection predicate and reason expression for the output of ``with_raw_cells``."""
    fields = get_validated_fields(
        [
            name.removeprefix("_raw_")
            for name in parsed.columns
            if name.startswith("_raw_")
        ],
        spec,
    )
    has_blank = any_of(f"{_raw_text(field.name)} IS NULL" for field in spec.required)
    reason_expr = (
        f"coalesce({rejection_reason(fields, has_blank)}, {key_reason}) AS _reason"
    )
    return f"{key_reason} IS NOT NULL OR {violates_any_rule(fields)}", reason_expr


def filter_rejected_rows(
    parsed: DataFrame, spec: TableSpec, key_reason: str = "string(NULL)"
) -> DataFrame:
    """Return the ``with_raw_cells`` rows that are invalid or have a ``key_reason``, adding a ``_reason`` column."""
    is_rejected, reason_expr = _rejection_exprs(parsed, spec, key_reason)
    return parsed.where(is_rejected).selectExpr("*", reason_expr)


def to_quarantine_schema(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert the output of ``filter_rejected_rows`` to the shared quarantine schema, keeping raw values for repair."""
    date_cols = [field.name for field in spec.fields if field.kind is FieldKind.DATE]
    map_entries = ", ".join(
        f"{string(name.removeprefix('_raw_'))}, string({identifier(name)})"
        for name in rejected.columns
        if name.startswith("_raw_")
    )
    return rejected.selectExpr(
        f"{string(spec.name)} AS source_table",
        "sku" if "sku" in spec.key else "string(NULL) AS sku",
        f"{_raw_text(date_cols[-1]) if date_cols else 'string(NULL)'} AS date_text",
        "_reason AS reason",
        f"map({map_entries}) AS cells",
    )


def invalid_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every invalid raw row, including duplicates, with the first rule it violates."""
    return to_quarantine_schema(
        filter_rejected_rows(with_raw_cells(raw, spec), spec), spec
    )


def validate_and_aggregate_rows(
    raw: DataFrame, spec: TableSpec, conflicting_keys: DataFrame, **summed: str
) -> DataFrame:
    """Find the rows to quarantine and sum the ``summed`` expressions over all raw rows in a single pass.

    In the result, ``rows`` counts the raw rows in each group: duplicates of the rejected row in ``refused`` or,
    where that column is null, all valid rows of one partition, including their duplicates.
    """
    conflicts = conflicting_keys.selectExpr(
        *spec.key, f"{string(KEY_CONFLICT)} AS _conflict"
    )
    parsed = with_raw_cells(raw, spec, **summed)
    is_rejected, reason_expr = _rejection_exprs(parsed, spec, "_conflict")
    struct_fields = ", ".join(
        identifier(name) for name in parsed.columns if name not in summed
    )
    rejected_expr = (
        f"IF({is_rejected}, struct({struct_fields}, {reason_expr}), NULL) AS refused"
    )
    return (
        parsed.join(conflicts, list(spec.key), "left")
        .selectExpr(rejected_expr, "spark_partition_id() AS task", *summed)
        .groupBy("refused", "task")
        .agg(*exprs("count(*) AS rows", *(f"sum({name}) AS {name}" for name in summed)))
    )


def explode_rejected_rows(aggregated: DataFrame) -> DataFrame:
    """Expand the rejected rows from ``validate_and_aggregate_rows`` back to one row per occurrence."""
    chunks = aggregated.where("refused IS NOT NULL").selectExpr(
        "refused", f"explode(sequence(rows, 1, -{_MAX_COPIES_PER_CHUNK})) AS rows"
    )
    exploded = chunks.selectExpr(
        "refused", f"explode(sequence(1, least(rows, {_MAX_COPIES_PER_CHUNK})))"
    )
    return exploded.select("refused.*")


def raise_if_quarantined(quarantine: DataFrame, spec: TableSpec) -> None:
    """Enforce strict mode: raise for the first rule, in listed order, that any quarantined row violates."""
    counts = dict(quarantine.groupBy("reason").count().collect())
    for rule in (*ROW_RULES, *counts):
        if rule in counts:
            raise DataValidationError(rule, f"{counts[rule]} rows of {spec.name}")
