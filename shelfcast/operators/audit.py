"""Row count reconciliation for an extract: every raw row is rejected, a duplicate, conflicting or kept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.literals import exprs, identifier, string
from shelfcast.operators.cleaning import (
    KEY_CONFLICT,
    is_valid,
    normalize_cell,
    parse_cells,
)
from shelfcast.sources.specs import TableSpec


def changed_cells(raw: DataFrame, spec: TableSpec) -> str:
    """Build an expression counting a row's label and date cells changed by normalization, ignoring empty-to-null."""
    dtypes = dict(raw.dtypes)
    string_fields = [
        field for field in spec.fields_for(dtypes) if dtypes.get(field.name) == "string"
    ]
    change_exprs = (
        f"int(coalesce({identifier(field.name)}, '') != coalesce({normalize_cell(field, identifier(field.name))}, ''))"
        for field in string_fields
        if not field.kind.is_numeric
    )
    return " + ".join(change_exprs) or "0"


def _aggregate_key_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count distinct versions, raw rows and cells changed by normalization, per key and validity flag."""
    versions = (
        parse_cells(raw, spec, _changed=changed_cells(raw, spec))
        .groupBy(*(identifier(field.name) for field in spec.fields_for(raw.columns)))
        .agg(*exprs("count(*) AS _copies", "sum(_changed) AS _changed"))
    )
    return versions.groupBy(
        *exprs(*spec.key, f"{is_valid(raw, spec)} AS is_valid")
    ).agg(
        *exprs(
            "count(*) AS versions",
            "sum(_copies) AS raw_rows",
            "sum(_changed) AS changed_cells",
        )
    )


def key_conflicts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys whose valid rows have conflicting values, with counts of distinct versions and raw rows."""
    date_keys = [name for name in spec.key if name != "sku"]
    return (
        _aggregate_key_counts(raw, spec)
        .where("is_valid AND versions > 1")
        .selectExpr(
            f"{string(spec.name)} AS source_table",
            "sku" if "sku" in spec.key else "string(NULL) AS sku",
            f"{date_keys[-1] if date_keys else 'date(NULL)'} AS key_date",
            "versions",
            "raw_rows",
        )
    )


def cleaning_audit(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a single row that breaks the input count down into rejected, duplicate, conflicting and output rows."""
    count_exprs = {
        "input_rows": "raw_rows",
        "rejected_rows": "IF(is_valid, 0, raw_rows)",
        "exact_duplicates_removed": "IF(is_valid, raw_rows - versions, 0)",
        "conflicting_rows": "IF(is_valid AND versions > 1, versions, 0)",
        "output_rows": "int(is_valid AND versions = 1)",
        "labels_normalized": "changed_cells",
    }
    return _aggregate_key_counts(raw, spec).selectExpr(
        f"{string(spec.name)} AS source_table",
        *(
            f"coalesce(sum({expression}), 0) AS {name}"
            for name, expression in count_exprs.items()
        ),
    )


# Aggregates over validation results, which must include a summed ``_changed`` column.
VALIDATION_COUNT_EXPRS = {
    "input_rows": "coalesce(sum(rows), 0)",
    "rejected_rows": f"coalesce(sum(IF(refused._reason != {string(KEY_CONFLICT)}, rows, 0)), 0)",
    "labels_normalized": "coalesce(sum(_changed), 0)",
}


def find_conflicting_versions(
    raw: DataFrame, spec: TableSpec, validated: DataFrame
) -> DataFrame:
    """Return one ``source_table`` row for each distinct version of a conflicting key."""
    version_columns = (
        f"refused.{identifier(field.name)}" for field in spec.fields_for(raw.columns)
    )
    versions = (
        validated.where(f"refused._reason = {string(KEY_CONFLICT)}")
        .selectExpr(*version_columns)
        .distinct()
    )
    return versions.selectExpr(f"{string(spec.name)} AS source_table")


def build_audit_record(
    spec: TableSpec, counts: Mapping[str, int], conflicting_rows: int, output_rows: int
) -> dict:
    """Build a ``cleaning_audit`` record from ``VALIDATION_COUNT_EXPRS`` results and the conflict and output counts."""
    valid_count = counts["input_rows"] - counts["rejected_rows"]
    return {
        "source_table": spec.name,
        **{name: counts[name] for name in VALIDATION_COUNT_EXPRS},
        "exact_duplicates_removed": valid_count - conflicting_rows - output_rows,
        "conflicting_rows": conflicting_rows,
        "output_rows": output_rows,
    }
