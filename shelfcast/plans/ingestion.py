"""Validate the extracts, quarantine invalid rows and publish the analysis-ready table with its audit."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.concurrency import run_named_in_parallel, shared_property
from shelfcast.errors import DataValidationError
from shelfcast.operators import cleaning, deliveries, joins, lineage, quality, series
from shelfcast.operators.audit import (
    VALIDATION_COUNT_EXPRS,
    build_audit_record,
    changed_cells,
    find_conflicting_versions,
)
from shelfcast.operators.quarantine import (
    to_quarantine_schema,
    raise_if_quarantined,
    validate_and_aggregate_rows,
    explode_rejected_rows,
)
from shelfcast.plans.dataset import Dataset
from shelfcast.sources.extracts import Extracts, get_resolved_aliases
from shelfcast.sources.runs import Outputs, RunDraft, SavedRun, Table, publish, records
from shelfcast.sources.specs import CALENDAR, MASTER, SNAPSHOTS, TableSpec
from shelfcast.sources.workspace import stage, stage_with_metrics

_FINGERPRINT_AGGREGATES = lineage.fingerprint_aggregates("rows", "_hash")


def _validate_raw_table(
    raw_df: DataFrame, spec: TableSpec, conflicting_keys: DataFrame, **summed: str
) -> DataFrame:
    """Validate a raw table in its second and final scan; see ``validate_and_aggregate_rows``.

    The conflicting keys are staged so that Spark knows their size. A small key set is broadcast, which avoids
    shuffling the raw table; otherwise Spark shuffles both sides and splits any skewed partitions.
    """
    return validate_and_aggregate_rows(
        raw_df, spec, stage(conflicting_keys, "conflicts"), **summed
    )


def clean_and_quarantine(
    raw_df: DataFrame, spec: TableSpec, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a table into clean and quarantined rows. In strict mode, raise if any row is quarantined."""
    deduplicated_df, _ = cleaning.stage_deduplicated(raw_df, spec)
    validated_df = _validate_raw_table(
        raw_df, spec, deduplicated_df.where("in_conflict").select(*spec.key)
    )
    quarantine_df = to_quarantine_schema(explode_rejected_rows(validated_df), spec)
    if strict:
        raise_if_quarantined(quarantine_df, spec)
    return cleaning.drop_conflicts(deduplicated_df, spec), quarantine_df


def run_cleaning(
    raw_df: DataFrame, spec: TableSpec, output_dir: str, strict: bool = False
) -> SavedRun:
    """Clean one table and publish the ``clean`` and ``quarantine`` outputs."""
    clean_df, quarantine_df = clean_and_quarantine(raw_df, spec, strict)
    return publish(
        raw_df.sparkSession,
        output_dir,
        {"clean": clean_df, "quarantine": quarantine_df},
    )


def run_delivery_check(files_df: DataFrame, output_dir: str) -> SavedRun:
    """Publish acceptance results for a batch of small deliveries, with each file's header check and fingerprint."""
    outputs = {
        "acceptance": deliveries.validate_deliveries(files_df),
        "headers": deliveries.check_headers(files_df),
        "lineage": lineage.compute_file_fingerprints(files_df),
    }
    return publish(files_df.sparkSession, output_dir, outputs)


def source_fingerprints(extracts: Extracts) -> DataFrame:
    return joins.union_by_name(
        lineage.compute_table_fingerprint(extracts.raw(spec), spec.name)
        for spec in extracts.present
    )


def build_quality_report(data: Dataset) -> DataFrame:
    return quality.data_quality_report(
        data.sales,
        data.series,
        data.held_sales,
        data.master,
        data.snapshots,
        data.unmatched_inventory,
        data.end,
    )


class Ingestion:
    """Builds the output tables, audit and lineage metadata that describe a job's input data.

    An ``audited`` job already scans the raw tables to validate them, so it computes fingerprints in the same pass.
    Most audit metrics are observed while tables are written and need no additional Spark job.
    """

    def __init__(self, data: Dataset, audited: bool = True):
        self.data = data
        self._audited = audited

    def _screen(self, spec: TableSpec) -> tuple[DataFrame, dict[str, Any]]:
        raw_df = self.data.extracts.raw(spec)
        sum_exprs = {
            "_changed": changed_cells(raw_df, spec),
            "_hash": lineage.row_hash(raw_df),
        }
        validated_df = _validate_raw_table(
            raw_df, spec, self.data.conflicting_keys(spec), **sum_exprs
        )
        return stage_with_metrics(
            validated_df,
            "screened",
            **VALIDATION_COUNT_EXPRS,
            **_FINGERPRINT_AGGREGATES,
        )

    @shared_property
    def _screenings(self) -> dict[TableSpec, tuple[DataFrame, dict[str, Any]]]:
        # Sales occupy one thread while the small extracts run sequentially on the other.
        tasks = {
            spec: partial(self._screen, spec) for spec in self.data.extracts.present
        }
        return run_named_in_parallel(self.data.spark, tasks, at_once=2)

    @property
    def quarantines(self) -> dict[TableSpec, DataFrame]:
        return {
            spec: to_quarantine_schema(explode_rejected_rows(df), spec)
            for spec, (df, _) in self._screenings.items()
        }

    def _fingerprints(self) -> list[dict[str, Any]]:
        if not self._audited:
            return records(source_fingerprints(self.data.extracts))
        return [
            {
                "source_table": spec.name,
                **{name: metrics[name] for name in _FINGERPRINT_AGGREGATES},
            }
            for spec, (_, metrics) in self._screenings.items()
        ]

    @property
    def orphan_keys(self) -> DataFrame:
        """Keys missing from a dimension table, excluding dimensions whose extract was not delivered."""
        data = self.data
        orphans_df = joins.orphan_keys(
            data.sales, data.series, data.master, data.calendar
        )
        return orphans_df.where(
            orphans_df["missing_from"].isin(
                [spec.name for spec in data.extracts.present]
            )
        )

    def enforce_rules(self) -> None:
        """Raise on the first strict-mode violation, checking per-table rules before cross-table rules."""
        for spec, quarantine_df in self.quarantines.items():
            raise_if_quarantined(quarantine_df, spec)
        held_row = self.data.held_skus.first()
        if held_row:
            raise DataValidationError(
                "broken_series", f"days are missing from the sales of {held_row['sku']}"
            )
        first_orphan_keys = dict(
            self.orphan_keys.groupBy("missing_from").agg({"key_value": "min"}).collect()
        )
        for spec, rule in (
            (MASTER, "unknown_sku"),
            (CALENDAR, "missing_calendar_date"),
        ):
            if spec.name in first_orphan_keys:
                raise DataValidationError(
                    rule, f"{spec.name} lacks {first_orphan_keys[spec.name]}"
                )

    def _accounts(self) -> list[dict[str, Any]]:
        data = self.data
        conflict_dfs = [
            find_conflicting_versions(data.extracts.raw(spec), spec, validated_df)
            for spec, (validated_df, _) in self._screenings.items()
            if data.figures(spec)["conflicts"]
        ]
        conflict_counts = (
            dict(
                joins.union_by_name(conflict_dfs)
                .groupBy("source_table")
                .count()
                .collect()
            )
            if conflict_dfs
            else {}
        )
        return [
            build_audit_record(
                spec,
                metrics,
                conflict_counts.get(spec.name, 0),
                data.clean_row_count(spec),
            )
            for spec, (_, metrics) in self._screenings.items()
        ]

    def write_audit(self, draft: RunDraft) -> dict[str, Any]:
        """Write the ``data_quality`` document to a draft that already has the ``outputs``. Adds no manifest fields."""
        data = self.data
        extracts = self.data.extracts
        output_metrics = draft.so_far().manifest["outputs"]
        wide_metrics = output_metrics["analysis_ready"]
        latest_snapshot = data.figures(SNAPSHOTS)["latest_snapshot"]
        audit = {
            "join_rows": wide_metrics["rows"],
            "observed_skus": data.observed_skus,
            "held_skus": output_metrics["held_skus"]["rows"],
            "snapshot_unmatched_rows": (
                wide_metrics["snapshot_unmatched_rows"] if data.has(SNAPSHOTS) else None
            ),
            "latest_inventory_snapshot": latest_snapshot,
            "snapshot_age_days": latest_snapshot
            and data.end
            and (data.end - latest_snapshot).days,
            "inventory_unmatched_rows": output_metrics["inventory_unmatched"]["rows"],
            "inventory_unmatched_skus": data.unmatched_skus,
            "value_mismatch_rows": quality.find_inventory_value_mismatches(
                data.snapshots, data.master
            ).count(),
            "negative_margin_skus": data.figures(MASTER)["negative_margin_skus"],
            "revenue_mismatch_rows": wide_metrics["revenue_mismatch_rows"],
            "sales_before_launch_rows": wide_metrics["sales_before_launch_rows"],
            "missing_extracts": extracts.missing_files,
            "column_mapping": {
                spec.name: get_resolved_aliases(extracts.raw(spec))
                for spec in extracts.present
            },
            "tables": self._accounts(),
        }
        draft.write("data_quality", audit)
        return {}

    def _analysis_ready(self) -> Table:
        data = self.data
        wide_df = joins.analysis_ready(
            data.sales, data.master, data.calendar, data.snapshots, data.sorting_tasks
        )
        return Table(wide_df, quality.wide_table_quality_aggregates(wide_df))

    def outputs(self) -> Outputs:
        data = self.data
        return {
            "analysis_ready": self._analysis_ready,
            "held_skus": lambda: data.held_skus,
            "series_gaps": lambda: series.series_gaps(data.held_sales),
            "stale_series": lambda: series.stale_series(data.series, data.end),
            "orphan_keys": lambda: self.orphan_keys,
            "inventory_unmatched": lambda: data.unmatched_inventory,
            "quarantine": lambda: joins.union_by_name(self.quarantines.values()),
        }

    def lineage(self) -> dict[str, Any]:
        """Return the input lineage fields for the run manifest."""
        return {
            "as_of": self.data.end,
            "missing_extracts": self.data.extracts.missing_files,
            "source_fingerprints": self._fingerprints(),
        }


def run_ingestion(data: Dataset, output_dir: str, strict: bool = False) -> SavedRun:
    """Publish the wide sales table, excluded records and audit. Nothing is published if strict validation fails."""
    ingestion = Ingestion(data)
    if strict:
        ingestion.enforce_rules()
    return publish(
        data.spark,
        output_dir,
        ingestion.outputs(),
        ingestion.lineage,
        conclude=ingestion.write_audit,
    )
