"""Serve SKU lookups and dashboard queries from a published planning run.

Validating the served tables requires a full scan, so it runs once at publish time. The manifest stores the results
with a fingerprint of the tables' files (names, sizes and modification times). While the fingerprint matches, loading
only lists the files. After any change, including a copy, every load reruns the full validation. Like the source
fingerprints, this detects accidental changes but does not protect against tampering.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_named_in_parallel
from shelfcast.errors import DataValidationError, SavedRunError
from shelfcast.functions.literals import day, double, string, string_array
from shelfcast.operators import analytics, lineage, policy, reconcile, serving
from shelfcast.settings import DEFAULT_SERVICE_LEVEL, check_service_level
from shelfcast.sources.runs import (
    SKU_BUCKET,
    CsvExport,
    Outputs,
    SavedRun,
    open_run,
    sku_bucket,
)
from shelfcast.sources.workspace import stage

_SERVED_COLUMNS = {
    "forecasts": (
        "origin",
        "sku",
        "forecast_date",
        "row_type",
        "actual",
        "forecast",
        "baseline",
        "lower",
        "upper",
    ),
    "weekly_forecasts": ("origin", "sku", "week", "forecast", "lower", "upper"),
    "sku_inputs": (
        *policy.POLICY_INPUTS,
        "category",
        "abc_class",
        "hist_revenue",
        "forecast_56d_units",
        "inventory_available",
        "snapshot_date",
    ),
    "model_metrics": ("model", "scale", "wape_pct"),
}


def _compute_files_fingerprint(run: SavedRun) -> list[int | str]:
    return list(
        lineage.compute_table_fingerprint(
            run.listing(_SERVED_COLUMNS), "files"
        ).first()[1:]
    )


def _load_and_validate_tables(
    run: SavedRun,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Load the served tables, validate their schemas, and return them with a count of each defect type."""
    tables = run_named_in_parallel(
        run.spark, {name: partial(run.table, name) for name in _SERVED_COLUMNS}
    )
    for name, table in tables.items():
        missing_columns = sorted(set(_SERVED_COLUMNS[name]) - set(table.columns))
        if missing_columns:
            raise SavedRunError(f"Table {name} lacks {', '.join(missing_columns)}")
    if dict(tables["sku_inputs"].dtypes)["inventory_available"] != "boolean":
        raise SavedRunError("inventory_available is not a boolean column")
    return tables, reconcile.count_table_defects(
        tables["forecasts"], tables["sku_inputs"]
    )


def compute_load_checks(run: SavedRun) -> dict[str, Any]:
    """Compute the manifest's ``load_checks``. Files are fingerprinted first, so a mid-scan change causes a mismatch."""
    fingerprint, (tables, defects) = _compute_files_fingerprint(
        run
    ), _load_and_validate_tables(run)
    schemas = {name: table.schema.toDDL() for name, table in tables.items()}
    return {"files": fingerprint, "defects": defects, "schemas": schemas}


class ServedPlan:
    """A model or baseline planning run that has passed load-time validation.

    A run with no SKUs is rejected unless ``allow_empty`` is set.
    """

    def __init__(self, run: SavedRun, allow_empty: bool = False):
        self.run = run
        load_checks = run.manifest.get("load_checks")
        self.is_unchanged = bool(load_checks) and load_checks[
            "files"
        ] == _compute_files_fingerprint(run)
        # Rows are only guaranteed to be in the correct bucket if the files are unchanged since publishing.
        self._buckets = (
            run.manifest["outputs"]["forecasts"]["sku_buckets"]
            if self.is_unchanged
            else 1
        )
        self._tables, defects = (
            self._as_sealed(load_checks)
            if self.is_unchanged
            else _load_and_validate_tables(run)
        )
        self.forecasts, self.weekly_forecasts, self.sku_inputs, self.metrics = map(
            self._table, _SERVED_COLUMNS
        )

        failed_checks = {name for name, count in defects.items() if count}
        if failed_checks - ({"empty_table"} if allow_empty else set()):
            raise SavedRunError(
                f"The run in {run.root} fails {', '.join(sorted(failed_checks))}"
            )

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> ServedPlan:
        return cls(open_run(spark, run_dir))

    def _as_sealed(
        self, checks: Mapping[str, Any]
    ) -> tuple[dict[str, DataFrame], dict[str, int]]:
        run = self.run
        tables = {
            name: run.spark.read.schema(ddl).parquet(run.path(name))
            for name, ddl in checks["schemas"].items()
        }
        return tables, checks["defects"]

    def _table(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Return a served table. If it is bucketed, ``buckets`` prunes partitions so Spark skips all other files."""
        table = self._tables[name]
        if buckets is not None and SKU_BUCKET in table.columns:
            table = table.where(table[SKU_BUCKET].isin(sorted(buckets)))
        return table.drop(SKU_BUCKET)

    def _buckets_of(self, skus: DataFrame) -> set[int]:
        return {
            bucket
            for (bucket,) in skus.selectExpr(sku_bucket(self._buckets))
            .distinct()
            .collect()
        }

    def _date(self, field: str) -> date | None:
        iso_date = self.run.manifest[field]
        return iso_date and date.fromisoformat(iso_date)

    def _cutoffs(self) -> list[str]:
        return [
            f"{day(self._date('as_of'))} AS as_of",
            f"{day(self._date('inventory_as_of'))} AS risk_as_of",
        ]

    def _disclosures(self, requested: DataFrame, sku_inputs: DataFrame) -> DataFrame:
        currency = self.run.manifest["currency"]
        return serving.compute_risk_coverage(requested, sku_inputs).selectExpr(
            "request_id",
            f"string({string(currency) if currency else 'NULL'}) AS currency",
            *self._cutoffs(),
            f"{string(self.run.manifest['inventory_scope'])} AS risk_scope",
            "* EXCEPT (request_id)",
        )

    def score(
        self, skus: Sequence[str], service_level: float = DEFAULT_SERVICE_LEVEL
    ) -> DataFrame:
        """Return daily forecasts for a list of SKUs, joined with each SKU's full recommendation and ``disclosures``.

        A SKU without a stock decision has null recommendation columns and is listed in ``unavailable_risk_skus``.
        An invalid list or an unknown SKU raises ``DataValidationError``.
        """
        if not isinstance(skus, (list, tuple)) or not all(
            isinstance(sku, str) for sku in skus
        ):
            raise DataValidationError("bad_list", "expected a list of SKUs")
        check_service_level(service_level)
        request = self.run.spark.range(1, numPartitions=1).selectExpr(
            "id AS request_id",
            f"{string_array(skus)} AS skus",
            f"{double(service_level)} AS service_level",
        )
        requested = serving.requested_skus(request)
        # Collects only the caller's normalised SKU list. Pushed down as a filter, it skips most pages in each bucket.
        bucket_by_sku = dict(
            requested.selectExpr("sku", sku_bucket(self._buckets)).collect()
        )
        tables = (
            self._table(name, set(bucket_by_sku.values()))
            for name in ("sku_inputs", "forecasts")
        )
        inputs, forecasts = (
            table.where(table["sku"].isin(list(bucket_by_sku))) for table in tables
        )
        validation = serving.validate_requests(requested, inputs).first()
        if validation["verdict"] != serving.ACCEPTED:
            raise DataValidationError(
                validation["verdict"], f"cannot score {list(skus)}"
            )
        with_risk_flag = requested.join(
            inputs.selectExpr("sku", "inventory_available AS risk_available"), "sku"
        )
        sku_results = with_risk_flag.join(
            serving.recommend_skus(requested, inputs), requested.columns, "left"
        )
        sku_results = sku_results.join(
            self._disclosures(requested, inputs), "request_id"
        ).drop("request_id")
        return serving.select_future_forecasts(forecasts).join(sku_results, "sku")

    def _accepted_and_refused(
        self, requests: DataFrame
    ) -> tuple[DataFrame, DataFrame, set[int]]:
        """Return the accepted requests' SKUs, the rejected requests' verdicts and the buckets of all requested SKUs."""
        requested = stage(serving.requested_skus(requests), "requested")
        buckets = self._buckets_of(requested)
        validation_results = serving.validate_requests(
            requested, self._table("sku_inputs", buckets)
        )
        rejected = stage(
            validation_results.where(f"verdict != {string(serving.ACCEPTED)}"),
            "refused",
        )
        return requested.join(rejected, "request_id", "left_anti"), rejected, buckets

    def answers(self, requests: DataFrame) -> dict[str, DataFrame]:
        """Score a table of requests, returning daily ``scores``, full ``recommendations`` and ``refused_requests``."""
        accepted, rejected, buckets = self._accepted_and_refused(requests)
        inputs = self._table("sku_inputs", buckets)
        forecasts = self._table("forecasts", buckets)
        return {
            "scores": serving.score_skus(accepted, inputs, forecasts).selectExpr(
                "*", *self._cutoffs()
            ),
            "recommendations": serving.recommend_skus(accepted, inputs),
            "refused_requests": rejected,
        }

    def disclosures(self, requests: DataFrame) -> DataFrame:
        """Return each accepted request's metadata: currency, cutoff dates, risk scope and SKUs without risk data."""
        return self._disclosures(
            self._accepted_and_refused(requests)[0], self.sku_inputs
        )

    def drilldown(self, requests: DataFrame) -> DataFrame:
        """Return the time series of every known SKU in any request, whether accepted or rejected."""
        # Stage the SKU list so Spark knows it is small and can select the matching rows without a shuffle.
        requested = stage(
            serving.requested_skus(requests).select("sku").distinct(), "requested"
        )
        buckets = self._buckets_of(requested)
        daily = self._table("forecasts", buckets)
        weekly = self._table("weekly_forecasts", buckets)
        return serving.build_sku_drilldown(requested, daily, weekly)

    def filter_choices(self) -> DataFrame:
        return serving.filter_choices(self.sku_inputs)

    def _decisions(self, views: DataFrame) -> DataFrame:
        return serving.compute_view_decisions(
            serving.filter_valid_views(views), self.sku_inputs
        )

    def planning_view(self, views: DataFrame) -> DataFrame:
        return serving.planning_view(self._decisions(views))

    def planning_kpis(self, views: DataFrame) -> DataFrame:
        return serving.planning_kpis(
            serving.filter_valid_views(views), self._decisions(views)
        )

    def stock_positions(self, views: DataFrame) -> DataFrame:
        return serving.stock_positions(self._decisions(views))

    def action_list(self, views: DataFrame) -> DataFrame:
        return serving.action_list(self._decisions(views))

    def segment_insights(
        self, views: DataFrame, sales: DataFrame | None = None
    ) -> DataFrame:
        """Compute demand analytics per view. A full run includes its sales; for a baseline run, pass clean sales."""
        sales = self.run.table("analysis_ready") if sales is None else sales
        view_skus = stage(self._decisions(views).select("view_id", "sku"), "members")
        return analytics.segment_insights(sales, view_skus, self._date("as_of"))

    def dashboard(self, views: DataFrame) -> Outputs:
        """Return all dashboard outputs for the given views, ready to publish."""
        outputs = {
            "filter_choices": self.filter_choices,
            "planning_view": lambda: self.planning_view(views),
            "planning_kpis": lambda: self.planning_kpis(views),
            "stock_positions": lambda: self.stock_positions(views),
            "action_list": lambda: build_action_list_export(self.action_list(views)),
        }
        if "analysis_ready" in self.run.manifest["outputs"]:
            outputs["segment_insights"] = lambda: self.segment_insights(views)
        return outputs


def build_action_list_export(actions: DataFrame) -> CsvExport:
    """Build a CSV export of ``action_list`` with one directory per view and part files in rank order."""
    return CsvExport(actions.orderBy("view_id", "action_rank"), split_by=("view_id",))
