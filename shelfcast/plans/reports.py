"""Report tables and metrics for the data-quality memo and the executive summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.concurrency import shared_property
from shelfcast.functions.literals import exprs, string
from shelfcast.operators import analytics, cleaning, joins, policy, series, stock
from shelfcast.plans.dataset import Dataset
from shelfcast.settings import BOOSTED_TREES, SEASONAL_NAIVE
from shelfcast.sources.runs import CsvExport, Outputs, SavedRun, publish
from shelfcast.sources.specs import SALES
from shelfcast.sources.workspace import stage

HEADLINE_SKUS = 5
URGENT_ACTIONS = 10

# Report name -> (source table, filter condition, sort column).
_REPORTS = {
    "top_movers": ("top_movers", "true", "mover_rank"),
    "dead_stock_candidates": ("dead_stock", "is_dead", "sku"),
    "holiday_summary": ("holiday_summary", "true", "label"),
    "promotion_event_summary": ("promotion_event_summary", "true", "label"),
    "urgent_actions": (
        "recommendations",
        f"action_rank <= {URGENT_ACTIONS}",
        "action_rank",
    ),
    "daily_series": ("daily_totals", "true", "sale_date"),
    "weekday_series": ("seasonal_profiles", "profile = 'weekday'", "period_no"),
    "monthly_series": ("seasonal_profiles", "profile = 'month'", "period_no"),
}


def split_calendar_reports(summary_df: DataFrame) -> Outputs:
    """Split the result of ``summarize_calendar_events`` into holiday and promotion event tables."""
    return {
        "holiday_summary": summary_df.where("summary = 'holiday'"),
        "promotion_event_summary": summary_df.where("summary = 'event'"),
    }


class SalesReports:
    """Builds a run's descriptive analytics tables, none of which depend on a forecast."""

    def __init__(self, data: Dataset):
        self.data = data

    @shared_property
    def _days(self) -> DataFrame:
        return stage(analytics.aggregate_daily_demand(self.data.sales), "days")

    @shared_property
    def _calendar_reports(self) -> Outputs:
        return split_calendar_reports(
            analytics.summarize_calendar_events(self._days, self.data.calendar)
        )

    def dead_stock(self) -> DataFrame:
        data = self.data
        return stock.dead_stock(
            data.sales,
            data.series,
            data.master,
            data.eligible,
            data.review_date or data.end,
        )

    def outputs(self) -> Outputs:
        return {
            "top_movers": lambda: analytics.top_movers(self.data.sales, self.data.end),
            "dead_stock": self.dead_stock,
            "daily_totals": lambda: analytics.daily_totals(self._days),
            "seasonal_profiles": lambda: analytics.seasonal_profiles(self._days),
            "trend_and_lifts": lambda: analytics.trend_and_lifts(
                self._days, self.data.end
            ),
            "holiday_summary": lambda: self._calendar_reports["holiday_summary"],
            "promotion_event_summary": lambda: self._calendar_reports[
                "promotion_event_summary"
            ],
        }


class SalesRefresh:
    """Lightweight refresh between planning runs that publishes clean sales and the top movers derived from them."""

    def __init__(self, raw_sales_df: DataFrame):
        self._raw = raw_sales_df

    @shared_property
    def _sales(self) -> DataFrame:
        return cleaning.clean_rows(self._raw, SALES)

    @shared_property
    def _details(self) -> dict:
        return {"as_of": series.get_latest_date(self._sales)}

    def outputs(self) -> Outputs:
        return {
            "clean_sales": lambda: self._sales,
            "top_movers": lambda: analytics.top_movers(
                self._sales, self._details["as_of"]
            ),
        }

    def publish(self, output_dir: str, run_no: int | None = None) -> SavedRun:
        return publish(
            self._raw.sparkSession,
            output_dir,
            self.outputs(),
            lambda: self._details,
            run_no,
        )


def executive_summary(run: SavedRun) -> DataFrame:
    """Return a single row of headline metrics from the published tables of a full planning run."""

    def weekly_metric_expr(metric: str, condition: str) -> str:
        return f"max(IF(scale = 'weekly' AND {condition}, {metric}, NULL))"

    is_model = f"model = {string(BOOSTED_TREES)}"
    audit_df = run.document_frame(
        "data_quality",
        "join_rows BIGINT, observed_skus BIGINT, negative_margin_skus BIGINT, sales_before_launch_rows BIGINT",
    )
    top_movers_df = run.table("top_movers").where(f"mover_rank <= {HEADLINE_SKUS}")
    return joins.combine_single_row_frames(
        run.manifest_frame("as_of DATE, inventory_as_of DATE"),
        audit_df,
        run.table("trend_and_lifts").select("trend_pct"),
        top_movers_df.selectExpr(
            "array_join(sort_array(collect_list(struct(mover_rank, sku))).sku, ',') AS top_skus"
        ),
        run.table("dead_stock").selectExpr("count_if(is_dead) AS dead_stock_skus"),
        run.table("model_metrics").selectExpr(
            f"{weekly_metric_expr('model', 'selected')} AS best_model",
            f"{weekly_metric_expr('wape_pct', f'model = {string(SEASONAL_NAIVE)}')} AS naive_wape_pct",
            f"{weekly_metric_expr('wape_pct', is_model)} AS model_wape_pct",
            f"{weekly_metric_expr('bias_pct', is_model)} AS model_bias_pct",
        ),
        run.table("recommendations").selectExpr(*policy.decision_aggregates()),
    ).selectExpr(
        "as_of",
        "inventory_as_of AS stock_date",
        "join_rows AS sales_rows",
        "observed_skus",
        "trend_pct",
        "top_skus",
        "negative_margin_skus",
        "sales_before_launch_rows",
        "dead_stock_skus",
        "best_model",
        "naive_wape_pct",
        "model_wape_pct",
        "model_bias_pct",
        "skus AS scored_skus",
        *policy.EXPOSURES,
    )


def build_fit_lineage(run: SavedRun) -> DataFrame:
    """Summarize results per stage and origin with the model fit that produced them. Requires saved models."""
    future_df = run.table("forecasts").where("row_type = 'future'")
    stage_dfs = {
        "fold": run.table("backtest_predictions").selectExpr(
            "origin", "model_forecast AS units"
        ),
        "final": future_df.selectExpr("origin", "model_forecast AS units"),
        "review": run.table("recommendations").selectExpr(
            "snapshot_date AS origin", "demand_60d AS units"
        ),
        "proxy": run.table("risk_proxy_predictions").selectExpr(
            "snapshot_date AS origin"
        ),
    }
    results_df = joins.union_by_name(
        df.selectExpr("*", f"{string(name)} AS stage") for name, df in stage_dfs.items()
    )
    fit_schema = "origin DATE, fitted_rows BIGINT, fitted_max_date DATE, tree_count INT"
    fits_df = run.manifest_frame(f"models ARRAY<STRUCT<{fit_schema}>>").selectExpr(
        "inline(models)"
    )
    rmse_exprs = (
        f"max(IF(model = {string(method)}, rmse, NULL)) AS {name}"
        for name, method in (
            ("model_rmse", BOOSTED_TREES),
            ("naive_rmse", SEASONAL_NAIVE),
        )
    )
    folds_df = (
        run.table("fold_metrics")
        .where("scale = 'daily'")
        .groupBy("origin")
        .agg(*exprs("'fold' AS stage", *rmse_exprs))
    )
    return (
        results_df.groupBy("stage", "origin")
        .agg(*exprs("count(*) AS result_rows", "sum(units) AS model_units"))
        .join(fits_df, "origin", "left")
        .join(folds_df, ["stage", "origin"], "left")
        .selectExpr(
            "stage",
            "origin",
            "result_rows",
            "fitted_rows",
            "fitted_max_date AS last_fitted_date",
            "tree_count",
            "model_units",
            "model_rmse",
            "naive_rmse",
        )
    )


def publish_reports(run: SavedRun, report_dir: str) -> SavedRun:
    """Export a full planning run's summary and report tables as CSV. Row order is preserved across part files."""

    def build_csv_export(table_name: str, condition: str, sort_col: str) -> CsvExport:
        return CsvExport(run.table(table_name).where(condition).orderBy(sort_col))

    outputs = {
        name: partial(build_csv_export, *report_spec)
        for name, report_spec in _REPORTS.items()
    }
    outputs["executive_summary"] = lambda: CsvExport(executive_summary(run))
    metadata = {
        "planning_run_no": run.manifest["run_no"],
        "currency": run.manifest["currency"],
    }
    return publish(run.spark, report_dir, outputs, lambda: metadata)
