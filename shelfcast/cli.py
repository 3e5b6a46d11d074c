"""Command-line interface with one subcommand per job. Exits with 2 on invalid input and 1 on an invalid saved run."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from shelfcast import settings
from shelfcast.errors import SavedRunError
from shelfcast.operators.cleaning import clean_rows
from shelfcast.plans import (
    ingestion,
    modelling,
    planning,
    renewal,
    review,
    verification,
)
from shelfcast.plans.backtest import run_backtest, run_cold_start_validation
from shelfcast.plans.dataset import Dataset, SalesUsage
from shelfcast.plans.forecasters import Forecaster, ModelForecaster, NaiveForecaster
from shelfcast.plans.outlook import run_interval_calibration
from shelfcast.plans.refresh import run_change_report
from shelfcast.plans.serving import ServedPlan
from shelfcast.session import build_session
from shelfcast.sources import specs
from shelfcast.sources.extracts import read_deliveries, read_table
from shelfcast.sources.runs import SavedRun, export_csv, open_run, publish
from shelfcast.sources.workspace import working_tables
from shelfcast.streaming import ledger, restatements, stock
from shelfcast.streaming.base import DEFAULT_SKU_BUCKETS, TriggerSettings

Arguments = argparse.Namespace

# Maps each streaming job name to its class and the spec of the static table it requires, if any.
_STREAMS = {
    "sales": (ledger.SalesLedger, None),
    "restated-sales": (restatements.RestatedSales, None),
    "demand-state": (restatements.DemandState, None),
    "latest-stock": (stock.LatestStock, None),
    "stock-alerts": (stock.StockAlerts, specs.POLICY_SHEET),
    "category-demand": (ledger.CategoryDemand, specs.MASTER),
    "forecast-monitor": (restatements.ForecastMonitor, specs.PLANNER_FORECASTS),
}

_OPTIONS = {
    "source": {"required": True, "help": "folder of input tables, as CSV or Parquet"},
    "output": {"required": True, "help": "folder in which runs are published"},
    "run": {"required": True, "help": "folder in which a run was published"},
    "since": {"required": True, "type": int, "help": "number of the earlier run"},
    "reports": {"help": "folder to which the run's reports are exported as CSV"},
    "strict": {
        "action": "store_true",
        "help": "fail on data that would otherwise be set aside",
    },
    "allow-partial": {
        "action": "store_true",
        "help": "go on without absent extracts other than sales",
    },
    "currency": {"help": "label for the money figures; nothing is converted"},
    "service-level": {
        "type": float,
        "default": settings.DEFAULT_SERVICE_LEVEL,
        "choices": settings.SERVICE_LEVEL_Z,
    },
    "horizon-days": {
        "type": int,
        "default": settings.HORIZON_DAYS,
        "help": "days to forecast, 1 to 366",
    },
    "folds": {
        "type": int,
        "default": settings.BACKTEST_FOLDS,
        "help": "number of backtest folds",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "first forecast day or review date; by default the latest",
    },
    "naive": {
        "action": "store_true",
        "help": "use the seasonal-naive forecast instead of the model",
    },
    "full-size-model": {
        "action": "store_true",
        "help": "600 trees instead of 30, at 20 times the passes",
    },
    "keep-models": {
        "action": "store_true",
        "help": "save the model of every origin with the run",
    },
    "model-dir": {"required": True, "help": "folder of a saved model"},
    "sku": {"required": True, "nargs": "+", "help": "product codes"},
    "requests": {
        "required": True,
        "help": "Parquet table of request_id, skus and service_level",
    },
    "views": {"required": True, "help": "Parquet table of saved dashboard filters"},
    "job": {"required": True, "choices": _STREAMS},
    "landing": {"required": True, "help": "folder in which Parquet deliveries land"},
    "static": {
        "default": ".",
        "help": "folder with the master, stock sheet or issued forecasts that a job needs",
    },
    "every-seconds": {
        "type": int,
        "help": "keep running at this interval instead of stopping when caught up",
    },
    "files-per-batch": {"type": int, "help": "most files to take in per batch"},
    "sku-buckets": {
        "type": int,
        "default": DEFAULT_SKU_BUCKETS,
        "help": "fixed when a job first starts",
    },
}


def _build_run_options(args: Arguments) -> settings.RunOptions:
    arg_values = vars(args)
    overrides = {
        field.name: arg_values[field.name]
        for field in fields(settings.RunOptions)
        if field.name in arg_values
    }
    model = (
        settings.FULL_SIZE_MODEL
        if arg_values.get("full_size_model")
        else settings.ModelSettings()
    )
    return settings.RunOptions(model=model, **overrides)


def _build_forecaster(
    spark: SparkSession,
    args: Arguments,
    *extra_specs: specs.TableSpec,
    optional: bool = False,
) -> Forecaster:
    options = _build_run_options(args)
    data = Dataset.load(
        spark, args.source, [specs.SALES, *extra_specs], optional, SalesUsage.FIGURES
    )
    return (
        NaiveForecaster(data, options)
        if vars(args).get("naive")
        else ModelForecaster(data, options)
    )


def _run_plan(spark: SparkSession, args: Arguments) -> SavedRun:
    """Publish a full planning run: forecasts, stock decisions, audits and reports."""
    return planning.run_planning(
        spark,
        args.source,
        args.output,
        args.reports,
        args.allow_partial,
        _build_run_options(args),
    )


def _run_quick_plan(spark: SparkSession, args: Arguments) -> SavedRun:
    """Publish a planning run using the seasonal-naive forecast, without fitting a model."""
    table_specs = [specs.SALES, specs.MASTER, specs.SNAPSHOTS]
    data = Dataset.load(
        spark, args.source, table_specs, args.allow_partial, SalesUsage.FIGURES
    )
    return planning.run_baseline_planning(data, args.output, _build_run_options(args))


def _run_ingest(spark: SparkSession, args: Arguments) -> SavedRun:
    """Validate the extracts and publish the analysis-ready, quarantine and audit tables."""
    data = Dataset.load(spark, args.source, allow_partial=args.allow_partial)
    return ingestion.run_ingestion(data, args.output, args.strict)


def _run_check_deliveries(spark: SparkSession, args: Arguments) -> SavedRun:
    """Validate each subfolder of CSV files against the strict ingestion rules."""
    return ingestion.run_delivery_check(
        read_deliveries(spark, args.source), args.output
    )


def _run_backtest(spark: SparkSession, args: Arguments) -> SavedRun:
    """Evaluate the forecasting methods over rolling folds."""
    return run_backtest(_build_forecaster(spark, args), args.output)


def _run_calibrate(spark: SparkSession, args: Arguments) -> SavedRun:
    """Calibrate prediction intervals on backtest errors, evaluate them, and publish them with the forecast."""
    return run_interval_calibration(
        _build_forecaster(spark, args, specs.MASTER, optional=True), args.output
    )


def _run_forecast(spark: SparkSession, args: Arguments) -> SavedRun:
    """Forecast daily demand with the model and both baselines."""
    return modelling.run_forecast(
        _build_forecaster(spark, args, specs.MASTER, optional=True),
        args.output,
        args.date,
    )


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Fit the model on sales before a cutoff date (all sales by default) and save it for `renew`."""
    forecaster = _build_forecaster(spark, args)
    fit_summary = forecaster.save_model(
        args.date or min(forecaster.data.next_origins, default=None), args.model_dir
    )
    print(
        f"Saved {fit_summary['tree_count']} trees, fitted on {fit_summary['fitted_rows']} rows, in {args.model_dir}"
    )


def _run_renew(spark: SparkSession, args: Arguments) -> SavedRun | None:
    """Forecast from the latest sales with a saved model, without retraining."""
    data = Dataset.load(
        spark, args.source, [specs.SALES, specs.MASTER], True, SalesUsage.FIGURES
    )
    origins = [args.date] if args.date else data.next_origins
    runs = renewal.refresh_forecasts(
        args.model_dir, data, origins, args.output, _build_run_options(args)
    )
    return next(iter(runs.values()), None)


def _run_cold_start(spark: SparkSession, args: Arguments) -> SavedRun:
    """Backtest past product launches, comparing forecasts from category peers and from each SKU's short history."""
    data = Dataset.load(
        spark, args.source, [specs.SALES, specs.MASTER], sales_use=SalesUsage.FIGURES
    )
    return run_cold_start_validation(data, args.output)


def _run_promotions(spark: SparkSession, args: Arguments) -> SavedRun:
    """Forecast demand under the promotion plan in the source folder."""
    promotion_plan = read_table(spark, args.source, specs.PROMOTION_PLAN)
    return modelling.run_promotion_plan(
        _build_forecaster(spark, args, specs.MASTER, optional=True),
        promotion_plan,
        args.output,
    )


def _run_review(spark: SparkSession, args: Arguments) -> SavedRun:
    """Recompute reorder and clearance decisions as of a stock snapshot date."""
    return review.run_stock_review(
        _build_forecaster(spark, args, specs.MASTER, specs.SNAPSHOTS),
        args.output,
        args.date,
    )


def _run_recommend(spark: SparkSession, args: Arguments) -> SavedRun:
    """Build a prioritised list of actions from the stock sheet in the source folder."""
    return review.run_sheet_review(
        read_table(spark, args.source, specs.POLICY_SHEET),
        args.output,
        _build_run_options(args),
    )


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Print the saved forecast and full stock recommendation for the given SKUs, one JSON line per SKU and day."""
    scores = ServedPlan.load(spark, args.run).score(args.sku, args.service_level)
    for (line,) in (
        scores.orderBy("sku", "forecast_date")
        .selectExpr("to_json(struct(*))")
        .toLocalIterator()
    ):
        print(line)


def _run_answer(spark: SparkSession, args: Arguments) -> SavedRun:
    """Serve a batch of lookup requests from a saved run."""
    return publish(
        spark,
        args.output,
        ServedPlan.load(spark, args.run).answers(spark.read.parquet(args.requests)),
    )


def _run_dashboard(spark: SparkSession, args: Arguments) -> SavedRun:
    """Publish the backing tables for every saved dashboard view of a run."""
    outputs = ServedPlan.load(spark, args.run).dashboard(spark.read.parquet(args.views))
    return publish(spark, args.output, outputs)


def _run_changes(spark: SparkSession, args: Arguments) -> SavedRun:
    """Report what changed for each SKU between the latest planning run and an earlier one."""
    return run_change_report(
        open_run(spark, args.run, args.since), open_run(spark, args.run), args.output
    )


def _run_export(spark: SparkSession, args: Arguments) -> SavedRun:
    """Export all tables from the latest run of any job as CSV."""
    return export_csv(open_run(spark, args.run), args.output)


def _run_verify(spark: SparkSession, args: Arguments) -> None:
    """Reconcile a full planning run with its sources, and fail on any mismatch."""
    checks = verification.reconcile_run(spark, args.run, args.source)
    checks.show()
    verification.require_reconciled(checks)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from a landing folder."""
    job_class, static_spec = _STREAMS[args.job]
    if job_class is stock.StockAlerts:
        job = job_class(spark, args.output, read_table(spark, args.static, static_spec))
    else:
        static_tables = (
            [clean_rows(read_table(spark, args.static, static_spec), static_spec)]
            if static_spec
            else []
        )
        job = job_class(
            spark, args.output, *static_tables, sku_buckets=args.sku_buckets
        )
    job.follow(
        args.landing, TriggerSettings(args.every_seconds, args.files_per_batch)
    ).awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], SavedRun | None], str]
] = {
    "plan": (
        _run_plan,
        "source output reports strict allow-partial currency service-level full-size-model keep-models",
    ),
    "quick-plan": (
        _run_quick_plan,
        "source output strict allow-partial currency service-level",
    ),
    "ingest": (_run_ingest, "source output strict allow-partial"),
    "check-deliveries": (_run_check_deliveries, "source output"),
    "backtest": (
        _run_backtest,
        "source output strict horizon-days folds naive full-size-model",
    ),
    "calibrate": (_run_calibrate, "source output naive full-size-model"),
    "forecast": (
        _run_forecast,
        "source output strict date horizon-days full-size-model",
    ),
    "train": (_run_train, "source model-dir date full-size-model"),
    "renew": (_run_renew, "source model-dir output strict date"),
    "cold-start": (_run_cold_start, "source output"),
    "promotions": (
        _run_promotions,
        "source output strict horizon-days full-size-model",
    ),
    "review": (
        _run_review,
        "source output strict date service-level naive full-size-model",
    ),
    "recommend": (_run_recommend, "source output strict service-level"),
    "score": (_run_score, "run sku service-level"),
    "answer": (_run_answer, "run requests output"),
    "dashboard": (_run_dashboard, "run views output"),
    "changes": (_run_changes, "run since output"),
    "export": (_run_export, "run output"),
    "verify": (_run_verify, "run source"),
    "stream": (
        _stream,
        "job landing output static every-seconds files-per-batch sku-buckets",
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand and stock planning on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, not where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Arguments) -> int:
    """Run a parsed command in the given Spark session and return its exit code."""
    try:
        with working_tables(spark):
            run = args.handler(spark, args)
    except ValueError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1 if isinstance(error, SavedRunError) else 2
    if run:
        print(f"Published run {run.manifest['run_no']} in {run.path('')}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    spark = build_session(args.local_cores)
    try:
        return execute(spark, args)
    finally:
        spark.stop()
