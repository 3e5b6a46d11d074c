"""Compare a refreshed plan with the previous one."""

from __future__ import annotations

from shelfcast.operators import changes
from shelfcast.sources.runs import SavedRun, publish


def run_change_report(
    previous_run: SavedRun, current_run: SavedRun, output_dir: str
) -> SavedRun:
    """Compare the stored tables of any two planning runs, model or baseline, and publish ``plan_changes``."""
    revisions_df = changes.compute_forecast_revisions(
        previous_run.table("forecasts"), current_run.table("forecasts")
    )
    report_df = changes.plan_changes(
        previous_run.table("sku_inputs"), current_run.table("sku_inputs"), revisions_df
    )
    metadata = {
        role: {
            "root": run.root,
            "run_no": run.manifest["run_no"],
            "as_of": run.manifest["as_of"],
        }
        for role, run in (("previous_run", previous_run), ("current_run", current_run))
    }
    return publish(
        current_run.spark, output_dir, {"plan_changes": report_df}, lambda: metadata
    )
