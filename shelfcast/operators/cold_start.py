"""Cold-start backtests on past launches, comparing peer-based forecasts with those from a product's own short history.

A *launch* is a panel SKU whose first date is after the panel start. It is forecast on its first day and then weekly,
until it has enough history for the model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.literals import day, exprs
from shelfcast.functions.numbers import percent
from shelfcast.operators.history import with_peer_stats
from shelfcast.settings import HORIZON_DAYS, MIN_HISTORY_DAYS, RECENT_DAYS, WEEK_DAYS

_HISTORY_WINDOW = "PARTITION BY sku ORDER BY origin"


def _with_recent_means(df: DataFrame) -> DataFrame:
    """Add the trailing mean over up to four prior weeks. Uses lagged weekly sums, as Spark recomputes every frame."""
    last_week_expr = f"sum(units_sold) OVER ({_HISTORY_WINDOW} ROWS BETWEEN {WEEK_DAYS} PRECEDING AND 1 PRECEDING) AS last_week"
    weekly_sums = (
        f"coalesce(lag(last_week, {offset}) OVER ({_HISTORY_WINDOW}), 0)"
        for offset in range(0, RECENT_DAYS, WEEK_DAYS)
    )
    mean_expr = f"try_divide({' + '.join(weekly_sums)}, least(history_days, {RECENT_DAYS})) AS trailing_mean"
    return df.selectExpr("*", last_week_expr).selectExpr(
        "* EXCEPT (last_week)", mean_expr
    )


def launch_replays(
    sales: DataFrame,
    series: DataFrame,
    master: DataFrame,
    panel_start: date | None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return peer forecast, own forecast and actual units for each launch and origin with ``horizon`` days of actuals.

    Peers are aggregated once per category and day and the launch's own contribution is subtracted, so the cost does
    not grow with the number of launches in a category.
    """
    panel_skus = series.where("in_panel").join(
        master.select("sku", "category"), "sku", "left"
    )
    panel = sales.join(panel_skus, "sku").selectExpr(
        "sku",
        "category",
        "units_sold",
        "sale_date AS origin",
        "datediff(sale_date, first_date) AS history_days",
        f"first_date > {day(panel_start)} AS is_launch",
        f"datediff(last_date, sale_date) + 1 >= {horizon} AS has_outcome",
    )
    peers = _with_recent_means(
        panel.where("category IS NOT NULL AND has_outcome")
    ).where("history_days > 0")
    launches = (
        _with_recent_means(
            panel.where(f"is_launch AND history_days < {MIN_HISTORY_DAYS + horizon}")
        )
        .selectExpr(
            "*",
            f"sum(units_sold) OVER ({_HISTORY_WINDOW} ROWS BETWEEN CURRENT ROW AND {horizon - 1} FOLLOWING) AS sold",
        )
        .where(
            f"has_outcome AND history_days < {MIN_HISTORY_DAYS} AND history_days % {WEEK_DAYS} = 0"
        )
    )
    return with_peer_stats(launches, peers).selectExpr(
        "sku",
        "history_days",
        "origin",
        "category",
        "peer_count",
        f"{horizon} * try_divide(peer_total, peer_count) AS peer_units",
        f"{horizon} * trailing_mean AS own_units",
        "sold AS actual_units",
    )


def fallback_accuracy(backtests: DataFrame) -> DataFrame:
    """Compute WAPE and bias of the peer and own forecasts per category and history length, over rows that have both."""
    metric_exprs = (
        f"{percent(f'sum({error_expr})', 'sum(actual_units)')} AS {source}_{metric}_pct"
        for source in ("peer", "own")
        for metric, error_expr in (
            ("wape", f"abs({source}_units - actual_units)"),
            ("bias", f"{source}_units - actual_units"),
        )
    )
    comparable = backtests.where("peer_units IS NOT NULL AND own_units IS NOT NULL")
    return comparable.groupBy("category", "history_days").agg(
        *exprs("count(*) AS launches", *metric_exprs)
    )
