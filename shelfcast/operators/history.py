"""Aggregate each SKU's sales before an *origin*, the first forecast day, into a small fixed-size state.

The origin is a column, so backtest folds, stock replays and the final forecast share one pass over the sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.dates import in_trailing_window
from shelfcast.functions.literals import any_of, day, date_array, exprs, case_when
from shelfcast.operators.joins import join_group_totals, union_by_name
from shelfcast.operators.series import history_days, collect_ordered_units
from shelfcast.settings import (
    CATEGORY_FALLBACK,
    MIN_HISTORY_DAYS,
    OWN_HISTORY_FALLBACK,
    RECENT_DAYS,
    UNSUPPORTED,
    WEEK_DAYS,
)


def filter_lookback_sales(
    sales: DataFrame, origins: Sequence[date], days: int
) -> DataFrame:
    """Keep sales in the lookback window before any origin, using a predicate that is pushed down to the scan."""
    return sales.where(
        any_of(
            in_trailing_window("sale_date", f"date_sub({day(o)}, 1)", days)
            for o in origins
        )
    )


def _with_trailing_history(
    sku_origins: DataFrame, sales: DataFrame, origins: Sequence[date], days: int
) -> DataFrame:
    """Join each distinct ``(sku, origin)`` row to its sales in the ``days`` days before the origin.

    ``trailing_units`` is ordered oldest first. Rows with no sales in the window are dropped. Sales are aggregated
    before the join, so days in the same partition are shuffled as one row.
    """
    trailing_sales = (
        filter_lookback_sales(sales, origins, days)
        .selectExpr("*", f"explode({date_array(origins)}) AS origin")
        .selectExpr("*", f"datediff(sale_date, origin) + {days} AS place")
        .where(f"place BETWEEN 0 AND {days - 1}")
        .groupBy("sku", "origin")
        .agg(
            *exprs(
                f"{collect_ordered_units('place', days)} AS trailing_units",
                "avg(units_sold) AS trailing_mean",
                "max_by(price, sale_date) AS last_price",
            )
        )
    )
    return sku_origins.join(trailing_sales, ["sku", "origin"]).selectExpr(
        "origin", "* EXCEPT (origin)"
    )


def _candidates(
    series: DataFrame, master: DataFrame | None, origins: Sequence[date]
) -> DataFrame:
    """Return, per origin, the SKUs that are not excluded from the panel and have history or a product record."""
    if master is None:
        skus = series.selectExpr("*", "string(NULL) AS category")
    else:
        skus = series.join(master.select("sku", "category"), "sku", "full")
    return (
        skus.where("in_panel IS NOT FALSE")
        .selectExpr("*", f"explode({date_array(origins)}) AS origin")
        .selectExpr(
            "origin",
            "sku",
            "category",
            f"{history_days('origin')} AS history_days",
            "total_revenue",
        )
        .where("history_days > 0 OR category IS NOT NULL")
    )


def _with_support_flag(candidates: DataFrame) -> DataFrame:
    active_categories = candidates.where("history_days > 0").selectExpr(
        "origin", "category", "true AS has_peers"
    )
    return join_group_totals(
        candidates, active_categories.distinct(), ["origin", "category"]
    ).selectExpr(
        "* EXCEPT (has_peers)", "history_days > 0 OR has_peers IS TRUE AS supported"
    )


def select_forecastable_skus(
    series: DataFrame, master: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Return SKUs with sales history, plus new SKUs whose category has sales history."""
    return (
        _with_support_flag(_candidates(series, master, origins))
        .where("supported")
        .drop("supported")
    )


def unsupported_skus(
    series: DataFrame, master: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Return SKUs that cannot be forecast because they have neither history nor category peers."""
    unsupported = _with_support_flag(_candidates(series, master, origins)).where(
        "NOT supported"
    )
    return unsupported.select("origin", "sku", "category")


def with_peer_stats(skus: DataFrame, active_skus: DataFrame) -> DataFrame:
    """Add the count of each SKU's category peers in ``active_skus`` per origin, and the sum of their trailing means.

    Category totals are bucketed by order of magnitude, and a SKU's mean is subtracted only from its own bucket.
    Subtracting a very large mean from a single grand total would lose the small ones to floating-point rounding.
    """
    group_keys = ["origin", "category"]
    magnitude_expr = "floor(log(256, trailing_mean))"
    category_totals = (
        active_skus.groupBy(*exprs(*group_keys, f"{magnitude_expr} AS magnitude"))
        .agg(*exprs("count(*) AS members", "sum(trailing_mean) AS total"))
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(members) AS members",
                "sort_array(collect_list(struct(magnitude, total))) AS totals",
            )
        )
    )
    peer_subtotal = (
        f"part.total - IF(part.magnitude = {magnitude_expr}, trailing_mean, 0)"
    )
    return join_group_totals(skus, category_totals, group_keys).selectExpr(
        "* EXCEPT (members, totals)",
        "coalesce(members - int(history_days > 0), 0) AS peer_count",
        f"aggregate(totals, 0D, (so_far, part) -> so_far + ({peer_subtotal})) AS peer_total",
    )


def build_sku_histories(
    sales: DataFrame,
    series: DataFrame,
    master: DataFrame | None,
    origins: Sequence[date],
) -> DataFrame:
    """Return recent sales and a constant fallback demand for sparse history, per origin and candidate SKU.

    The fallback is the mean of the *other* SKUs in the category. It is computed by subtracting the SKU from the
    category totals, so the cost per SKU does not grow with category size. Without ``master`` there are no peers.
    """
    origins = sorted(set(origins))
    candidates = _candidates(series, master, origins).drop("total_revenue")
    active_skus = _with_trailing_history(
        candidates.where("history_days > 0"), sales, origins, RECENT_DAYS
    )
    if master is None:
        peer_stats = active_skus.selectExpr("*", "0L AS peer_count", "0D AS peer_total")
    else:
        peer_stats = with_peer_stats(
            union_by_name([active_skus, candidates.where("history_days = 0")]),
            active_skus,
        )
    fallback_conditions = {
        CATEGORY_FALLBACK: "peer_count > 0",
        OWN_HISTORY_FALLBACK: "history_days > 0",
    }
    return peer_stats.selectExpr(
        "* EXCEPT (peer_total)",
        "coalesce(try_divide(peer_total, peer_count), trailing_mean) AS fallback_units",
        f"{case_when(fallback_conditions, UNSUPPORTED)} AS fallback_method",
    )


def compute_sparse_fallback(histories: DataFrame) -> DataFrame:
    """Return the constant fallback forecast for each SKU with too little history for the model."""
    return histories.where(f"history_days < {MIN_HISTORY_DAYS}").selectExpr(
        "origin",
        "sku",
        "category",
        "history_days",
        "peer_count",
        "fallback_units",
        "fallback_method AS method",
    )


def build_origin_state(histories: DataFrame) -> DataFrame:
    """Build the forecast input state: four weeks of units, left-padded with the fallback, and the baselines."""

    def padding_expr(days: str | int) -> str:
        return f"array_repeat(fallback_units, int({days}))"

    missing_days = f"greatest({RECENT_DAYS} - history_days, 0)"
    last_week = f"slice(trailing_units, -{WEEK_DAYS}, {WEEK_DAYS})"
    return histories.where("history_days > 0 OR peer_count > 0").selectExpr(
        "origin",
        "sku",
        "category",
        "history_days",
        "coalesce(last_price, 0) AS last_price",
        f"concat({padding_expr(missing_days)}, coalesce(trailing_units, array())) AS recent_units",
        f"IF(history_days >= {WEEK_DAYS}, {last_week}, {padding_expr(WEEK_DAYS)}) AS naive_week",
        "coalesce(trailing_mean, fallback_units) AS moving_average",
        "fallback_units",
        "fallback_method",
    )
