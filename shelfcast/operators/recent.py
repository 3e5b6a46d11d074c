"""Clean the most recent weeks of sales without cleaning, shuffling or writing the earlier history.

The last date with *clean* sales is only known after cleaning, since every row of a recent date may be invalid or
have a key conflict. Rows with different dates are independent, however, so the latest dates are cleaned first,
with a buffer, and earlier dates are processed only if that does not cover the requested window.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfcast.functions.literals import day, identifier
from shelfcast.operators import cleaning
from shelfcast.sources.specs import SALES
from shelfcast.sources.workspace import stage_with_metrics

_BUFFER_DATES = 7


def _parse_sale_date(raw: DataFrame) -> str:
    [field] = (field for field in SALES.fields if field.name == "sale_date")
    return cleaning.parse_value(field, field.name, dict(raw.dtypes)[field.name])


def _get_latest_dates(raw: DataFrame, limit: int) -> list[date]:
    """Return the latest distinct sale dates, newest first. Reads one column and parses each distinct value once."""
    dates = (
        raw.select("sale_date")
        .distinct()
        .selectExpr(f"{_parse_sale_date(raw)} AS sale_date")
        .distinct()
    )
    return [
        sale_date
        for (sale_date,) in dates.orderBy(desc("sale_date")).limit(limit).collect()
        if sale_date
    ]


def _clean_date_range(
    raw: DataFrame, start_date: date | None, end_date: date | None
) -> tuple[DataFrame, date | None]:
    # Parse behind a generator so that predicate pushdown does not inline the parsing into both comparisons.
    passthrough_cols = {name: identifier(name) for name in raw.columns}
    with_date = cleaning.project_with_pushdown_barrier(
        raw, {"_date": _parse_sale_date(raw)}, passthrough_cols
    )
    in_range = with_date.where(
        f"_date BETWEEN {day(start_date)} AND {day(end_date)}"
    ).drop("_date")
    sales, metrics = stage_with_metrics(
        cleaning.clean_rows_without_text(in_range, SALES),
        "recent-sales",
        end="max(sale_date)",
    )
    return sales, metrics["end"]


def stage_recent_clean_sales(
    raw: DataFrame, days: int
) -> tuple[DataFrame, date | None]:
    """Stage clean sales covering the ``days`` days up to the last clean sale date. Return the table and that date."""
    offset, batch_size = 0, days + _BUFFER_DATES
    while True:
        dates = _get_latest_dates(raw, offset + batch_size)[offset:]
        sales, end_date = _clean_date_range(
            raw, min(dates, default=None), max(dates, default=None)
        )
        if (
            len(dates) < batch_size
            or end_date
            and (end_date - dates[-1]).days + 1 >= days
        ):
            return sales, end_date
        if end_date:
            return _clean_date_range(
                raw,
                end_date - min(timedelta(days=days - 1), end_date - date.min),
                end_date,
            )
        offset = offset + batch_size
        batch_size = 2 * batch_size
