"""Convert Python values to SQL literals, and SQL strings to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns for methods that, unlike ``selectExpr``, do not accept SQL expressions."""
    return [expr(expression) for expression in expressions]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimiser knows is empty. ``createDataFrame([])`` would launch Python tasks instead."""
    return (
        spark.range(1)
        .where("false")
        .selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS row")
        .select("row.*")
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a double literal. Without the ``D`` suffix, Spark would parse ``1.96`` as a decimal."""
    return f"{float(value)!r}D"


def day(value: date | None) -> str:
    return f"DATE'{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(string, values))}) AS ARRAY<STRING>)"


def date_array(values: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(day, values))}) AS ARRAY<DATE>)"


def is_in_dates(date_expr: str, dates: Iterable[date]) -> str:
    date_literals = ", ".join(map(day, dates))
    return f"{date_expr} IN ({date_literals})" if date_literals else "false"


def lookup_count_by_date(date_expr: str, counts: Mapping[date, int]) -> str:
    """Look up the integer for ``date_expr`` in ``counts``, returning null if the date is missing."""
    entries = ", ".join(
        f"{day(date_key)}, {count}" for date_key, count in counts.items()
    )
    return f"try_element_at(CAST(map({entries}) AS MAP<DATE, INT>), {date_expr})"


def case_when(
    conditions_by_label: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {string(label)}"
        for label, condition in conditions_by_label.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else string(otherwise)} END"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )
