"""Builders for small input tables. All products, figures and corrupted values are synthetic test data."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.dataset import Dataset
from shelfcast.settings import ModelSettings, RunOptions
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.specs import EXTRACTS, POLICY_SHEET

FIRST_DAY = date(2024, 1, 1)
FAST_RUN_OPTIONS = RunOptions(
    model=ModelSettings(trees=3, max_depth=4, learning_rate=1.0)
)

_TEXT, _TIME = pa.string(), pa.timestamp("us")
SCHEMAS = {
    **{
        spec.name: pa.schema(
            [(field.name, _TEXT) for field in spec.fields]
            + ([("received_at", _TIME)] if len(spec.key) > 1 else [])
        )
        for spec in EXTRACTS
    },
    "promotion_plan": pa.schema(
        {"sku": _TEXT, "plan_date": pa.date32(), "promo": pa.int32()}
    ),
    "planner_forecasts": pa.schema(
        {
            "origin": pa.date32(),
            "sku": _TEXT,
            "forecast_date": pa.date32(),
            "planned_units": pa.float64(),
        }
    ),
    "policy_inputs": pa.schema(
        {
            f.name: _TEXT if f.name == "sku" else pa.float64()
            for f in POLICY_SHEET.fields
        }
    ),
    "score_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "skus": pa.list_(_TEXT),
            "service_level": pa.float64(),
        }
    ),
    "dashboard_views": pa.schema(
        {
            "view_id": pa.int64(),
            **dict.fromkeys(["category", "sku", "abc_class", "risk_flag"], _TEXT),
        }
        | {"service_level": pa.float64()}
    ),
    "extract_files": pa.schema(
        {
            "file_id": pa.int64(),
            "delivery_id": pa.int64(),
            "file_name": _TEXT,
            "csv_text": _TEXT,
        }
    ),
}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def _arrival_timestamp(number: int) -> datetime:
    return datetime.combine(day(number), time(3))


def sale_row(
    sku: str | None,
    number: int,
    units: float,
    late_by: int = 1,
    **overrides: str | None,
) -> dict:
    row = {
        "sku": sku,
        "sale_date": str(day(number)),
        "units_sold": str(units),
        "revenue": str(round(units * 5, 2)),
    }
    return (
        row
        | {
            "price": "5",
            "promotion": "0",
            "received_at": _arrival_timestamp(number + late_by),
        }
        | overrides
    )


def sales(sku: str, units: Iterable[float], first: int = 0) -> list[dict]:
    return [
        sale_row(sku, number, quantity)
        for number, quantity in enumerate(units, start=first)
    ]


def weekly_pattern(days: int) -> list[int]:
    return [number % 7 + 1 for number in range(days)]


def level(units: Sequence[float]) -> float:
    """Return weighted mean daily demand over trailing windows of up to seven days, with a 28-day half-life."""
    windows = [
        (2 ** (end / 28), units[max(end - 7, 0) : end])
        for end in range(1, len(units) + 1)
    ]
    return sum(weight * sum(window) for weight, window in windows) / sum(
        weight * len(window) for weight, window in windows
    )


def product(sku: str, category: str | None = "Tools", **overrides: str | None) -> dict:
    defaults = {"launch_date": "2023-01-01", "cost_price": "2", "selling_price": "5"}
    return {"sku": sku, "category": category} | defaults | overrides


def calendar(days: int) -> list[dict]:
    return [
        {
            "cal_date": str(day(number)),
            "is_weekend": str(int(day(number).weekday() >= 5)),
            "is_holiday": str(int(number % 50 == 0)),
            "promotion_event": (
                ["Spring fair", "spring fair", None, "NA"][number % 30]
                if number % 30 < 4
                else "None"
            ),
        }
        for number in range(days)
    ]


def snapshot_row(
    sku: str,
    number: int,
    stock: float,
    ordered: float = 0,
    lead: float = 3,
    late_by: int = 0,
    **overrides: str,
) -> dict:
    row = {
        "sku": sku,
        "snapshot_date": str(day(number)),
        "current_stock": str(stock),
        "on_order": str(ordered),
    }
    return (
        row
        | {
            "lead_time_days": str(lead),
            "received_at": _arrival_timestamp(number + late_by),
        }
        | overrides
    )


def policy_row(sku: str | None, stock: float | None, **overrides: float | None) -> dict:
    defaults = {
        "on_order": 0,
        "lead_time_days": 3,
        "unit_cost": 2,
        "price": 5,
        "demand_std": 0,
    }
    demand = {
        "lead_time_demand": 10,
        "review_demand": 20,
        "demand_60d": 60,
        "avg_daily_demand": 1,
    }
    return {"sku": sku, "current_stock": stock} | defaults | demand | overrides


def table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def frame(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_dataset(spark: SparkSession, **tables: Sequence[dict]) -> Dataset:
    return Dataset(
        Extracts(
            {
                s: frame(spark, s.name, tables[s.name])
                for s in EXTRACTS
                if s.name in tables
            }
        )
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_csv_extracts(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the extracts as provider CSV files, using the provider's header aliases where defined."""
    folder.mkdir(exist_ok=True, parents=True)
    for spec in (spec for spec in EXTRACTS if spec.name in tables):
        with open(folder / spec.file_name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(field.alias or field.header for field in spec.fields)
            writer.writerows(
                [row.get(field.name) for field in spec.fields]
                for row in tables[spec.name]
            )
    return str(folder)


def seasonal_sales(n_skus: int, days: int, seed: int = 1) -> list[dict]:
    """Generate noisy sales around a per-SKU baseline, scaled by 1.5 on weekends and by 2 during promotions."""
    rng = random.Random(seed)
    rows = []
    for index in range(n_skus):
        for number in range(days):
            promoted = rng.random() < 0.12
            mean = (
                6
                * (index + 1)
                * (1.5 if day(number).weekday() >= 5 else 1)
                * (2 if promoted else 1)
            )
            units = max(round(rng.gauss(mean, mean**0.5)), 0)
            rows.append(sale_row(f"S{index}", number, units, promotion=f"{promoted:d}"))
    return rows


def make_valid_extracts(days: int = 240) -> dict[str, list[dict]]:
    """Build four extracts that pass strict ingestion, covering four products with sales and one without."""
    stock_levels = {"S0": 0, "S1": 5000, "S2": 400, "S3": 20}
    return {
        "sales_daily": seasonal_sales(4, days),
        "sku_master": [*(product(sku) for sku in stock_levels), product("NEW")],
        "retail_calendar": calendar(days),
        "inventory_snapshots": [
            snapshot_row(sku, number, stock, ordered=10, lead=9)
            for number in (days - 70, days - 20)
            for sku, stock in stock_levels.items()
        ],
    }


def odd_shop() -> dict[str, list[dict]]:
    """Build all input tables with edge cases: history lengths at every threshold and every kind of invalid row."""
    rng, days, review_day = random.Random(7), 200, 180

    def generate_demand(count: int) -> list[float]:
        return [round(rng.expovariate(0.2), 1) for _ in range(count)]

    history_lengths = [1, 6, 7, 20, 21, 27, 28, 29, 55, 56, 57, 60, 113, 169, 200]
    sales_rows = [
        row
        for length in history_lengths
        for row in sales(f"H{length}", generate_demand(length), first=days - length)
    ]
    sales_rows += (
        sales("FLAT", [0.25] * days)
        + sales("ZERO", [0] * days)
        + sales("NO-MASTER", generate_demand(30), first=days - 30)
    )
    sales_rows += (
        sales("IDLE", generate_demand(140) + [0] * 60)
        + sales("STOPPED", generate_demand(190))
        + sales("éß-1", generate_demand(days))
    )
    sales_rows += (
        sales("GAPPY", generate_demand(50))
        + sales("GAPPY", generate_demand(147), first=53)
        + sales("RESTATED", generate_demand(days))
    )
    sales_rows += [
        row for _ in range(4) for row in sales(" bag\t", weekly_pattern(days))
    ]
    sales_rows += [
        sale_row(
            "BAG",
            3,
            4,
            sale_date="2024-1-4",
            units_sold="+4.0e0",
            price=f"{chr(0x3000)}5. ",
        ),
        sale_row("RESTATED", 195, 1234, late_by=90),
        sale_row("RESTATED", 196, 7, currency="xts"),
        sale_row("ONLY-BAD", 5, 1, price=" "),
        sale_row("ODD-MONEY", 5, 1, revenue="5.03"),
        sale_row(None, 5, 1),
        *(
            sale_row("H200", 9, 1, sale_date=text)
            for text in ["2024-02-30", "24-1-9", "2024-01-09 00:00", "0000-01-01"]
        ),
        *(
            sale_row("H200", 9, 1, units_sold=text)
            for text in ["-1", "NaN", "inf", "12d", "0x1p3", "1,250", "1e999"]
        ),
        *(sale_row("H200", 9, 1, promotion=text) for text in ["2", "-1", "0.5", None]),
    ]
    for row in sales_rows[:1000:9]:
        row["promotion"] = "1"

    products = [
        product(f"H{length}", "Tools" if length % 2 else "tools")
        for length in history_lengths
    ]
    products += [
        product(sku, "NA") for sku in ["FLAT", "ZERO", "IDLE", "BAG", "BAG", "GAPPY"]
    ]
    products += [
        product(
            "ÉSS-1",
            "Solo",
            product_name='A "long"\nname',
            launch_date="2024-2-1",
            cost_price="9",
        ),
        product("NEW-WITH-PEERS", gross_margin_per_unit="n/a"),
        product("NEW-ALONE", "Empty shelf"),
        product("STOPPED", "Empty shelf"),
        product("RESTATED"),
        product("RESTATED", subcategory="Other"),
        product("NO-MASTER", None),
    ]

    inventory_skus = [row["sku"] for row in products] + ["UNKNOWN"]
    snapshots = [
        snapshot_row(
            sku,
            number,
            rng.choice([0, 3, 40, 400, 900]),
            rng.choice([0, 25]),
            rng.randint(1, 45),
        )
        | {"inventory_value": rng.choice([None, "6", "80", "?"])}
        for sku in dict.fromkeys(inventory_skus)
        for number in (30, 100, 135, review_day, days + 5)
        if rng.random() < 0.9
    ]
    snapshots += [
        snapshot_row("H200", 64, 10, lead=359),
        snapshot_row("H169", review_day, 1, lead=2, late_by=9),
        *(snapshot_row("H200", 65, 10, lead=lead) for lead in (0, 2.5, 360)),
        snapshots[0],
    ]

    forecasts = [
        {
            "origin": day(origin),
            "sku": sku,
            "forecast_date": day(origin + step),
            "planned_units": step % 5 * 1.5,
        }
        for origin in (100, 135, review_day)
        for sku, first, count in [
            ("h200 ", -2, 98),
            ("BAG", 1, 60),
            ("H113", 0, 59),
            ("UNKNOWN", 0, 10),
        ]
        for step in range(first, first + count)
    ]
    forecasts += [
        forecasts[0],
        forecasts[1] | {"planned_units": 99},
        forecasts[2] | {"origin": None},
        forecasts[3] | {"sku": " "},
    ]
    forecasts += [
        forecasts[4] | {"planned_units": invalid_units}
        for invalid_units in (None, -1, float("nan"), float("inf"))
    ]

    policy_rows = [
        policy_row(f"H{n}", n * 1.5, on_order=n % 3 * 10, demand_std=n % 5 * 11.3)
        for n in history_lengths
    ]
    policy_rows += [
        policy_row("twice", 1),
        policy_row("TWICE ", -1),
        policy_row(None, 1),
        policy_row("NAN", float("nan")),
    ]
    policy_rows += [
        policy_row("BLANK", None),
        policy_row("LATE", 1, lead_time_days=360),
    ]
    policy_rows += [policy_row("ZERO", 5, avg_daily_demand=0)]

    sku_lists = [
        ["h200", " H200", "bag"],
        ["NEW-WITH-PEERS"],
        ["H56", "GAPPY"],
        [],
        None,
        ["H7", None],
        [" "],
        ["H1"],
    ]
    requests = [
        {
            "request_id": 10 * number + index,
            "skus": skus,
            "service_level": service_level,
        }
        for number, skus in enumerate(sku_lists)
        for index, service_level in enumerate([None, 0.99, 0.5])
    ]
    filters = [
        {},
        {"category": " Tools"},
        {"category": "tools", "abc_class": "C"},
        {"sku": "bag", "category": ""},
        {"risk_flag": "Unavailable"},
        {"risk_flag": "Reorder now"},
        {"category": "Nowhere"},
    ]
    views = [
        {"view_id": 10 * number + index, "service_level": service_level} | view_filter
        for number, view_filter in enumerate(filters)
        for index, service_level in enumerate([None, 0.9, 0.8])
    ]
    promotion_plan = [
        {"sku": sku, "plan_date": day(days), "promo": promo}
        for sku, promo in [
            ("h200", 1),
            ("H200", 1),
            ("BAG", 1),
            ("BAG", 0),
            ("H56", 2),
            ("H7", 1),
            (None, 1),
        ]
    ]
    invalid_calendar_rows = [
        {"cal_date": str(day(4)), "is_weekend": "1", "is_holiday": "1"},
        {"cal_date": "soon"},
    ]
    return {
        "sales_daily": sales_rows,
        "sku_master": products,
        "retail_calendar": calendar(days + 20)[1:]
        + invalid_calendar_rows
        + [calendar(1)[0] | {"is_holiday": "Y"}],
        "inventory_snapshots": snapshots,
        "planner_forecasts": forecasts,
        "policy_inputs": policy_rows,
        "score_requests": requests + requests[:2],
        "dashboard_views": views,
        "promotion_plan": promotion_plan,
        "extract_files": [
            {
                "file_id": number,
                "delivery_id": 1,
                "file_name": f"{number}.csv",
                "csv_text": text,
            }
            for number, text in enumerate([None, "", chr(0xFEFF) + "Café\r\n"])
        ],
    }
