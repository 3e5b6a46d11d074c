"""Test delivery parsing and validation against Python's csv module and a reference validator.

All files are synthetic.
"""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import deliveries
from shelfcast.plans.ingestion import run_delivery_check
from shelfcast.sources.extracts import read_deliveries
from tests import shop

# File name -> (key columns, required columns, column aliases).
LAYOUTS = {
    "sales_daily.csv": (
        ["SKU", "Date"],
        ["Date", "SKU", "Units_Sold", "Revenue", "Price", "Promotion"],
        {},
    ),
    "sku_master.csv": (
        ["SKU"],
        ["SKU", "Category", "Cost_Price", "Selling_Price", "Launch_Date"],
        {},
    ),
    "calendar.csv": (["Date"], ["Date"], {"date": "Date"}),
    "inventory_snapshots.csv": (
        ["SKU", "Date"],
        ["Date", "SKU", "On_Hand", "On_Order", "Lead_Time_Days"],
        {"Snapshot_Date": "Date", "Current_Stock": "On_Hand"},
    ),
}
VALID_FILES = {
    "sales_daily.csv": (
        "Date,SKU,Units_Sold,Revenue,Price,Promotion,Currency\n2024-01-01,A,0,0,5,0,xts\n2024-01-02,A,1,5,5,1\n"
    ),
    "sku_master.csv": 'SKU,Category,Cost_Price,Selling_Price,Launch_Date,Note\r\nA,NA,1,2,2023-1-1,"a ""b"",\r\nc"',
    "calendar.csv": chr(0xFEFF)
    + '\n"date",is_holiday\n2024-01-01,1\n\n\r\n2024-01-02,0,surplus\n',
    "inventory_snapshots.csv": "Snapshot_Date,SKU,Current_Stock,On_Order,Lead_Time_Days,SKU\n2024-01-01,Z,1,0,7.0,\n",
}


def with_appended_text(file_name, text):
    return {file_name: VALID_FILES[file_name] + text}


CASES = [
    ("accepted", {}),
    (
        "accepted",
        with_appended_text("sales_daily.csv", '2024-1-1," a",-0,0.0,5e0,0,XTS \n'),
    ),
    (
        "accepted",
        {"notes.csv": 'Note,,x\n""\n" "\n5" nail,a\rb\n"' + "long " * 20_000 + '"'},
    ),
    ("accepted", {"calendar.csv": "Date\n2024-01-01\n2024-01-02"}),
    ("missing_columns", {"sku_master.csv": ""}),
    ("missing_columns", {"sku_master.csv": None}),
    ("ambiguous_columns", {"calendar.csv": "date,Date\n"}),
    (
        "missing_required",
        with_appended_text("sales_daily.csv", "x,A,x,1,1,7\n2024-01-03,A\n"),
    ),
    (
        "invalid_date",
        with_appended_text("sales_daily.csv", "2024-02-30,A,1,5,5,0\n")
        | {"sku_master.csv": ""},
    ),
    (
        "invalid_number",
        with_appended_text("inventory_snapshots.csv", "2024-01-02,Z,inf,0,7\n"),
    ),
    ("out_of_domain", with_appended_text("calendar.csv", "2024-01-03\n")),
    ("key_conflict", with_appended_text("sku_master.csv", "\nA,NA,1,2,2023-1-1,other")),
    ("broken_series", with_appended_text("sales_daily.csv", "2024-01-04,A,1,5,5,0\n")),
    ("broken_series", with_appended_text("sales_daily.csv", "2024-01-01,B,1,5,5,0\n")),
    ("unknown_sku", with_appended_text("sales_daily.csv", "2024-01-02,Z,1,5,5,0\n")),
    (
        "missing_calendar_date",
        with_appended_text("sales_daily.csv", "2024-01-03,A,1,5,5,0\n"),
    ),
]


def to_file_rows(deliveries_by_id):
    files = (
        (delivery_id, *file)
        for delivery_id, delivery in deliveries_by_id
        for file in delivery.items()
    )
    return [
        {
            "file_id": -index - 1,
            "delivery_id": delivery_id,
            "file_name": name,
            "csv_text": text,
        }
        for index, (delivery_id, name, text) in enumerate(files)
    ]


@pytest.fixture(scope="module")
def files(sample_dir):
    test_deliveries = [VALID_FILES | overrides for _, overrides in CASES]
    test_deliveries += [
        {name: text for name, text in VALID_FILES.items() if name != omitted}
        for omitted in VALID_FILES
    ] + [{"notes.csv": "x"}]
    sample_rows = pq.read_table(
        Path(sample_dir).with_name("sf0.01") / "extract_files.parquet"
    ).to_pylist()
    return sample_rows + to_file_rows(
        (-index - 1, delivery) for index, delivery in enumerate(test_deliveries)
    )


def read(file):
    text = (file["csv_text"] or "").removeprefix(chr(0xFEFF)).replace("a\rb", "a<CR>b")
    rows = [
        [cell.replace("<CR>", "\r") for cell in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def reference_header_check(file):
    _, required, aliases = LAYOUTS[file["file_name"]]
    header = set(read(file)[0])
    used_aliases = header & set(aliases)
    missing = sorted(
        set(required) - header - {aliases[alias] for alias in used_aliases}
    )
    is_ambiguous = any(aliases[alias] in header for alias in used_aliases)
    return (
        len(used_aliases),
        ",".join(missing),
        "ambiguous_columns" if is_ambiguous else "missing_columns" if missing else "ok",
    )


def parse_cell(column, text, required):
    """Return the parsed cell value and the validation rule it violates, or None if it is valid."""
    text = text.strip() or None
    if column in required and text is None:
        return None, "missing_required"
    if column in ("SKU", "Currency"):
        return text and text.upper(), None
    is_calendar_flag = required == ["Date"] and column in ("is_weekend", "is_holiday")
    if column == "Category" or not (column in required or is_calendar_flag):
        return text, None
    if column.endswith("Date"):
        try:
            return (
                date(
                    *map(
                        int,
                        re.fullmatch(
                            r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII
                        ).groups(),
                    )
                ),
                None,
            )
        except (AttributeError, ValueError):
            return None, "invalid_date"
    value = (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII)
        else math.nan
    )
    if column in required and not 0 <= value < math.inf:
        return None, "invalid_number"
    allowed = (
        range(2)
        if is_calendar_flag or column == "Promotion"
        else range(1, 360) if "Lead" in column else [value]
    )
    return value, None if value in allowed else "out_of_domain"


def find_first_failure(delivery):
    keys_by_file = {}
    for name, (key_columns, required, aliases) in LAYOUTS.items():
        if name not in delivery:
            continue
        if reference_header_check(delivery[name])[2] != "ok":
            return reference_header_check(delivery[name])[2]
        raw_header, records = read(delivery[name])
        header = [aliases.get(column, column) for column in raw_header]
        columns = [
            (column, required if header.index(column) == index else [])
            for index, column in enumerate(header)
        ]
        parsed = [
            [
                parse_cell(c, text, required_cols)
                for (c, required_cols), text in zip(columns, r + [""] * len(header))
            ]
            for r in records
        ]
        for rule in (
            "missing_required",
            "invalid_date",
            "invalid_number",
            "out_of_domain",
        ):
            if any(violation == rule for row in parsed for _, violation in row):
                return rule
        distinct_rows = {tuple(value for value, _ in row) for row in parsed}
        keys_by_file[name] = {
            tuple(row[header.index(column)] for column in key_columns)
            for row in distinct_rows
        }
        if len(keys_by_file[name]) < len(distinct_rows):
            return "key_conflict"
    dates_by_sku = defaultdict(list)
    for sku, sale_date in keys_by_file["sales_daily.csv"]:
        dates_by_sku[sku].append(sale_date)
    sale_dates = {sale_date for _, sale_date in keys_by_file["sales_daily.csv"]}
    if any(
        len(dates) <= (max(sale_dates) - min(dates)).days
        for dates in dates_by_sku.values()
    ):
        return "broken_series"
    if "sku_master.csv" in keys_by_file and any(
        (sku,) not in keys_by_file["sku_master.csv"] for sku in dates_by_sku
    ):
        return "unknown_sku"
    if "calendar.csv" in keys_by_file and any(
        (sale_date,) not in keys_by_file["calendar.csv"] for sale_date in sale_dates
    ):
        return "missing_calendar_date"
    return "accepted"


def test_cells_match_python_csv_reader(spark, files):
    expected = []
    for file in files:
        header, records = read(file)
        aliases = LAYOUTS.get(file["file_name"], ((), (), {}))[2]
        for record_no, record in enumerate(records, start=1):
            for column_no, (name, cell) in enumerate(
                zip(header, record + [""] * len(header)), start=1
            ):
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        column_no,
                        aliases.get(name, name),
                        cell or None,
                    )
                )
    assert sorted(
        deliveries.read_cells(shop.frame(spark, "extract_files", files)).collect()
    ) == sorted(expected)


def test_header_checks_match_reference(spark, files):
    checks = deliveries.check_headers(
        shop.frame(spark, "extract_files", files)
    ).collect()
    expected = {
        file["file_id"]: reference_header_check(file)
        for file in files
        if file["file_name"] in LAYOUTS
    }
    assert {row.file_id: row[3:] for row in checks} == expected


def test_verdicts_match_reference_validator(spark, files):
    files_by_delivery = defaultdict(dict)
    for file in files:
        files_by_delivery[file["delivery_id"]][file["file_name"]] = file
    acceptance_df = deliveries.validate_deliveries(
        shop.frame(spark, "extract_files", files)
    )
    verdicts = {row[0]: row[1:] for row in acceptance_df.collect()}
    assert verdicts.keys() == files_by_delivery.keys()
    for delivery_id, delivery in files_by_delivery.items():
        partial_verdict = (
            find_first_failure(delivery)
            if "sales_daily.csv" in delivery
            else "missing_extract"
        )
        assert verdicts[delivery_id] == (
            partial_verdict if set(LAYOUTS) <= set(delivery) else "missing_extract",
            partial_verdict,
        ), delivery_id
    assert [verdicts[-index - 1][0] for index in range(len(CASES))] == [
        verdict for verdict, _ in CASES
    ]


def test_malformed_quoting_does_not_fail_the_job(spark):
    test_deliveries = [
        (1, VALID_FILES),
        (
            2,
            VALID_FILES
            | with_appended_text(
                "sales_daily.csv", '2024-01-03,"A,1,5,5,0\n"x"y",""",\n'
            ),
        ),
    ]
    files_df = shop.frame(spark, "extract_files", to_file_rows(test_deliveries))
    verdicts = {
        row.delivery_id: row.strict_verdict
        for row in deliveries.validate_deliveries(files_df).collect()
    }
    assert verdicts[1] == "accepted" != verdicts[2]


def test_reads_deliveries_from_directories(spark, tmp_path):
    shop.write_csv_extracts(
        tmp_path / "in" / "north", **shop.make_valid_extracts(days=80)
    )
    shop.write_csv_extracts(
        tmp_path / "in" / "south", sales_daily=shop.sales("A", [1, 2])
    )
    shop.write_csv_extracts(
        tmp_path / "in" / "west end", sales_daily=shop.sales("A", [1, 2])
    )
    (tmp_path / "in" / "west end" / "sku_master.csv").touch()
    run = run_delivery_check(
        read_deliveries(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert sorted(run.table("acceptance").collect()) == [
        ("north", "accepted", "accepted"),
        ("south", "missing_extract", "accepted"),
        ("west end", "missing_extract", "missing_columns"),
    ]
    file_sizes = {path.stat().st_size for path in (tmp_path / "in").glob("*/*.csv")}
    assert {row.size_bytes for row in run.table("lineage").collect()} == file_sizes
