"""Test reading CSV files with multiline cells or unclosed quotes. All malformed files are synthetic."""

import csv
import random
import re

import pytest

from shelfcast.plans.ingestion import run_cleaning
from shelfcast.sources import quoting
from shelfcast.sources.extracts import read_table
from shelfcast.sources.specs import CALENDAR, MASTER
from tests import shop


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def write_holiday_file(
    path, first_day, holiday_names, header="Date,holiday_name,is_holiday"
):
    """Write a 200-day calendar CSV. `holiday_names` maps row indexes to raw, unescaped cell text."""
    lines = (
        f"{shop.day(first_day + offset)},{holiday_names.get(offset, 'none')},0"
        for offset in range(200)
    )
    path.write_text("\n".join([header, *lines]))


@pytest.mark.parametrize(
    "others", [{}, {90: '"quoted"'}, {90: '"also open'}, {90: 'pipe 12" long'}]
)
def test_unclosed_quote_quarantines_only_its_own_record(small_splits, tmp_path, others):
    write_holiday_file(
        tmp_path / CALENDAR.file_name, 0, names := {10: '"left open', **others}
    )
    run = run_cleaning(
        read_table(small_splits, str(tmp_path), CALENDAR),
        CALENDAR,
        str(tmp_path / "out"),
    )
    malformed = {
        f"{shop.day(offset)},{name},0"
        for offset, name in names.items()
        if name.endswith("open")
    }
    assert {row.date_text for row in run.table("quarantine").collect()} == malformed
    assert run.table("clean").count() == 200 - len(malformed)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_records_are_preserved_with_unclosed_quotes_at_start_middle_and_end(
    small_splits, tmp_path, line_end
):
    names = {
        f"P{number}": f'Nail {number}"{line_end}{line_end}zinc, boxed'
        for number in range(100)
    }
    records = [
        f'{sku},Tools,2,5,2023-01-01,"{name.replace('"', '""')}"'
        for sku, name in names.items()
    ]
    for position in (100, 50, 0):
        records.insert(position, f'BAD{position},Tools,2,5,2023-01-01,"left open')
    lines = [
        "",
        "SKU,Category,Cost_Price,Selling_Price,Launch_Date,Product_Name",
        *records,
        "",
    ]
    (tmp_path / MASTER.file_name).write_bytes(line_end.join(lines).encode("utf-8-sig"))
    run = run_cleaning(
        read_table(small_splits, str(tmp_path), MASTER), MASTER, str(tmp_path / "out")
    )
    assert dict(run.table("clean").select("sku", "product_name").collect()) == names
    assert sorted(row.sku for row in run.table("quarantine").collect()) == [
        "BAD0",
        "BAD100",
        "BAD50",
    ]


@pytest.mark.parametrize("listed_files", [1_000, 0])
def test_reads_files_with_and_without_multiline_cells_together(
    small_splits, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(quoting, "_MAX_LISTED_FILES", listed_files)
    (parts_dir := tmp_path / CALENDAR.file_name).mkdir()
    multi_block_cell = "a,\n" * 1_200
    write_holiday_file(parts_dir / "inch.csv", 0, {5: 'pipe 12"'})
    write_holiday_file(
        parts_dir / "line breaks.csv",
        200,
        {5: '"one\n""two""\nthree\n"', 150: f'"{multi_block_cell}"'},
    )
    rows = sorted(read_table(small_splits, str(tmp_path), CALENDAR).collect())
    assert [row.cal_date for row in rows] == [
        str(shop.day(offset)) for offset in range(400)
    ]
    assert [row.holiday_name for row in rows if row.holiday_name != "none"] == [
        'pipe 12"',
        'one\n"two"\nthree\n',
        multi_block_cell,
    ]


def test_header_mismatch_raises_for_files_with_multiline_cells(spark, tmp_path):
    (parts_dir := tmp_path / CALENDAR.file_name).mkdir()
    write_holiday_file(parts_dir / "a.csv", 0, {5: '"two\nlines"'})
    write_holiday_file(
        parts_dir / "b.csv",
        200,
        {5: '"two\nlines"'},
        header="Date,promotion_event,is_holiday",
    )
    with pytest.raises(Exception, match="header of .* differs"):
        read_table(spark, str(tmp_path), CALENDAR).collect()


def test_multiline_file_is_split_across_tasks_with_windows_partitioned_by_block(
    small_splits, tmp_path, capsys
):
    write_holiday_file(
        tmp_path / CALENDAR.file_name, 0, dict.fromkeys(range(200), '"two\nlines"')
    )
    lines_df = quoting._add_line_numbers(small_splits.read.text(str(tmp_path)))
    assert len(lines_df.inputFiles()) > 4
    quoting._find_multiline_record_lines(lines_df).explain()
    window_partition_keys = re.findall(
        r"Window \[.*\], \[(file#.*?)\], \[line#", capsys.readouterr().out
    )
    assert window_partition_keys and all(
        "block#" in keys for keys in window_partition_keys
    )


def reference_records(lines, max_lines):
    """Yield (text, is_malformed) for each record by running a strict CSV parser from the record's first line."""
    start = 0
    while start < len(lines):
        reader = csv.reader(
            (f"{line}\n" for line in lines[start : start + max_lines]), strict=True
        )
        try:
            next(reader)
            line_count, is_malformed = reader.line_num, False
        except csv.Error:
            line_count, is_malformed = 1, True
        yield "\n".join(lines[start : start + line_count]), is_malformed
        start += line_count


def test_records_spanning_blocks_match_sequential_parse(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoting, "MAX_RECORD_LINES", 90)
    rng, expected = random.Random(0), []
    cells = ['"opens', 'closes"', '"whole"', 'a ""b""', '"', 'ends","starts']
    for file_index in range(30):
        candidates = ['"'] if file_index % 5 == 0 else cells
        quoted_lines = rng.sample(range(200), rng.choice([2, 5, 40, 199]))
        write_holiday_file(
            path := tmp_path / f"{file_index}.csv",
            0,
            {line: rng.choice(candidates) for line in quoted_lines},
        )
        expected += [
            (path.name, *record)
            for record in reference_records(path.read_text().split("\n"), 90)
        ]
    actual = quoting.assemble_records(
        small_splits.read.text(str(tmp_path)), "\n"
    ).collect()
    assert sorted(
        (row.path.split("/")[-1], row.record, row.is_broken) for row in actual
    ) == sorted(expected)
    assert [row.record for row in actual if row.is_header] == [
        "Date,holiday_name,is_holiday"
    ] * 30
    assert (
        sum(row.is_broken for row in actual)
        > 100
        < sum("\n" in row.record for row in actual)
    )
