"""Tests for reading, cleaning and joining the extracts. All malformed files and values are synthetic."""

from datetime import date

import pytest

from shelfcast.errors import DataValidationError, SavedRunError
from shelfcast.operators import cleaning, joins, lineage
from shelfcast.operators.recent import stage_recent_clean_sales
from shelfcast.plans.dataset import Dataset
from shelfcast.plans.ingestion import Ingestion, run_cleaning, run_ingestion
from shelfcast.queries.ingestion import extract_fingerprints
from shelfcast.queries.statements import build_query_sql
from shelfcast.sources.extracts import Extracts, column_names, load_extracts, read_table
from shelfcast.sources.runs import open_run
from shelfcast.sources.specs import CALENDAR, MASTER, SALES, SNAPSHOTS
from tests import shop
from tests.background import started
from tests.comparison import assert_same_table, run_sql
from tests.metrics import measured


def make_small_extracts():
    return {
        "sales_daily": shop.sales("A", shop.weekly_pattern(10)),
        "sku_master": [shop.product("A")],
        "retail_calendar": shop.calendar(10),
        "inventory_snapshots": [
            shop.snapshot_row("A", 1, 3, inventory_value="6"),
            shop.snapshot_row("A", 9, 4),
        ],
    }


def test_column_names_maps_aliases_and_keeps_extra_columns():
    header = [
        "Shelf no.",
        "SKU",
        "Snapshot_Date",
        "Current_Stock",
        "On_Order",
        "Lead_Time_Days",
        "SKU",
    ]
    expected = [
        "shelf_no",
        "sku",
        "snapshot_date",
        "current_stock",
        "on_order",
        "lead_time_days",
        "sku_7",
    ]
    assert column_names(header, SNAPSHOTS) == expected


@pytest.mark.parametrize(
    ("header", "rule"),
    [(["date", "Date"], "ambiguous_columns"), (["DATE"], "missing_columns")],
)
def test_rejects_invalid_header(spark, tmp_path, header, rule):
    (tmp_path / CALENDAR.file_name).write_text(",".join(header) + "\n")
    with pytest.raises(DataValidationError, match=rule):
        read_table(spark, str(tmp_path), CALENDAR)


def test_csv_reader_preserves_quoted_and_na_values_as_strings(spark, tmp_path):
    text = 'Category,SKU,Cost_Price,Selling_Price,Launch_Date,Product_Name\r\nNA,a,1,2,2024-1-1,"5"" nail,\nzinc\\"\r\n'
    (tmp_path / MASTER.file_name).write_bytes(text.encode("utf-8-sig"))
    [row] = cleaning.clean_rows(
        read_table(spark, str(tmp_path), MASTER), MASTER
    ).collect()
    assert (row.sku, row.category, row.product_name, row.subcategory) == (
        "A",
        "NA",
        '5" nail,\nzinc\\',
        None,
    )


def test_csv_with_single_line_records_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        '"Date",holiday_name',
        *(f'{shop.day(offset)},"a ""b"", c"' for offset in range(200)),
    ]
    (tmp_path / CALENDAR.file_name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    calendar_df = read_table(session, str(tmp_path), CALENDAR)
    assert calendar_df.rdd.getNumPartitions() > 3
    assert sorted(calendar_df.collect()) == [
        (str(shop.day(offset)), 'a "b", c') for offset in range(200)
    ]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    extract_dir = tmp_path / CALENDAR.file_name
    extract_dir.mkdir()
    (extract_dir / "a.csv").write_text("Date,is_weekend,is_holiday\n2024-01-01,0,1\n")
    (extract_dir / "b.csv").write_text("Date,is_holiday,is_weekend\n2024-01-06,0,1\n")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), CALENDAR).collect()


def test_partial_mode_allows_missing_extracts_except_sales(spark, tmp_path):
    with pytest.raises(DataValidationError, match="sales_daily.csv"):
        load_extracts(spark, str(tmp_path), allow_partial=True)
    source_dir = shop.write_csv_extracts(tmp_path, sales_daily=shop.sales("A", [1]))
    with pytest.raises(
        DataValidationError,
        match="sku_master.csv, calendar.csv, inventory_snapshots.csv",
    ):
        load_extracts(spark, source_dir)
    assert load_extracts(spark, source_dir, allow_partial=True).present == [SALES]
    (tmp_path / MASTER.file_name).write_text("SKU\nA\n")
    with pytest.raises(DataValidationError, match="missing_columns"):
        load_extracts(spark, source_dir, allow_partial=True)


def test_every_raw_row_is_kept_deduplicated_or_quarantined(spark, tmp_path):
    rows = [
        shop.sale_row("a ", 0, 12),
        shop.sale_row("A", 0, 12.0, late_by=9),
        shop.sale_row("A", 1, 1),
        shop.sale_row("A", 1, 1, currency="XTS"),
        shop.sale_row("A", 2, 3),
        shop.sale_row("A", 2, 4, price="free"),
    ]
    run = run_cleaning(shop.frame(spark, SALES.name, rows), SALES, str(tmp_path))
    clean_df = run.table("clean")
    assert sorted((row.sale_date, row.units_sold) for row in clean_df.collect()) == [
        (shop.day(0), 12),
        (shop.day(2), 3),
    ]
    assert sorted(
        (row.reason, row.cells["price"]) for row in run.table("quarantine").collect()
    ) == [
        ("invalid_number", "free"),
        ("key_conflict", "5"),
        ("key_conflict", "5"),
    ]
    assert_same_table(cleaning.clean_rows(clean_df, SALES), clean_df)


def test_text_encoding_round_trips_strings_of_any_length(spread_spark):
    texts = [
        None,
        "X",
        "\0\0Z",
        "SEVEN-7",
        "EIGHT--8",
        "ÉÉÉ€",
        "漢字",
        "LONG " * 5_000 + "END",
    ]
    rows = [
        shop.sale_row("A", offset, 1, currency=text)
        for offset, text in enumerate(texts)
    ] * 2
    rows += [
        shop.sale_row("B", 0, 1, currency=text)
        for text in ("A LONG ONE", "ANOTHER LONG ONE")
    ]
    raw_df = shop.frame(spread_spark, SALES.name, rows).selectExpr(
        "*", "' Shop ' || lower(currency) AS outlet"
    )
    clean_rows = cleaning.clean_rows(raw_df, SALES).orderBy("sale_date").collect()
    assert [(row.currency, row.outlet) for row in clean_rows] == [
        (text, text and f"Shop {text.lower()}") for text in texts
    ]


@pytest.mark.parametrize("spoilt_days", [0, 7, 8, 30, 200])
def test_recent_sales_end_on_last_clean_date_despite_later_invalid_rows(
    spark, spoilt_days
):
    invalid_offsets = range(100, 100 + spoilt_days)
    invalid_rows = [
        shop.sale_row("A", offset, units if offset % 2 else -1)
        for offset in invalid_offsets
        for units in (1, 2)
    ]
    rows = [
        *shop.sales("A", range(100)),
        *invalid_rows,
        shop.sale_row("A", 0, 1, sale_date="soon"),
    ]
    sales_df, end_date = stage_recent_clean_sales(
        shop.frame(spark, SALES.name, rows), 56
    )
    assert end_date == shop.day(99)
    assert set(range(44, 100)) <= {row.units_sold for row in sales_df.collect()}


def test_recent_sales_are_empty_when_all_rows_are_invalid(spark):
    sales_df, end_date = stage_recent_clean_sales(
        shop.frame(spark, SALES.name, shop.sales("A", [-1] * 70)), 56
    )
    assert (sales_df.count(), end_date) == (0, None)


def test_recent_sales_write_volume_is_independent_of_history_length(spark):
    for history_days in (100, 3_000):
        raw_df = shop.frame(
            spark,
            SALES.name,
            [row for sku in "ABCDE" for row in shop.sales(sku, [1] * history_days)],
        )
        with measured(spark) as metrics:
            stage_recent_clean_sales(raw_df, 56)
        assert metrics.rows_written == 5 * 63


def test_calendar_flags_are_validated_only_if_present(spark):
    calendar_df = shop.frame(
        spark, CALENDAR.name, [{"cal_date": "2024-01-01", "is_weekend": "0"}]
    )
    assert cleaning.clean_rows(calendar_df, CALENDAR).count() == 0
    assert cleaning.clean_rows(calendar_df.drop("is_holiday"), CALENDAR).count() == 1


def test_wide_table_takes_all_stock_columns_from_as_of_snapshot(spark, tmp_path):
    source_dir = shop.write_csv_extracts(tmp_path / "in", **make_small_extracts())
    for spec in (SALES, MASTER, CALENDAR, SNAPSHOTS):
        header, *lines = (tmp_path / "in" / spec.file_name).read_text().splitlines()
        lines_with_note = [f"{header},Note", *(f"{line},{spec.name}" for line in lines)]
        (tmp_path / "in" / spec.file_name).write_text("\n".join(lines_with_note))
    run = run_ingestion(
        Dataset.load(spark, source_dir), str(tmp_path / "out"), strict=True
    )
    rows = run.table("analysis_ready").orderBy("sale_date").collect()
    assert [(row.on_hand, row.inventory_value) for row in rows] == [
        (None, None),
        *[(3, 6)] * 8,
        (4, None),
    ]
    last_row = rows[-1]
    assert (
        last_row.note,
        last_row.note_master,
        last_row.note_calendar,
        last_row.note_inventory,
        last_row.promotion_event,
    ) == (
        SALES.name,
        MASTER.name,
        CALENDAR.name,
        SNAPSHOTS.name,
        "None",
    )
    assert run.document("data_quality")["column_mapping"][CALENDAR.name] == {
        "date": "cal_date"
    }


INVALID_INPUT_CASES = {
    "missing_required": {
        "sales_daily": [shop.sale_row("", 0, 1), shop.sale_row("A", 0, -1)]
    },
    "invalid_date": {"sku_master": [shop.product("B", launch_date="soon")]},
    "invalid_number": {
        "sales_daily": [shop.sale_row("A", 0, 1, price="inf")],
        "sku_master": [shop.product("B", None)],
    },
    "out_of_domain": {"inventory_snapshots": [shop.snapshot_row("A", 2, 1, lead=2.5)]},
    "key_conflict": {"sales_daily": [shop.sale_row("A", 0, 99)]},
    "broken_series": {"sales_daily": shop.sales("B", [1] * 9)},
    "unknown_sku": {
        "sales_daily": [shop.sale_row("B", 9, 1), shop.sale_row("A", -1, 1)]
    },
    "missing_calendar_date": {"sales_daily": [shop.sale_row("A", -1, 1)]},
}


@pytest.fixture(scope="module")
def strict_checks(spark):
    def validate_case(rule):
        tables = {
            name: rows + INVALID_INPUT_CASES[rule].get(name, [])
            for name, rows in make_small_extracts().items()
        }
        Ingestion(shop.make_dataset(spark, **tables)).enforce_rules()

    with started(validate_case, INVALID_INPUT_CASES) as futures:
        yield futures


@pytest.mark.parametrize("rule", INVALID_INPUT_CASES)
def test_strict_mode_reports_first_violated_rule(strict_checks, rule):
    with pytest.raises(DataValidationError) as exc_info:
        strict_checks[rule].result()
    assert exc_info.value.rule == rule


def test_strict_mode_failure_publishes_nothing(spark, tmp_path):
    with pytest.raises(DataValidationError):
        run_ingestion(
            shop.make_dataset(spark, sales_daily=[shop.sale_row("A", 0, -1)]),
            str(tmp_path),
            strict=True,
        )
    with pytest.raises(SavedRunError):
        open_run(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_ingestion_audit_matches_sql_queries(spark, odd_shop_dir, tmp_path):
    run = run_ingestion(Dataset.load(spark, odd_shop_dir), str(tmp_path))
    audit = run.document("data_quality")
    parsed_audit = audit | {
        "latest_inventory_snapshot": date.fromisoformat(
            audit["latest_inventory_snapshot"]
        )
    }

    def index_by_table(records):
        return {record["source_table"]: record for record in records}

    assert index_by_table(audit["tables"]) == index_by_table(
        run_sql(odd_shop_dir, build_query_sql("cleaning_audit")).to_pylist()
    )
    assert (
        run_sql(odd_shop_dir, build_query_sql("data_quality_report"))
        .to_pylist()[0]
        .items()
        <= parsed_audit.items()
    )
    for name in ("series_gaps", "stale_series", "orphan_keys"):
        assert_same_table(run.table(name), run_sql(odd_shop_dir, build_query_sql(name)))
    invalid_df = run.table("quarantine").where("reason != 'key_conflict'").drop("cells")
    assert_same_table(
        invalid_df, run_sql(odd_shop_dir, build_query_sql("invalid_rows"))
    )


def test_audited_job_scans_raw_sales_twice(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = shop.frame(
        spark,
        SALES.name,
        [
            *shop.sales("A", [1, 2, 3]),
            shop.sale_row("A", 0, 9),
            shop.sale_row(None, 0, 1),
        ]
        * 2,
    )
    run = run_ingestion(
        Dataset(Extracts({SALES: raw_df.mapInArrow(count_rows, raw_df.schema)})),
        str(tmp_path),
    )
    assert rows_read.value == 2 * 10
    assert run.table("quarantine").count() == 6
    assert run.manifest["source_fingerprints"] == [
        lineage.compute_table_fingerprint(raw_df, SALES.name).first().asDict()
    ]


def test_range_join_matches_every_day_across_bin_boundaries(spark):
    sales_df = shop.make_dataset(
        spark, sales_daily=shop.sales("A", range(300)) + shop.sales("B", [1] * 300)
    ).sales
    intervals = [
        (start, start + length)
        for start in range(0, 140, 3)
        for length in (0, 63, 64, 150)
    ]
    windows_df = spark.createDataFrame(
        [("A", *map(shop.day, interval)) for interval in intervals],
        "sku STRING, a DATE, b DATE",
    )
    totals = (
        joins.range_join_sales(windows_df, sales_df, "a", "b")
        .groupBy("a", "b")
        .sum("units_sold")
        .collect()
    )
    assert sorted(totals) == sorted(
        (shop.day(start), shop.day(end), sum(range(start, end + 1)))
        for start, end in intervals
    )


def test_table_fingerprint_ignores_only_row_order(spark):
    variants = {
        "original": [("x", None), ("y", "z")],
        "reordered": [("y", "z"), ("x", None)],
        "shifted": [(None, "x"), ("y", "z")],
        "repeated": [("x", None), ("y", "z"), ("y", "z")],
    }
    variant_dfs = {
        name: spark.createDataFrame(rows, "a STRING, b STRING")
        for name, rows in variants.items()
    }
    fingerprint_dfs = (
        lineage.compute_table_fingerprint(df, name) for name, df in variant_dfs.items()
    )
    fingerprints = {
        row.source_table: row.row_hash_sum
        for row in joins.union_by_name(fingerprint_dfs).collect()
    }
    assert fingerprints["original"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 3


def test_extract_fingerprints_cover_every_raw_row(spark, sample_dir):
    counts_df = extract_fingerprints(spark, sample_dir).selectExpr(
        "source_table", "row_count AS input_rows"
    )
    assert_same_table(
        counts_df,
        run_sql(sample_dir, build_query_sql("cleaning_audit")).select(
            ["source_table", "input_rows"]
        ),
    )
