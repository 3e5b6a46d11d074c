"""Read input tables from a directory of Parquet or provider-delivered CSV files."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.concurrency import run_named_in_parallel
from shelfcast.errors import DataValidationError
from shelfcast.functions.literals import day, empty_table, string
from shelfcast.sources import files
from shelfcast.sources.quoting import build_open_quote_file_filter, assemble_records
from shelfcast.sources.specs import ARRIVAL_COLUMN, EXTRACTS, SALES, TableSpec

# Standard CSV: quotes are escaped by doubling, and quoted fields may span lines.
CSV_DIALECT = {"header": "true", "multiLine": "true", "escape": '"'}

_SNIFF_SIZE_BYTES = 1 << 16


def column_names(header: Sequence[str], spec: TableSpec) -> list[str]:
    """Map a header to canonical column names. Known names must match exactly; others are kept as extra columns."""
    names_by_position: dict[int, str] = {}
    for field in spec.fields:
        matching_headers = [
            name for name in (field.header, field.alias) if name in header
        ]
        if len(matching_headers) > 1:
            raise DataValidationError(
                "ambiguous_columns",
                f"{spec.name} has both {' and '.join(matching_headers)}",
            )
        source_name = matching_headers[0] if matching_headers else field.name
        if source_name in header:
            names_by_position[header.index(source_name)] = field.name
    missing = [
        field.header or field.name
        for field in spec.required
        if field.name not in names_by_position.values()
    ]
    if missing:
        raise DataValidationError(
            "missing_columns", f"{spec.name} lacks {', '.join(sorted(missing))}"
        )

    used_names = {field.name for field in spec.fields}
    names = []
    for position, raw_name in enumerate(header):
        name = names_by_position.get(position)
        if name is None:
            name = re.sub(r"\W+", "_", raw_name).strip("_").lower() or "column"
            while name in used_names:
                name = f"{name}_{position + 1}"
            used_names.add(name)
        names.append(name)
    return names


def _rename_columns(df: DataFrame, header: Sequence[str], spec: TableSpec) -> DataFrame:
    """Apply canonical column names, recording any provider alias in the column metadata for auditing."""
    df = df.toDF(*column_names(header, spec))
    for field in spec.fields:
        if field.alias in header:
            df = df.withMetadata(field.name, {"alias": field.alias})
    return df


def get_resolved_aliases(raw_df: DataFrame) -> dict[str, str]:
    """Return a mapping from each provider alias resolved at read time to its canonical column name."""
    return {
        field.metadata["alias"]: field.name
        for field in raw_df.schema
        if "alias" in field.metadata
    }


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply canonical column names, raising if a required column is missing or ambiguous."""
    return _rename_columns(df, df.columns, spec)


def _detect_line_separator(spark: SparkSession, uris: Sequence[str]) -> str:
    """Return CR if the start of the first file uses CR-only line endings, otherwise LF (which also covers CRLF)."""
    sample = (
        files.read_first_bytes(spark, unquote(uris[0]), _SNIFF_SIZE_BYTES)
        if uris
        else b""
    )
    return (
        "\r"
        if b"\r" in sample and b"\n" not in sample and b"\0" not in sample
        else "\n"
    )


def _parse_csv_records(
    records_df: DataFrame, header: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Parse the output of ``assemble_records`` into columns. A file with a mismatched header fails the job.

    For a malformed record, the last required column holds the raw line. That never parses as a date or a number, so
    cleaning rejects the row regardless of where the unclosed quote is, and the quarantine shows the original input.
    """

    def from_csv_sql(text_sql: str, num_columns: int) -> str:
        return f"""from_csv({text_sql}, '{", ".join(f"c{i} STRING" for i in range(num_columns))}', map('escape', '"'))"""

    expected_header = ", ".join(
        f"nullif(lower({string(name)}), '') AS c{i}"
        for i, name in enumerate([*header, ""])
    )
    is_data_row = f"""CASE WHEN NOT is_header THEN true
        WHEN {from_csv_sql("lower(record)", len(header) + 1)} = struct({expected_header}) THEN false
        ELSE raise_error('The header of ' || path || ' differs from that of the other files') END"""
    columns = [f"cells.c{i}" for i in range(len(header))]
    last_required_index = column_names(header, spec).index(spec.required[-1].name)
    columns[last_required_index] = (
        f"IF(is_broken, record, {columns[last_required_index]})"
    )
    return (
        records_df.where(is_data_row)
        .selectExpr("*", f"{from_csv_sql('record', len(header))} AS cells")
        .selectExpr(*columns)
    )


def read_csv_extract(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, keeping all columns as strings.

    Every file is split across tasks: by Spark's CSV reader if it has one record per line, otherwise by ``quoting``.
    """
    # Spark's header handling is case-insensitive and renames duplicates, which would hide an ambiguous header.
    headerless_df = spark.read.options(**CSV_DIALECT).csv(path, header=False)
    header = [name or "" for name in headerless_df.head() or ()]
    names = column_names(header, spec)
    line_sep = _detect_line_separator(spark, headerless_df.inputFiles())
    has_unique_names = len({name.lower() for name in header}) == len(header) and all(
        header
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (header if has_unique_names else names)
        ]
    )
    df = spark.read.options(**CSV_DIALECT).csv(
        path, schema, enforceSchema=not has_unique_names, multiLine=False
    )
    lines_df = spark.read.text(path, lineSep=line_sep)
    if (has_open_quotes := build_open_quote_file_filter(lines_df)) is not None:
        records_df = assemble_records(lines_df.where(has_open_quotes), line_sep)
        df = df.where(~has_open_quotes).union(
            _parse_csv_records(records_df, header, spec)
        )
    return _rename_columns(df, header, spec)


def locate_table(spark: SparkSession, directory: str, spec: TableSpec) -> str | None:
    """Return the table's path in the directory, preferring Parquet over CSV, or None if it is missing."""
    candidates = (f"{directory}/{spec.name}.parquet", f"{directory}/{spec.file_name}")
    return next((path for path in candidates if files.exists(spark, path)), None)


def _read_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv_extract(spark, path, spec)
    return conform_columns(spark.read.parquet(path), spec)


def read_table(spark: SparkSession, directory: str, spec: TableSpec) -> DataFrame:
    """Read one raw table from the directory, with canonical column names."""
    path = locate_table(spark, directory, spec)
    if path is None:
        raise DataValidationError(
            "missing_extract", f"{directory} lacks {spec.file_name}"
        )
    return _read_path(spark, path, spec)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read the small CSV files under ``root``, one row per file. Each subdirectory is one delivery.

    Spark lists zero-byte files but returns no rows for them, so they are added from the listing with empty content.
    """
    files_df = spark.read.format("binaryFile").load(f"{root}/*/*.csv")
    paths = pa.array(
        [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()],
        pa.string(),
    )
    empty_files_df = spark.createDataFrame(pa.table({"path": paths})).join(
        files_df, "path", "left_anti"
    )
    return (
        files_df.select("path", "content")
        .union(empty_files_df.selectExpr("path", "X''"))
        .selectExpr(
            "path AS file_id",
            "split_part(path, '/', -2) AS delivery_id",
            "split_part(path, '/', -1) AS file_name",
            "string(content) AS csv_text",
        )
    )


@dataclass(frozen=True)
class Extracts:
    """The raw extracts for one job. Sales is required; the others are optional."""

    tables: Mapping[TableSpec, DataFrame]

    def __post_init__(self) -> None:
        if SALES not in self.tables:
            raise DataValidationError(
                "missing_extract", f"no job can run without {SALES.file_name}"
            )

    @property
    def spark(self) -> SparkSession:
        return self.tables[SALES].sparkSession

    @property
    def present(self) -> list[TableSpec]:
        return [spec for spec in EXTRACTS if spec in self.tables]

    @property
    def missing_files(self) -> list[str]:
        return [spec.file_name for spec in EXTRACTS if spec not in self.tables]

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return the raw extract, or an empty DataFrame if it is missing."""
        return (
            self.tables[spec]
            if spec in self.tables
            else empty_table(self.spark, spec.text_schema)
        )

    def received_by(self, as_of_date: date | None) -> Extracts:
        """Return the extracts as of the end of ``as_of_date``. Tables without an arrival timestamp are not filtered."""
        arrival_filter = f"date({ARRIVAL_COLUMN}) <= {day(as_of_date)}"
        filtered = {
            spec: df.where(arrival_filter)
            for spec, df in self.tables.items()
            if ARRIVAL_COLUMN in df.columns
        }
        return Extracts({**self.tables, **filtered})


def load_extracts(
    spark: SparkSession,
    directory: str,
    specs: Sequence[TableSpec] = EXTRACTS,
    allow_partial: bool = False,
    ignored: Collection[TableSpec] = (),
) -> Extracts:
    """Read the requested extracts. ``allow_partial`` allows missing files other than sales, but not malformed ones."""
    paths = {
        spec: None if spec in ignored else locate_table(spark, directory, spec)
        for spec in specs
    }
    missing = [spec for spec, path in paths.items() if path is None]
    if SALES in missing or (missing and not allow_partial):
        raise DataValidationError(
            "missing_extract",
            f"{directory} lacks {', '.join(s.file_name for s in missing)}",
        )
    readers = {
        spec: partial(_read_path, spark, path, spec)
        for spec, path in paths.items()
        if path
    }
    return Extracts(run_named_in_parallel(spark, readers))
