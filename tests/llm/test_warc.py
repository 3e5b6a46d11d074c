from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from shelfcast.llm.queries import archive_round_trip, read_table
from shelfcast.llm.statements import ARCHIVE_ROUND_TRIP_SQL
from shelfcast.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shelfcast.llm.warc_format import read_records
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import generate_text, collect_sorted_rows, table

# Synthetic test data, including the URL and the page body that mimic WARC syntax.
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (2, "http://example.com/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, None),
    (4, "http://example.com/é", ""),
    (5, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n漢字\x00"),
    (6, "http://example.com/long", generate_text(0, 200_000)),
    (7, "http://example.com/c", "<p>same</p>"),
    (7, "http://example.com/c", "<p>same</p>"),
    (None, "http://example.com/d", "<p>same</p>"),
]


def pages(spark, rows):
    ids, urls, html = ([row[column] for row in rows] for column in range(3))
    df = table(
        spark,
        page_id=pa.array(ids, pa.int64()),
        url=pa.array(urls, pa.string()),
        html=pa.array(html, pa.string()),
    )
    return df.withColumns(
        {name: lit("ignored") for name in ("digest", "payload", "original")}
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spread_spark, tmp_path
):
    write_archives(pages(spread_spark, PAGES), f"{tmp_path}/warc")
    records = read_archives(spread_spark, f"{tmp_path}/warc")
    stored = collect_sorted_rows(records, "page_id")
    resolved = collect_sorted_rows(resolve_revisits(records), "page_id")
    payloads = [(html or "").encode() for *_, html in PAGES]
    original_ids = [7, 7, 4, None, None, None, None, None, 7]

    assert [row["refers_to"] for row in resolved] == original_ids
    assert [row["record_type"] for row in resolved] == [
        "revisit" if original_id else "response" for original_id in original_ids
    ]
    assert [row["payload"] for row in stored] == [
        None if original_id else payload
        for original_id, payload in zip(original_ids, payloads)
    ]
    assert [(row["payload_bytes"], row["payload_digest"]) for row in resolved] == [
        (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        for payload in payloads
    ]
    assert [row["url"] for row in stored[1:3]] == [
        "http://example.com/b%20c%0D%0AWARC-Type:%20forged",
        "urn:page:3",
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        pages(spark, PAGES[:4]),
        f"{tmp_path}/warc",
        ArchiveSettings(min_revisit_bytes=1),
    )
    rows = collect_sorted_rows(read_archives(spark, f"{tmp_path}/warc"), "page_id")
    assert [row["record_type"] for row in rows] == [
        "revisit",
        "response",
        "response",
        "response",
    ]


def test_archive_starts_with_zstd_dictionary_and_has_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    write_archives(
        read_table(spark, sample_dir, "pages").coalesce(1), f"{tmp_path}/warc"
    )
    (path,) = tmp_path.glob("warc/*.warc.zst")
    content = path.read_bytes()
    index = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/warc/index"), "offset")
    assert (
        content[:4] == b"\x5d\x2a\x4d\x18"
        and int.from_bytes(content[4:8], "little") == index[0]["offset"] - 8
    )

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : index[0]["offset"]])
    )
    frames = [content[entry["offset"] :][: entry["length"]] for entry in index]
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
        dictionary.dict_id()
    }
    assert sum(map(len, frames)) < 0.8 * sum(
        len(zstandard.compress(record, 5)) for record in records
    )
    with path.open("rb") as source:
        assert next(read_records(source, index[9]["offset"])).headers["Page-ID"] == str(
            index[9]["page_id"]
        )

    # Simulate corruption by truncating the file before the last record.
    path.write_bytes(content[: index[-1]["offset"]])
    with pytest.raises(PythonException, match="records instead of"):
        read_archives(spark, f"{tmp_path}/warc").collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_archives_empty_and_all_null_input(spark, tmp_path, rows):
    write_archives(pages(spark, rows), f"{tmp_path}/warc")
    resolved = resolve_revisits(read_archives(spark, f"{tmp_path}/warc"))
    assert resolved.select("record_type", "payload_bytes").collect() == [
        ("response", 0)
    ] * len(rows)


def test_sample_pages_with_duplicates_match_reference_sql(spark, sample_dir, tmp_path):
    sample = read_table(spark, sample_dir, "pages")
    remapped_page_id = expr("IF(page_id < 20, -1 - page_id, page_id + 99)")
    duplicates = sample.where("page_id % 3 = 0").withColumn("page_id", remapped_page_id)
    sample.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_table(
        archive_round_trip(spark, str(tmp_path)),
        run_sql(str(tmp_path), ARCHIVE_ROUND_TRIP_SQL),
    )
