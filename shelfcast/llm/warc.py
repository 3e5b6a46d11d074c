"""Archive web pages as dictionary-compressed WARC files with payload deduplication.

A folder contains ``.warc.zst`` files and an ``index`` table with the file, offset and length of each page's record.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, sha1, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.groups import with_group_aggregates
from shelfcast.llm.shards import (
    create_shard,
    repartition_by_file,
    open_shard,
    task_file_name,
    resolve_new_folder,
)
from shelfcast.llm.warc_format import (
    ArchiveWriter,
    Record,
    base32,
    labelled_sha1,
    read_records,
    train_dictionary,
)
from shelfcast.sources import files
from shelfcast.sources.workspace import stage

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_BATCH_SIZE = 256

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication and compression settings. Identical payloads of at least ``min_revisit_bytes`` are stored once.

    Each file has its own compression dictionary, trained on its first ``training_bytes`` of records.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 2 << 20
    level: int = 5


def _record_id(page_id: int | None, digest: bytes) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest.hex()}').urn}>"
    )


def _target_uri(url: str | None, page_id: int | None) -> str:
    return (
        quote(url, safe=string.punctuation)
        if url
        else f"urn:page:{'' if page_id is None else page_id}"
    )


def _serialize_page(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{base32(page['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(
                original["url"], original["page_id"]
            ),
            "WARC-Refers-To-Date": date,
        }
    return bytes(
        Record(
            headers,
            _HTTP_HEADER_TEMPLATE % len(page["payload"])
            + (b"" if original else page["payload"]),
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _RECORD_BATCH_SIZE):
            yield from batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()


def _write_file(
    folder: str, date: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (page["page_id"], _serialize_page(page, date)) for page in _rows(batches)
    )
    training_records, buffered_bytes = [], 0
    for page_id, record in records:
        training_records.append((page_id, record))
        if (buffered_bytes := buffered_bytes + len(record)) >= settings.training_bytes:
            break
    if not training_records:
        return
    dictionary = train_dictionary(
        [record for _, record in training_records], settings.dictionary_bytes
    )
    with create_shard(folder, file_name := task_file_name(".warc.zst")) as stream:
        writer = ArchiveWriter(stream, dictionary, settings.level)
        entries = (
            (page_id, file_name, *writer.write(record))
            for page_id, record in chain(training_records, records)
        )
        for entry_batch in batched(entries, _RECORD_BATCH_SIZE):
            yield pa.record_batch(
                list(map(list, zip(*entry_batch))), schema=_INDEX_SCHEMA
            )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates an ``original`` page. Only ids, URLs and digests are shuffled."""
    digests_df = stage(
        pages.where(length("payload") >= min_bytes).drop("payload"), "digests"
    )
    duplicates_df = with_group_aggregates(
        digests_df,
        "digest",
        "page_id",
        "max(struct(page_id, url)) AS original",
        min_rows=2,
    )
    return (
        duplicates_df.where("NOT page_id <=> original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new folder, one file per partition.

    Among pages with identical payloads, the one with the largest id is written as a response and the rest as
    revisits of it. Rows tied on that id are all responses, and null ids sort lowest. Null html is treated as an
    empty payload. A missing URL becomes ``urn:page:<id>``, and characters not allowed in a header are
    percent-encoded. Empty input produces a folder with no archives. Other columns are ignored. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    output_uri = resolve_new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", unhex(sha1("payload")))
    revisits_df = stage(_find_revisits(pages, settings.min_revisit_bytes), "revisits")
    join_condition = pages["page_id"].eqNullSafe(revisits_df["page_id"]) & (
        pages["digest"] == revisits_df["digest"]
    )
    (
        pages.join(revisits_df, join_condition, "left")
        .select(pages["*"], "original")
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(
            partial(_write_file, output_uri, date, settings),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        .write.parquet(f"{folder}/index")
    )


def _record_to_row(record: Record) -> dict[str, Any]:
    headers = record.headers
    payload = (
        record.block.partition(b"\r\n\r\n")[2]
        if headers["WARC-Type"] == "response"
        else None
    )
    if payload is not None and labelled_sha1(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "response_id": headers.get("WARC-Refers-To", headers["WARC-Record-ID"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in _rows(batches):
        n_records = 0
        with open_shard(folder, entry["file"]) as source:
            for rows in batched(
                map(_record_to_row, read_records(source)), _RECORD_BATCH_SIZE
            ):
                n_records += len(rows)
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
        if n_records != entry["count"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} records instead of {entry['count']}"
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record, validating payloads against their digests and record counts against the index.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``response_id`` (the id of the record that
    stores the payload), ``payload_digest`` (base32 SHA-1) and ``payload``, which is null for a revisit.
    """
    record_counts_df = spark.read.parquet(f"{folder}/index").groupBy("file").count()
    read_partition = partial(_read_files, files.get_qualified_uri(spark, folder))
    return repartition_by_file(record_counts_df).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with the response's ``payload_bytes``, and set ``refers_to`` to its page id for revisits."""
    sizes_df = stage(
        records.withColumn("stored", length("payload").cast("long")).drop("payload"),
        "records",
    )
    response_aggs = (
        "max(stored) AS payload_bytes",
        "max(IF(record_type = 'response', page_id, NULL)) AS refers_to",
    )
    resolved_df = with_group_aggregates(
        sizes_df, "response_id", "record_id", *response_aggs
    ).drop("stored")
    return resolved_df.withColumn(
        "refers_to", expr("IF(record_type = 'revisit', refers_to, NULL)")
    )
