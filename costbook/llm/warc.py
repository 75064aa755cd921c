"""Write pages to WARC archives and read archives in parallel by byte range.

Folders are URIs or absolute paths that every executor can open with Arrow: shared disks, HDFS, S3
or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from costbook.llm.batches import SLICE_BYTES
from costbook.llm.frames import measured, deduplicate_by_id
from costbook.llm.warc_format import (
    BLANK_LINE,
    Record,
    encode_record,
    parse_headers,
    read_records_in_range,
)
from costbook.llm.words import sanitize_text
from costbook.operators.keyed import lookup_join
from costbook.sources.folders import Folder
from costbook.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_LEAST_SPLIT_BYTES = 2**16
_MOST_SPLIT_BYTES = 128 * 2**20


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark-style (not percent-encoded) location."""
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, ":/@")
    )


def _target_uri(page_id: int, url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        or f"urn:page:{page_id}"
    )


def _encode_page_record(date: str, page: dict) -> bytes:
    payload = page["payload"]
    digest = _payload_digest(page["payload"])

    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"{_HTTP_HEAD}\r\nContent-Length: {len(payload)}"
    if page["first_id"] in (None, page["page_id"]):
        return encode_record(headers, http_head.encode() + BLANK_LINE + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["first_id"]),
        "WARC-Refers-To-Target-URI": _target_uri(page["first_id"], page["first_url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: page["first_id"],
    }
    return encode_record(headers, http_head.encode() + BLANK_LINE)


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so a retried task leaves one complete archive."""
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page in itertools.chain([first_page], pages):
            archive.write(_encode_page_record(date, page))
            record_count += 1
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a response record and the others become revisit records that refer to it. Returns one
    row per `file` with its `records` count.

    A null html becomes an empty payload, and a null or empty url becomes `urn:page:<id>`.
    Whitespace in a url is percent-encoded. Pages are never split across records. Rows with a null
    id are dropped and the rest are deduplicated by id. Empty input writes no files, and other
    columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(""):
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    hashed_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
        F.unhex(F.sha2(sanitize_text("html"), 256)).alias("content"),
    )
    by_content = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_pages = by_content.agg(
        F.min("page_id").alias("first_id"),
        F.min_by("url", "page_id").alias("first_url"),
        F.count("*").alias("n"),
    )
    duplicate_groups = measured(canonical_pages.where("n > 1").drop("n"))
    records = lookup_join(hashed_pages, duplicate_groups, ["content"]).drop("content")
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, target.qualified(), date)
    return materialize(records.mapInArrow(write, "file string, records bigint"))


def _record_to_row(uri: str, record: Record) -> dict:
    headers = record.headers
    payload = record.block
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
        http_headers = parse_headers(http_head)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    warc_fields = (
        headers.get(f"warc-{name}") for name in ("type", "record-id", "target-uri")
    )
    return dict(
        zip(
            RECORD_SCHEMA.names,
            (
                uri,
                record.start,
                *warc_fields,
                headers,
                http_headers,
                payload,
                size,
                digest,
            ),
        )
    )


def _read_ranges(
    skip_damaged: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        uri, start, end, file_size = split.values()
        filesystem, path = fs.FileSystem.from_uri(uri)
        with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
            for record in read_records_in_range(
                file, start, end, file_size, skip_damaged
            ):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.block) + 2**10
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the `*.warc.gz` files in a folder into one RECORD_SCHEMA row per record.

    Files are divided into splits of `split_bytes`, by default a few per core and at most 128 MB
    each. A task scans its split for the gzip magic bytes, validates candidates by decoding them,
    and reads the records that start within the split. No index is needed, but each record must be
    its own gzip member.

    `payload_bytes` and `payload_digest` (base32 SHA-1) are computed from the stored payload.
    Revisit records have no payload, so both values come from their headers. Corrupt data raises an
    error unless `skip_damaged` is set. An empty folder or file produces no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    files = listing.select(F.col("_metadata.file_path").alias("uri"), "length").where(
        "length > 0"
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    if split_bytes is None:
        target_split_bytes = total_bytes // (4 * spark.sparkContext.defaultParallelism)
        split_bytes = min(
            max(target_split_bytes, _LEAST_SPLIT_BYTES), _MOST_SPLIT_BYTES
        )
    offsets = files.withColumn(
        "start", F.explode(F.expr(f"sequence(0, length - 1, {split_bytes})"))
    )
    splits = offsets.selectExpr(
        "uri", "start", f"least(start + {split_bytes}, length) AS end", "length"
    )
    repartitioned = splits.repartition(
        1 + total_bytes // max(split_bytes, _LEAST_SPLIT_BYTES)
    )
    return repartitioned.mapInArrow(
        partial(_read_ranges, skip_damaged), from_arrow_schema(RECORD_SCHEMA)
    )
