"""Test that WARC archives round-trip without data loss for any split size."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest

from costbook.llm import queries, warc
from costbook.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    prose,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def _encode_resource_record(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def _blocks(archive, split_bytes, skip_damaged=False):
    file, size = io.BytesIO(archive), len(archive)
    return [
        record.block
        for start in range(0, size, split_bytes)
        for record in read_records_in_range(
            file, start, min(start + split_bytes, size), size, skip_damaged
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 10**6])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    # Synthetic payloads that look like the start of a record when stored without compression.
    false_headers = [
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        _encode_resource_record(b"inner") * 3,
    ]
    blocks = [b"", b"\r\n\r\n", *false_headers, b"last", false_headers[2]]
    assert (
        _blocks(
            b"".join(_encode_resource_record(block, level=0) for block in blocks),
            split_bytes,
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [8191, 70_000])
def test_reads_large_records_and_nested_archive(split_bytes):
    rng = random.Random(0)
    small_blocks = [rng.randbytes(700) for _ in range(300)]
    blocks = [
        *small_blocks,
        b"".join(map(_encode_resource_record, small_blocks)),
        rng.randbytes(200_000),
        *small_blocks,
    ]
    assert (
        _blocks(
            b"".join(_encode_resource_record(block, level=0) for block in blocks),
            split_bytes,
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [1, 50, 10**6])
def test_corrupt_records_raise_or_are_skipped(split_bytes):
    # The second and last records are deliberately truncated.
    archive = (
        _encode_resource_record(b"a")
        + _encode_resource_record(b"b")[:-9]
        + _encode_resource_record(b"c")
        + _encode_resource_record(b"d")[:30]
    )
    with pytest.raises(CorruptArchiveError):
        _blocks(archive, split_bytes)
    assert _blocks(archive, split_bytes, skip_damaged=True) == [b"a", b"c"]


def test_round_trip_query_preserves_and_deduplicates_payloads(spark, data_dir):
    # Synthetic pages with URLs and payloads that attempt header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        prose(0, 90_000),
        *map(prose, range(50)),
    ] * 2
    urls = [None, "", "http://example.org/é a\r\nWARC-Type: revisit"]
    rows = [
        dict(page_id=500 - n, url=urls[n % 3], html=html)
        for n, html in enumerate(htmls)
    ]
    expected, first_id_by_payload = [], {}
    for row in reversed(rows):
        payload = (row["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, row["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == row["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((row["page_id"], len(payload), digest, *type_and_ref))
    actual_df = queries.warc_round_trip(
        spark, data_dir(pages=pa.Table.from_pylist(rows))
    )
    assert sorted(actual_df.collect()) == expected


def test_writes_and_reads_archives_on_disk(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = add_duplicates_and_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "page_id"
    )
    output_dir = tmp_path / "my 100% crawl"
    manifest_df = warc.write_archives(pages_df, str(output_dir), min_revisit_bytes=3)
    assert sum(row.records for row in manifest_df.collect()) == 4
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 4
        and decompressed.count(b"\r\n\r\nabc\r\n\r\n") == 1
    )

    records = (
        warc.read_archives(spark, str(output_dir), split_bytes=100)
        .sort("target_uri")
        .collect()
    )
    assert [record.payload for record in records] == [b"ab", b"ab", b"abc", None]
    assert records[3].headers["warc-refers-to"] == records[2].record_id
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_handles_empty_input(spark, tmp_path):
    assert not warc.write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)
    ).collect()
    assert not warc.read_archives(spark, str(tmp_path)).collect()
