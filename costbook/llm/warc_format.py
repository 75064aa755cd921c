"""Encode WARC/1.1 records (ISO 28500) as gzip members and read them from any file offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_VERSION = b"WARC/"
_READ_BYTES = 2**13

# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at a record boundary are not a valid record."""


class Record(NamedTuple):
    """A WARC record with lowercased header names and the byte offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 4) -> bytes:
    """Encode a record as a single gzip member."""
    fields = {**headers, "Content-Length": len(block)}
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(head.encode() + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the start line and lowercasing the names."""
    text = head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _read_record_at(file: BinaryIO, start: int) -> Record | None:
    """Return the record at `start` if its gzip checksum and Content-Length are valid, else None."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        try:
            content += decompressor.decompress(chunk := file.read(_READ_BYTES))
        except zlib.error:
            return None
        if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
            return None
    head, _, body = bytes(content).partition(BLANK_LINE)
    headers = parse_headers(head)
    block = body.removesuffix(BLANK_LINE)
    if "warc-type" not in headers or headers.get("content-length") != str(len(block)):
        return None
    return Record(start, file.tell() - len(decompressor.unused_data), headers, block)


def _find_next_record(file: BinaryIO, position: int, limit: int) -> Record | None:
    """Return the first valid record that starts in `[position, limit)`, or None."""
    while position < limit:
        file.seek(position)
        magic_offset = file.read(_READ_BYTES + len(GZIP_MAGIC) - 1).find(GZIP_MAGIC)
        if magic_offset < 0:
            position += _READ_BYTES
        elif position + magic_offset < limit and (
            record := _read_record_at(file, position + magic_offset)
        ):
            return record
        else:
            position += magic_offset + 1
    return None


def _is_top_level_record(file: BinaryIO, record: Record | None, file_size: int) -> bool:
    """Return True if the record is definitely top-level, not from an archive nested in a payload.

    Nested records are only visible inside a stored deflate block, so a contiguous run of them
    cannot exceed the maximum block size.
    """
    lookahead_end = min(record.start + _STORED_BLOCK_BYTES + 1, file_size)
    while record and record.end < lookahead_end:
        record = _read_record_at(file, record.end)
    return record is not None


def _find_record_boundary(file: BinaryIO, start: int, end: int, file_size: int) -> int:
    """Find a top-level record boundary from which a sequential read covers the whole range."""
    lookback_bytes = 0
    while lookback_bytes < start:
        record = _find_next_record(file, start - lookback_bytes, end)
        if record is None:
            return file_size
        if _is_top_level_record(file, record, file_size):
            return record.start
        lookback_bytes = max(2 * lookback_bytes, _STORED_BLOCK_BYTES)
    return 0


def read_records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int, skip_damaged: bool = False
) -> Iterator[Record]:
    """Yield the records that start in `[start, end)`, even if they extend past `end`.

    The following record is also validated, so corruption is detected however the file is split.
    """
    position = _find_record_boundary(file, start, end, file_size)
    while position < file_size:
        record = _read_record_at(file, position)
        if record is None and not skip_damaged:
            raise CorruptArchiveError(f"no valid record at byte {position}")
        record = record or _find_next_record(file, position, end)
        if record is None or record.start >= end:
            return
        if record.start >= start:
            yield record
        position = record.end
