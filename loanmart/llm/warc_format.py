"""Serialize, parse and validate WARC records (ISO 28500), resynchronizing after corrupt data."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(r"([\w.-]+):[ \t]*(.*)")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_WINDOW_BYTES = 4 << 20
_STEP_BYTES = 16 << 10
_GZIP_LEVEL = 4


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class ArchiveEntry(NamedTuple):
    """A byte range of an archive: either a valid record or a corrupt gap, with the reason in ``damage``."""

    offset: int
    length: int
    fields: Mapping[str, str]
    payload: bytes | None
    damage: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, as its own gzip member if ``compress`` is set. Fields that are None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record


def _parse_header_fields(header: bytes) -> dict[str, str]:
    if not _VERSION_LINE.match(header):
        raise CorruptRecordError("no version line")
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    fields: dict[str, str] = {}
    for match in map(_FIELD.fullmatch, lines):
        # A duplicate required field indicates a truncated header running into the next record's header.
        if (
            not match
            or (name := match[1].lower()) in _REQUIRED_FIELDS
            and name in fields
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = match[2].rstrip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise CorruptRecordError("required field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    return fields


def _check_digest(digest_header: str | None, content: bytes, part_name: str) -> None:
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError(f"wrong {part_name} digest")


def _extract_validated_payload(fields: Mapping[str, str], body: bytes) -> bytes:
    """Validate the bytes that follow a record's header and return the payload."""
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("wrong length")
    block = body[:length]
    _check_digest(fields.get("warc-block-digest"), block, "block")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-block-digest", "warc-truncated"} & fields.keys()
    ):
        _check_digest(fields.get("warc-payload-digest"), payload, "payload")
    return payload


class TolerantWarcReader:
    """Streaming reader for a file of uncompressed records or gzip members.

    Only one record or member and a read buffer are held in memory. The entries cover the file exactly.
    Entries from the same member share its offset, and the last one carries its length.

    A record or member larger than ``max_record_bytes`` is reported as a gap, so that a corrupt length or a
    decompression bomb cannot exhaust the task's memory. Input marked as ``inflated`` is not decompressed again.
    """

    def __init__(
        self, file: pa.NativeFile, max_record_bytes: int, inflated: bool = False
    ):
        self._file = file
        self._size = file.size()
        self._max_record_bytes = max_record_bytes
        self._window = b""
        self._window_start = 0
        self._inflated = inflated

    def __iter__(self) -> Iterator[ArchiveEntry]:
        position = last_valid_end = 0
        first_error = None
        while position < self._size:
            is_gzip_member = (
                not self._inflated
                and self._bytes(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            try:
                entries = (
                    self._member(position)
                    if is_gzip_member
                    else [self._plain_record(position)]
                )
            except CorruptRecordError as error:
                first_error = first_error or str(error)
                position = self._next_start(position + 1)
                continue
            if first_error:
                yield ArchiveEntry(
                    last_valid_end, position - last_valid_end, {}, None, first_error
                )
            yield from entries
            position = last_valid_end = position + entries[-1].length
            first_error = None
        if first_error:
            yield ArchiveEntry(
                last_valid_end, self._size - last_valid_end, {}, None, first_error
            )

    def _bytes(self, start: int, count: int) -> bytes:
        end = min(start + count, self._size)
        if start >= end:
            return b""
        if start < self._window_start or end > self._window_start + len(self._window):
            read_size = min(max(count, _WINDOW_BYTES), self._size - start)
            self._window, self._window_start = (
                self._file.read_at(read_size, start),
                start,
            )
        return self._window[start - self._window_start : end - self._window_start]

    def _next_start(self, position: int) -> int:
        for start in range(position, self._size, _STEP_BYTES):
            if match := _RECORD_START.search(self._bytes(start, 2 * _STEP_BYTES)):
                return start + match.start()
        return self._size

    def _member(self, start: int) -> list[ArchiveEntry]:
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        byte_budget = self._max_record_bytes + 1
        position = start
        while not decompressor.eof:
            if not (compressed := self._bytes(position, _STEP_BYTES)):
                raise CorruptRecordError("gzip member cut off")
            try:
                chunks.append(decompressor.decompress(compressed, byte_budget))
            except zlib.error as error:
                raise CorruptRecordError("broken gzip member") from error
            position = position + len(compressed)
            byte_budget = byte_budget - len(chunks[-1])
            if not byte_budget:
                raise CorruptRecordError("record too large")
        if not any(chunks):
            raise CorruptRecordError("empty gzip member")
        *preceding, last = TolerantWarcReader(
            pa.BufferReader(b"".join(chunks)), self._max_record_bytes, inflated=True
        )
        if last.damage and not preceding:
            raise CorruptRecordError(last.damage)
        member_entry = last._replace(
            offset=start, length=position - len(decompressor.unused_data) - start
        )
        return [
            *(entry._replace(offset=start, length=0) for entry in preceding),
            member_entry,
        ]

    def _plain_record(self, start: int) -> ArchiveEntry:
        header, separator, _ = self._bytes(start, _STEP_BYTES).partition(_BLANK_LINE)
        if not separator:
            header = self._bytes(start, _MAX_HEADER_BYTES).partition(_BLANK_LINE)[0]
        fields = _parse_header_fields(header)
        header_length = len(header) + len(_BLANK_LINE)
        body_length = int(fields["content-length"]) + len(_BLANK_LINE)
        if header_length + body_length > self._max_record_bytes:
            raise CorruptRecordError("record too large")
        payload = _extract_validated_payload(
            fields, self._bytes(start + header_length, body_length)
        )
        return ArchiveEntry(start, header_length + body_length, fields, payload)
