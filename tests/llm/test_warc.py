"""Tests that WARC archives round-trip and that only corrupted records are lost. All corruption here is synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from loanmart.llm.warc import (
    build_capture_index,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from loanmart.llm.warc_format import TolerantWarcReader, serialize_record
from tests.llm.samples import make_pages_df, generate_text
from tests.support import assert_rows


def make_warc_record(payload, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(headers, payload, compress)


def read_payloads_or_errors(content, max_record_bytes=1 << 30):
    entries = list(TolerantWarcReader(pa.BufferReader(content), max_record_bytes))
    assert [0, *accumulate(entry.length for entry in entries)] == [
        *(entry.offset for entry in entries),
        len(content),
    ]
    return [entry.damage or entry.payload for entry in entries]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, compress):
    edge_case_page = "é\r\n\r\nWARC/1.1\r\n\0"
    long_page = generate_text("long", 7000) * 100
    archive_dir = str(tmp_path / "my archives")
    rows = [
        (3, "http://a.example/x y\r\nz", edge_case_page),
        (None, None, edge_case_page),
        (2, "http://b.example/", edge_case_page),
    ]
    rows += [(4, None, None), (5, "", ""), (6, "http://c.example/", long_page)]
    rows += [(7, "http://d.example/", "twice")] * 2
    files = write_archives(
        make_pages_df(spark, rows), archive_dir, compress=compress, file_bytes=1000
    ).collect()
    entries_df = read_archives(spark, archive_dir)

    def make_index_row(page_id, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    revisit_targets = {3: 2, None: 2, 5: 4}
    assert len(files) > 1 and sum(file.records for file in files) == len(rows)
    expected = [
        make_index_row(page_id, html, revisit_targets.get(page_id))
        for page_id, _, html in rows
    ]
    assert_rows(build_capture_index(entries_df).drop("url"), expected)
    records_by_page_id = {
        row.page_id: (row.url, row.payload) for row in entries_df.collect()
    }
    assert records_by_page_id[3] == ("http://a.example/x%20y%0D%0Az", b"")
    assert (records_by_page_id[2][1], records_by_page_id[6][1]) == (
        edge_case_page.encode(),
        long_page.encode(),
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), archive_dir)


def test_compressed_record_is_plain_record_in_gzip_member():
    uncompressed = make_warc_record(b"abc", False)
    assert gzip.decompress(make_warc_record(b"abc", True) * 2) == uncompressed * 2
    assert uncompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: "
    ) and uncompressed.endswith(b"Content-Length: 3\r\n\r\nabc\r\n\r\n")


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_or_corrupted_record_does_not_affect_adjacent_records(compress):
    first, middle, last = (
        make_warc_record(payload, compress)
        for payload in (b"first", b"middle " * 9, b"last")
    )
    for offset in range(1, len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (middle[:offset], middle[offset:], flipped):
            first_result, middle_result, last_result = read_payloads_or_errors(
                first + corrupted + last
            )
            assert (first_result, last_result) == (b"first", b"last")
            assert isinstance(middle_result, str) or (
                corrupted is flipped and middle_result == b"middle " * 9
            )


def test_reports_garbage_false_magic_bytes_and_oversized_records_as_gaps():
    garbage = random.Random(7).randbytes(5 << 20) + b"\x1f\x8b\x08WARC/1.0\r\n"
    content = (
        garbage
        + make_warc_record(b"a", False)
        + make_warc_record(bytes(10**7), True)
        + make_warc_record(b"b", True)
        + make_warc_record(b"c", True)[:-1]
    )
    assert read_payloads_or_errors(content, 10**6) == [
        "no version line",
        b"a",
        "record too large",
        b"b",
        "gzip member cut off",
    ]
    assert read_payloads_or_errors(b"") == []


def test_multi_record_gzip_member_yields_all_valid_records():
    first, middle, last = (
        make_warc_record(payload, False) for payload in (b"first", b"middle", b"last")
    )
    next_member = make_warc_record(b"after", True)
    assert read_payloads_or_errors(
        gzip.compress(first + middle + last) + next_member
    ) == [b"first", b"middle", b"last", b"after"]
    corrupted_member = gzip.compress(
        first + middle.replace(b"middle", b"muddle") + last
    )
    assert read_payloads_or_errors(corrupted_member + next_member) == [
        b"first",
        "wrong block digest",
        b"last",
        b"after",
    ]
    assert read_payloads_or_errors(
        gzip.compress(b"") + gzip.compress(b"no record") + next_member
    ) == ["empty gzip member", b"after"]


def test_quarantined_gaps_include_offset_and_length(spark, tmp_path):
    valid_record = make_warc_record(b"intact", False)
    (tmp_path / "old.warc").write_bytes(
        valid_record + valid_record.replace(b"intact", b"broken") + valid_record
    )
    entries_df = read_archives(spark, str(tmp_path))
    assert_rows(
        get_quarantined_gaps(entries_df).drop("file"),
        [(len(valid_record), len(valid_record), "wrong block digest")],
    )
    assert_rows(entries_df.select("payload").dropna(), [(b"intact",)] * 2)
