"""Tests for reading CSV records from byte ranges. The malformed lines are synthetic test data."""

from __future__ import annotations

from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listinglake.sources import csv_records
from listinglake.sources.csv_records import MAX_RECORD_BYTES, read_header, read_records


def read_records_in_chunks(data, chunk_size=None):
    file, chunk_size = pa.BufferReader(data), chunk_size or len(data)
    header = read_header(file, "a.csv")
    ranges = (
        (start, min(start + chunk_size, len(data)))
        for start in range(0, len(data), chunk_size)
    )
    return [
        record
        for bounds in ranges
        for record in read_records(file, header, *bounds).to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from([b"a,b\r\n", b"a,b,c\n", b"a\r\n"]),
    st.lists(
        st.sampled_from([b'"', b",", b"x", b"\r\n", b"\r\n", b"\n", b"\xff"]),
        max_size=40,
    ),
    st.integers(1, 9),
)
def test_chunked_read_matches_full_read_without_data_loss(header, tokens, chunk_size):
    data = header + b"".join(tokens)
    with mock.patch.object(csv_records, "_FIRST_MARGIN", 1):
        assert read_records_in_chunks(data, chunk_size) == read_records_in_chunks(data)
    assert b"".join(read_records_in_chunks(data)).translate(None, b"\r\n") == b"".join(
        tokens
    ).translate(None, b"\r\n")


@pytest.mark.parametrize(
    "records",
    [
        [
            b'A,Residential,"cut off',
            b"B,Residential,b",
            b"C,Land,c",
            b'D,Residential,pipe 8"',
        ],
        [b'A,Residential,"cut off', b'D,pipe 8",d', b'E,x,"one\r\n\r\ntwo"', b""],
        [
            b'"first\r\ncell",b,"last\r\ncell"',
            b'A,"two\nlines,cut off',
            b"short",
            b"B,b,b",
        ],
    ],
)
def test_malformed_line_is_not_merged_with_adjacent_records(records):
    assert (
        read_records_in_chunks(b"\r\n".join([b"key,type,note", *records, b""]), 7)
        == records
    )


@pytest.mark.parametrize("line", [b"1,whole", b"short"])
def test_distant_unmatched_quotes_do_not_create_oversized_record(line):
    records = [b'0,"cut off', *[line] * 1_000_000, b'8"']
    assert read_records_in_chunks(b"\r\n".join([b"id,note", *records])) == records


def test_rejects_header_exceeding_max_record_size():
    with pytest.raises(ValueError, match=f"first {MAX_RECORD_BYTES} bytes"):
        read_records_in_chunks(b"x" * (MAX_RECORD_BYTES + 1))
