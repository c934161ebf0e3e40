"""Tests for quarantine, transcoding and coordinate imputation, checked per line in plain Python."""

from __future__ import annotations

import csv
import io
import re

import pytest

from listinglake.headers import parse_header
from listinglake.plans.repair import fill_missing_coordinates, transcode_files
from listinglake.queries.repairs import recode_files_to_utf8
from listinglake.sources.csv_folder import discover_files
from tests.support.duck import run_sql
from tests.support.files import read_csv, write_file

WELL_QUOTED_CSV_PATTERN = re.compile(r'(("([^"]|"")*+"|[^",][^,]*+|),)*+')


def read_input_lines(data_dir, table, line_expr):
    """Yield the dataset, file name, line number, header width and bytes of each input line."""
    lines = run_sql(
        f"""SELECT if(file_name GLOB 'Sold*', 'sold', 'listings'), file_name,
                   row_number() OVER (PARTITION BY file_id ORDER BY line_id), header_line, {line_expr}
            FROM snapshot_files JOIN {table} USING (file_id)
            WHERE folder = 'raw' AND NOT contains(file_name, '_filled')
              AND (file_name GLOB 'Sold*.csv' OR file_name GLOB 'Listing*.csv')""",
        data_dir,
    )
    for *line_key, header_line, data in zip(*lines.to_pydict().values(), strict=True):
        if header := parse_header(header_line):
            yield *line_key, len(header), data


def decode_with_fallback(data, *encodings):
    for encoding in encodings:
        try:
            return encoding, data.decode(encoding)
        except UnicodeDecodeError:
            continue
    return "unreadable", None


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_detects_encoding_per_line(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (*line_key, *decode_with_fallback(data, "utf-8", "windows-1252"))
        for *line_key, _, data in read_input_lines(
            data_dir, "received_lines", "line_bytes"
        )
    ]
    assert sorted(recode_files_to_utf8(spark, data_dir).collect()) == sorted(expected)


def test_transcode_rejects_in_place_output_and_multibyte_encodings(spark, tmp_path):
    with pytest.raises(ValueError, match="of their own"):
        transcode_files(spark, str(tmp_path), "cp1252", f"{tmp_path}/")
    with pytest.raises(ValueError, match="single-byte"):
        transcode_files(spark, str(tmp_path), "shift_jis", str(tmp_path / "out"))


def test_filled_copies_change_only_missing_coordinates(spark, tmp_path):
    write_file(
        tmp_path / "Sold1.csv",
        "PostalCode,Latitude,Longitude,Latitude,City",
        '90001,34.0,-118.0,1,"a,b"',
        "90001-1234,35,-119.00,2,N/A",
        "90001,0,0,3",
        "9000,,,4,Ayr",
    )
    write_file(tmp_path / "Listing1.csv", "ListingKey,PostalCode", "L1,90001")
    fill_missing_coordinates(
        discover_files(spark, str(tmp_path)).inputs(), str(tmp_path)
    )
    assert read_csv(tmp_path / "Sold1_filled.csv") == (
        [
            "PostalCode",
            "Latitude",
            "Longitude",
            "Latitude",
            "City",
            "CoordinatesFilled",
        ],
        [
            ["90001", "34.0", "-118.0", "1", "a,b", "False"],
            ["90001-1234", "35", "-119.00", "2", "N/A", "False"],
            ["90001", "34.5", "-118.5", "3", "", "True"],
            ["9000", "", "", "4", "Ayr", "False"],
        ],
    )
    assert read_csv(tmp_path / "Listing1_filled.csv") == (
        ["ListingKey", "PostalCode", "Latitude", "Longitude", "CoordinatesFilled"],
        [["L1", "90001", "34.5", "-118.5", "True"]],
    )
