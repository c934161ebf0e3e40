"""Tests for reading and writing CSV files, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import io
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from listinglake import SOLD
from listinglake.functions.csv_text import (
    NULL_MARKERS,
    ONLY_EMPTY,
    join_cells,
    pack,
    unpack_cell,
)
from listinglake.headers import parse_header, unique_names
from listinglake.operators.ordering import order_by_source
from listinglake.queries import steps
from listinglake.runtime import create_small_frame
from listinglake.sources import tables
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.csv_sink import (
    CsvOutput,
    restore_folder,
    write_combined,
    write_csv_set,
)
from listinglake.sources.file_set import scan_csv
from tests.support.duck import run_sql
from tests.support.files import (
    list_part_files,
    read_csv,
    list_visible_names,
    write_file,
)
from tests.support.odd_tables import TEXT_VALUES

WELL_FORMED_CSV_PATTERN = re.compile(r'(("([^"]|"")*"|[^",][^,]*|),)*')


def read_ordered_rows(spark, folder):
    rows = order_by_source(
        scan_csv(discover_files(spark, str(folder)), ONLY_EMPTY)
    ).collect()
    return [[value or "" for value in row] for row in rows]


def split_line(line):
    return next(csv.reader(io.StringIO(line, newline="")), [""])


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text('",cq! ', max_size=9), min_size=100, max_size=200))
def test_line_parsing_matches_csv_reader_or_returns_null_if_malformed(spark, lines):
    parsed_df = (
        create_small_frame(spark, [(line,) for line in lines], "line string")
        .selectExpr("line", f"split({pack('line')}, ',') AS cells")
        .selectExpr(
            "line",
            f"transform(cells, cell -> {unpack_cell('cell')})",
            join_cells("cells"),
        )
    )
    for line, values, rejoined in parsed_df.collect():
        if WELL_FORMED_CSV_PATTERN.fullmatch(line + ","):
            assert values == split_line(line) == split_line(rejoined)
        else:
            assert values is None


@pytest.mark.parametrize("terminators", [["\r\n"], ["\n"], ["\r\n", "\n"]])
def test_record_order_is_preserved_across_input_splits(
    spark, configure, tmp_path, terminators
):
    rng = Random(1)
    values = [*TEXT_VALUES, "a cell longer than a block\r\n" * 40]
    rows = [[str(index), *rng.choices(values, k=2)] for index in range(300)]
    rows[150] = header = ["id", "a", "b"]
    with (tmp_path / "long.csv").open("w", newline="") as file:
        for index, row in enumerate([header, *rows]):
            csv.writer(
                file, lineterminator=terminators[index % len(terminators)]
            ).writerow(row)
    configure("spark.sql.files.maxPartitionBytes", 701)
    assert read_ordered_rows(spark, tmp_path) == rows


def test_typical_exports_are_partitioned_and_read_without_shuffle(
    spark, configure, tmp_path
):
    write_file(
        tmp_path / "a.csv", "id,note", *(f'{n},"two\nlines"' for n in range(500))
    )
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = discover_files(spark, str(tmp_path)).raw_lines()
    assert lines_df.rdd.getNumPartitions() > 5
    assert (
        "hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )
    assert read_ordered_rows(spark, tmp_path) == [
        [str(n), "two\nlines"] for n in range(500)
    ]


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed = ['1,"open', '5,"open', '9,"closed"too early']
    lines = [
        malformed[0],
        "2,x",
        '3,5" pipe',
        '4,"a\r\nb"',
        malformed[1],
        '6,"y"',
        '7,8"',
        '8,"\nz"',
    ]
    write_file(tmp_path / "a.csv", "id,note", *lines, malformed[2])
    assert read_ordered_rows(spark, tmp_path) == [
        ["2", "x"],
        ["3", '5" pipe'],
        ["4", "a\r\nb"],
        ["6", "y"],
        ["7", '8"'],
        ["8", "\nz"],
    ]
    malformed_df = discover_files(spark, str(tmp_path)).lines().where("kind = 'broken'")
    assert sorted(row.line_text for row in malformed_df.collect()) == malformed


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(
        tmp_path / "1 [x].csv", "\N{ZERO WIDTH NO-BREAK SPACE}a,b", "1,2", " \t", "3"
    )
    write_file(tmp_path / "2.csv", "", 'b,"a",a', "4,5,6", terminator="\n")
    write_file(tmp_path / "3.csv")
    write_file(tmp_path / "4.csv", "c", terminator="")
    write_file(tmp_path / "5.CSV", "a", "other name")
    write_file(tmp_path / "archive" / "6.csv", "a", "other folder")
    assert discover_files(spark, str(tmp_path)).headers() == {
        "1 [x].csv": ["a", "b"],
        "2.csv": ["b", "a", "a.1"],
        "3.csv": [],
        "4.csv": ["c"],
    }
    assert read_ordered_rows(spark, tmp_path) == [
        ["1", "2", "", ""],
        ["3", "", "", ""],
        ["5", "4", "6", ""],
    ]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv" / "part-0", "x,y", "1,2")
    write_file(tmp_path / "a.csv" / "part-1", "y,x", "3,4")
    with pytest.raises(PythonException, match="ValueError.*differ in header"):
        read_ordered_rows(spark, tmp_path)


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_text(spark, tmp_path, single_file):
    rows = [[text, "\0" + text] for text in TEXT_VALUES]
    df = create_small_frame(spark, rows, "a string, `b,c` string")
    write_combined(df, str(tmp_path / "out.csv"), single_file)
    assert (tmp_path / "out.csv").is_file() == single_file
    assert read_csv(tmp_path / "out.csv") == (["a", "b,c"], rows)
    assert read_ordered_rows(spark, tmp_path) == rows


@pytest.mark.parametrize("single_file", [False, True])
def test_writes_header_for_empty_dataframe(spark, tmp_path, single_file):
    write_combined(
        create_small_frame(spark, [], "a int, b int"),
        str(tmp_path / "out.csv"),
        single_file,
    )
    assert read_csv(tmp_path / "out.csv") == (["a", "b"], [])


def test_empty_single_column_row_is_not_dropped_as_blank_line(spark, tmp_path):
    write_combined(
        create_small_frame(spark, [[None], [" "], ["x"]], "a string"),
        str(tmp_path / "a.csv"),
    )
    assert read_ordered_rows(spark, tmp_path) == [[""], [" "], ["x"]]


def test_large_output_is_split_into_part_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxRecordsPerFile", 7)
    records_df = spark.range(1003).selectExpr(
        "if(id < 1000, 'big.csv', 'small.csv') AS file_name",
        "string(id) AS record",
        "id AS position",
    )
    counts = {"big.csv": 1000, "none.csv": 0, "small.csv": 3}
    outputs = [CsvOutput(name, "id", row_count) for name, row_count in counts.items()]
    write_csv_set(records_df, outputs, str(tmp_path), rows_per_part=50)
    assert {
        name: len(read_csv(tmp_path / name)[1]) for name in list_visible_names(tmp_path)
    } == counts
    assert len(list_part_files(tmp_path / "big.csv")) == 20


def test_restore_folder_preserves_archived_rows_and_order(spark, odd_dir, tmp_path):
    archive = tables.read_export_files(spark, odd_dir).matching("*.csv")
    restore_folder(archive, str(tmp_path), rows_per_part=20)
    expected = order_by_source(scan_csv(archive, ONLY_EMPTY)).collect()
    assert read_ordered_rows(spark, tmp_path) == [
        [value or "" for value in row] for row in expected
    ]


def get_expected_sold_rows(data_dir):
    """Return the non-empty cells of each valid row in the sold input files, keyed by line ID."""
    lines = run_sql(
        """SELECT line_id, header_line, line_text FROM snapshot_files JOIN snapshot_lines
           USING (file_id) WHERE folder = 'raw' AND file_name GLOB 'Sold*.csv'
           AND NOT contains(file_name, '_filled')""",
        data_dir,
    )
    rows = {}
    for line_id, header_line, text in zip(*lines.to_pydict().values()):
        names, cells = unique_names(
            parse_header(header_line), ignore_case=True
        ), split_line(text)
        if (
            text.strip(" \t")
            and WELL_FORMED_CSV_PATTERN.fullmatch(text + ",")
            and len(cells) <= len(names)
        ):
            rows[line_id] = {name: cell for name, cell in zip(names, cells) if cell}
    return rows


def get_non_null_cells(row):
    cells = row.asDict().items()
    return {
        name: value
        for name, value in cells
        if value is not None and name[:7] != "_source"
    }


def test_individual_steps_match_reference_parser(spark, odd_dir):
    def collect_by_line(df):
        return {row._source_row: get_non_null_cells(row) for row in df.collect()}

    raw = get_expected_sold_rows(odd_dir)
    cleaned = {
        line_id: {
            name: cell for name, cell in cells.items() if cell not in NULL_MARKERS
        }
        for line_id, cells in raw.items()
    }
    assert collect_by_line(steps.scan_csv(spark, odd_dir)) == raw
    assert collect_by_line(steps.normalize_nulls(spark, odd_dir)) == cleaned
    union_df = steps.union_by_name(spark, odd_dir)
    assert (
        collect_by_line(
            union_df.where(union_df["_source_file"].startswith(SOLD.prefix))
        )
        == cleaned
    )
    typed_df = steps.infer_types(spark, odd_dir)
    assert dict(typed_df.dtypes)["Extra"] == "boolean"
    assert {n: set(row) for n, row in collect_by_line(typed_df).items()} == {
        n: set(cleaned[n]) for n in cleaned
    }
    output_rows = [
        get_non_null_cells(row)
        for row in steps.write_combined(spark, odd_dir).collect()
    ]
    assert sorted(sorted(row.items()) for row in output_rows) == sorted(
        sorted(row.items()) for row in cleaned.values()
    )
