"""Read a set of CSV files in a single scan, parsing each file with its own header."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS, Dataset
from listinglake.fields import FIELD_TYPES, TEXT
from listinglake.functions import csv_text
from listinglake.functions.csv_text import NULL_MARKERS
from listinglake.functions.sql import quote_column, literal, matches, string_array
from listinglake.functions.values import Parser, parse
from listinglake.headers import union_column_names, parse_header, unique_names
from listinglake.months import MONTH_LABEL_PATTERN
from listinglake.operators.columns import with_computed_once, with_parsed_columns
from listinglake.operators.filters import exclude_derived_files
from listinglake.runtime import (
    broadcast_if_small,
    is_small_table,
    create_small_frame,
    repartition_if_small,
)

# Data growth increases file size rather than file count, so the file listing stays small.
MAX_FILES = 100_000
# For file system sources, a line ID is the block number followed by this many bits of line offset.
BLOCK_BITS = 32
_BLOCK = f"shiftright(line_id, {BLOCK_BITS}) AS block"

# Parse error reason for a line already split into ``cells``; null if the line is valid.
PARSE_ERROR_EXPR = """CASE WHEN NOT is_valid_utf8(line_text) THEN 'not_utf8'
    WHEN cells IS NULL THEN 'bad_quoting' WHEN size(cells) > width THEN 'too_many_cells' END"""

_FILES_SCHEMA = """file_id bigint, file_name string, modified_at timestamp_ntz, header_line string,
    header array<string>, columns array<string>"""


def glob_to_regex(pattern: str) -> str:
    """Convert a case-sensitive glob with ``*`` and ``?`` wildcards to a regular expression."""
    wildcards = {"*": ".*", "?": "."}
    return (
        "(?s:"
        + "".join(wildcards.get(char) or re.escape(char) for char in pattern)
        + ")"
    )


def with_dataset(files: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Add ``dataset`` and ``file_month``, derived from the file name (null if not matched)."""
    dataset_cases, month_cases = [], []
    for dataset in datasets:
        is_month_file = matches(
            "file_name", rf"{re.escape(dataset.prefix)}{MONTH_LABEL_PATTERN}\.csv"
        )
        is_dataset_file = matches("file_name", glob_to_regex(dataset.pattern))
        dataset_cases.append(f"WHEN {is_dataset_file} THEN {literal(dataset.name)}")
        month_cases.append(
            f"WHEN {is_month_file} THEN substr(file_name, {len(dataset.prefix) + 1}, 6)"
        )
    return files.selectExpr(
        "*",
        f"CASE {' '.join(dataset_cases)} END AS dataset",
        f"CASE {' '.join(month_cases)} END AS file_month",
    )


def column_indexes_expr(names_expr: str, among: str = "columns") -> str:
    """Build SQL mapping an array of column names to their 0-based indexes (-1 if missing)."""
    return f"transform({names_expr}, name -> int(array_position({among}, name)) - 1)"


@dataclass(frozen=True)
class FileSet:
    """CSV files on a file system (``discover_files``) or in tables (``load_archived_files``).

    ``files`` has one row per file: ``file_id``, ``file_name``, ``modified_at``, ``header_line``,
    ``header`` (an array) and ``columns`` (the header with duplicates renamed). ``read_lines``
    returns the records for the given file IDs as ``file_id``, ``line_id`` and ``line_text``.
    Values that depend only on the header are computed once per file and joined to the lines.
    If ``in_blocks`` is set, as it is for file system sources, lines are in read order and their IDs
    are contiguous within a block. For those sources, ``sizes`` maps file names to sizes in bytes.
    """

    files: DataFrame
    read_lines: Callable[[set[int]], DataFrame]
    needs_spreading: bool = False
    in_blocks: bool = False
    sizes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        listing: Iterable[tuple[int, str, datetime, str | None]],
        read_lines: Callable[[set[int]], DataFrame],
    ) -> FileSet:
        """Build a file set from each file's ID, name, modification time and header line."""
        file_rows = []
        for file_id, name, modified_at, header_line in listing:
            header = parse_header(header_line)
            file_rows.append(
                (file_id, name, modified_at, header_line, header, unique_names(header))
            )
        return cls(create_small_frame(spark, file_rows, _FILES_SCHEMA), read_lines)

    def where(self, condition: str) -> FileSet:
        """Filter files by a SQL condition; excluded files are not read."""
        return replace(self, files=self.files.where(condition))

    def with_columns(self, **expressions: str) -> FileSet:
        """Add file-level columns, which are later joined to each of the file's lines."""
        column_exprs = (
            f"{expression} AS {name}" for name, expression in expressions.items()
        )
        return replace(self, files=self.files.selectExpr("*", *column_exprs))

    def matching(self, pattern: str) -> FileSet:
        """Keep the files whose name matches a glob pattern."""
        return self.where(matches("file_name", glob_to_regex(pattern)))

    def named(self, names: Iterable[str]) -> FileSet:
        """Keep the files with exactly these names."""
        return self.where(f"array_contains({string_array(names)}, file_name)")

    def originals(self) -> FileSet:
        """Exclude derived files."""
        return replace(self, files=exclude_derived_files(self.files))

    def of_datasets(self, datasets: Sequence[Dataset] = DATASETS) -> FileSet:
        """Return the datasets' files, including derived files, tagged by ``with_dataset``."""
        return replace(self, files=with_dataset(self.files, datasets)).where(
            "dataset IS NOT NULL"
        )

    def inputs(self, datasets: Sequence[Dataset] = DATASETS) -> FileSet:
        """Return the input files used to build the datasets' histories."""
        return self.of_datasets(datasets).originals()

    def headers(self) -> dict[str, list[str]]:
        """Map each file name, in read order, to the file's unique column names."""
        return dict(sorted(self.files.select("file_name", "columns").collect()))

    def header_lines(self) -> dict[int, tuple[str, str | None]]:
        """Map each file ID to its name and header line (``None`` if it has no header)."""
        header_expr = "if(size(header) > 0, header_line, NULL)"
        listing = self.files.selectExpr("file_id", "file_name", header_expr).collect()
        return {file_id: (name, header_line) for file_id, name, header_line in listing}

    def raw_lines(self) -> DataFrame:
        """Return the unparsed records as ``file_id``, ``line_id`` and ``line_text``."""
        return self.read_lines(self._file_ids())

    def lines(self) -> DataFrame:
        """Return each line joined to its file metadata, with its packed ``cells`` and ``kind``.

        ``kind`` is 'blank', 'broken' (invalid UTF-8, malformed quoting, or more cells than the
        header) or 'row'. Files without a header are skipped.
        """
        files = self.files.selectExpr("*", "size(header) AS width").where("width > 0")
        file_ids = self._file_ids()
        lines = self.read_lines(file_ids)
        if self.needs_spreading:
            lines = repartition_if_small(lines, "line_id")
        lines = lines.join(broadcast_if_small(files, len(file_ids)), "file_id")
        packed = lines.selectExpr("*", f"{csv_text.pack('line_text')} AS packed_line")
        return with_computed_once(
            packed, "cells", "split(packed_line, ',')"
        ).selectExpr(
            "* EXCEPT (packed_line)",
            f"""CASE WHEN {PARSE_ERROR_EXPR} IS NOT NULL THEN 'broken'
                     WHEN size(cells) = 1 AND {csv_text.is_blank("line_text")} THEN 'blank'
                     ELSE 'row' END AS kind""",
        )

    def lines_with(
        self,
        fields: Sequence[str],
        markers: Sequence[str] = NULL_MARKERS,
        parser: Parser = parse,
    ) -> DataFrame:
        """Return ``lines`` with ``fields`` as typed columns and their header indexes in ``places``.

        A cell becomes null if it is missing, matches a null marker or cannot be parsed as its type.
        """
        field_exprs = {}
        for index, name in enumerate(fields):
            cell = field_cell_expr(index)
            field_exprs[name] = (
                csv_text.cell_value(cell, markers)
                if FIELD_TYPES[name] == TEXT
                else cell
            )
        lines = self.with_columns(
            places=column_indexes_expr(string_array(fields))
        ).lines()
        return with_parsed_columns(lines, field_exprs, parser=parser)

    def rows(
        self,
        fields: Sequence[str],
        markers: Sequence[str] = NULL_MARKERS,
        parser: Parser = parse,
    ) -> DataFrame:
        """Return the result of ``lines_with``, excluding blank and malformed lines."""
        return self.lines_with(fields, markers, parser).where("kind = 'row'")

    def _file_ids(self) -> set[int]:
        return {row.file_id for row in self.files.selectExpr("file_id").collect()}


def field_cell_expr(index: int) -> str:
    """Build SQL for the packed cell of the field at 0-based ``index`` in ``FileSet.lines_with``."""
    return f"get(cells, get(places, {index}))"


def check_file_count(listing: Sequence[object]) -> None:
    """Raise ``ValueError`` if the file listing is too large to hold on the driver."""
    if len(listing) > MAX_FILES:
        raise ValueError(
            f"A folder of monthly exports cannot have over {MAX_FILES} files"
        )


def compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Count the lines that precede each block in its file, for a file system source."""
    offset_expr = (
        "sum(count) OVER (PARTITION BY file_id ORDER BY block) - count AS earlier_lines"
    )
    return (
        lines.groupBy("file_id", F.expr(_BLOCK))
        .count()
        .selectExpr("block", offset_expr)
    )


def with_line_numbers(lines: DataFrame, block_offsets: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file, using offsets from ``compute_block_offsets``."""
    return (
        lines.selectExpr("*", _BLOCK)
        .join(block_offsets, "block")
        .selectExpr(
            "* EXCEPT (block, earlier_lines)",
            f"earlier_lines + line_id - shiftleft(block, {BLOCK_BITS}) + 1 AS line_no",
        )
    )


def load_archived_files(files: DataFrame, lines: DataFrame) -> FileSet:
    """Build a ``FileSet`` from a table listing one folder's files and a table of their lines."""
    file_metadata = files.selectExpr(
        "file_id", "file_name", "modified_at", "header_line"
    )
    listing = file_metadata.take(MAX_FILES + 1)
    check_file_count(listing)

    def read_lines(file_ids: set[int]) -> DataFrame:
        return lines.where(
            f"file_id IN ({', '.join(map(str, sorted(file_ids))) or 'NULL'})"
        )

    archive = FileSet.of(lines.sparkSession, listing, read_lines)
    return replace(archive, needs_spreading=is_small_table(lines))


def scan_csv(files: FileSet, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Union the files' rows by column name, as strings, with ``_source_file`` and ``_source_row``.

    Spark column names are case-insensitive, so ``city`` after ``City`` is renamed to ``city.1``.
    """
    column_names = union_column_names(files.headers().values())
    aliases = unique_names(column_names, ignore_case=True)
    lines = files.with_columns(
        places=column_indexes_expr(string_array(column_names))
    ).lines()
    values_expr = f"transform(places, place -> {csv_text.cell_value('get(cells, place)', markers)})"
    return with_computed_once(
        lines.where("kind = 'row'"), "texts", values_expr
    ).selectExpr(
        *(
            f"get(texts, {index}) AS {quote_column(alias)}"
            for index, alias in enumerate(aliases)
        ),
        "file_name AS _source_file",
        "line_id AS _source_row",
    )
