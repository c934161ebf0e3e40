"""Read a folder of CSV files in a single pass, splitting large files across tasks.

A CSV is either a single file or a folder of part files that each start with the header. Tasks are
assigned consecutive byte ranges in read order, which preserves record order without a shuffle.
See ``csv_records`` for how a task finds the record boundaries in its range.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from listinglake.runtime import bytes_per_task, create_small_frame
from listinglake.sources.csv_records import read_header, read_records
from listinglake.sources.file_set import (
    BLOCK_BITS,
    FileSet,
    check_file_count,
    glob_to_regex,
)
from listinglake.sources.storage import Folder
from listinglake.sources.task_files import list_parts, open_file
from listinglake.tasks import Batches, Columns, map_batches, iter_rows

_BLOCK_BYTES = 8 << 20
_FILE_METADATA_SCHEMA = (
    "file_id bigint, header binary, parts array<struct<path: string, size: bigint>>"
)
_RANGES_SCHEMA = """task int, block bigint, file_id bigint, header binary, path string, start bigint,
    stop bigint"""


def discover_files(
    spark: SparkSession, path: str, pattern: str = "*.csv", encoding: str = "utf-8"
) -> FileSet:
    """Find the CSVs matching ``pattern`` in a folder (non-recursive), reading only their headers.

    Executors list the part files and read the headers. Non-UTF-8 headers fall back to ``encoding``.
    """
    folder = Folder(spark, path)
    entries = sorted(
        folder.entries(regex=glob_to_regex(pattern)), key=lambda entry: entry.name
    )
    check_file_count(entries)
    paths_df = create_small_frame(
        spark,
        enumerate(folder.child(entry.name) for entry in entries),
        "id bigint, path string",
    )
    files = sorted(map_batches(paths_df, _inspect, _FILE_METADATA_SCHEMA).collect())
    listing = [
        (
            file.file_id,
            entry.name,
            entry.modified_at,
            _decode_header(file.header, encoding, entry.name),
        )
        for file, entry in zip(files, entries, strict=True)
    ]
    sizes = {
        entries[file.file_id].name: sum(part.size for part in file.parts)
        for file in files
    }

    def read_lines(ids: set[int]) -> DataFrame:
        return _read_lines(
            spark, [file for file in files if file.file_id in ids and file.header]
        )

    return replace(FileSet.of(spark, listing, read_lines), in_blocks=True, sizes=sizes)


def _inspect(batches: Batches) -> Columns:
    for file_id, path in iter_rows(batches, "id", "path"):
        header, parts = None, list_parts(path)
        if parts:
            with open_file(parts[0][0]) as file:
                header = read_header(file, path)
        yield [file_id], [header and header.line], [parts]


def _decode_header(header: bytes | None, encoding: str, file_name: str) -> str | None:
    for candidate_encoding in ("utf-8", encoding):
        try:
            return None if header is None else header.decode(candidate_encoding)
        except UnicodeDecodeError:
            continue
    raise ValueError(
        f"The header of {file_name} is not in {encoding}; recode the file first"
    )


def _read_lines(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    total_bytes = sum(part.size for file in files for part in file.parts)
    splits = list(_plan_splits(files, bytes_per_task(spark, total_bytes)))
    num_tasks = splits[-1][0] + 1 if splits else 1
    splits_df = create_small_frame(spark, splits, _RANGES_SCHEMA).repartitionById(
        num_tasks, "task"
    )
    lines_df = map_batches(
        splits_df, _read_ranges, "file_id bigint, line_id bigint, line binary"
    )
    return lines_df.selectExpr("file_id", "line_id", "string(line) AS line_text")


def _plan_splits(files: Sequence[Row], task_bytes: int) -> Iterator[tuple]:
    """Assign consecutive byte ranges to tasks, each with the ID of its first block."""
    global_offset = block_id = 0
    for file in files:
        for path, size in file.parts:
            bounds = [
                0,
                *range(task_bytes - global_offset % task_bytes, size, task_bytes),
                size,
            ]
            for start, stop in itertools.pairwise(bounds):
                task_id = (global_offset + start) // task_bytes
                yield task_id, block_id, file.file_id, file.header, path, start, stop
                block_id += math.ceil((stop - start) / _BLOCK_BYTES)
            global_offset += size


def _read_ranges(batches: Batches) -> Columns:
    splits = sorted(
        iter_rows(batches, "block", "file_id", "header", "path", "start", "stop")
    )
    for first_block_id, file_id, header_line, path, start, stop in splits:
        with open_file(path) as file:
            header = read_header(file, path)
            if header is None:
                continue
            if header.line != header_line:
                raise ValueError(
                    f"{path} and the other parts of its file differ in header"
                )
            for block_id, offset in enumerate(
                range(start, stop, _BLOCK_BYTES), first_block_id
            ):
                lines = read_records(
                    file, header, offset, min(offset + _BLOCK_BYTES, stop)
                )
                first_id = block_id << BLOCK_BITS
                yield [file_id] * len(lines), range(
                    first_id, first_id + len(lines)
                ), lines
