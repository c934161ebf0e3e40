"""Write CSVs in parallel with a header in every part file, publishing only complete output.

Records are CRLF-terminated, and line breaks inside cells are preserved. Spark's CSV writer
cannot do both at once, so records are serialized with SQL expressions and written as text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from listinglake.fields import FIELD_TYPES, FLAG, MEASURE, TEXT
from listinglake.functions.csv_text import LINE_END, join_values
from listinglake.functions.sql import quote_column, literal
from listinglake.functions.values import format_boolean, format_number
from listinglake.headers import format_header
from listinglake.runtime import broadcast_if_small, create_small_frame
from listinglake.sources.file_set import FileSet
from listinglake.sources.storage import Folder, StagingFolder, escape_glob
from listinglake.sources.task_files import copy_into, takes_range_writes
from listinglake.tasks import Batches, Columns, map_batches, iter_rows

ROWS_PER_PART = 250_000

_IS_FIRST_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)
_HASH_PART_EXPR = "pmod(xxhash64(position), parts)"


@dataclass(frozen=True)
class CsvOutput:
    """A CSV to write; the row count in ``rows`` determines the number of write tasks."""

    name: str
    header_line: str
    rows: int


def csv_record_expr(
    df: DataFrame,
    column_names: Sequence[str],
    text_types: Mapping[str, str] = FIELD_TYPES,
) -> str:
    """Build a SQL expression that serializes ``column_names`` as one CSV record.

    Missing columns are written as empty cells. Booleans and large doubles use the export format.
    Boolean formatting also applies to string columns that ``text_types`` declares as boolean.
    """
    dtypes = dict(df.dtypes)

    def format_column(name: str) -> str:
        if name not in dtypes:
            return "''"
        is_string = dtypes[name] == TEXT
        logical_type = text_types.get(name) if is_string else dtypes[name]
        if logical_type == FLAG:
            return format_boolean(f"string({quote_column(name)})")
        if dtypes[name] == MEASURE:
            return format_number(f"string({quote_column(name)})")
        return quote_column(name)

    return join_values([format_column(name) for name in column_names])


def write_csv(
    records: DataFrame, header: Sequence[str], path: str, single_file: bool = False
) -> None:
    """Overwrite the CSV at ``path`` with the serialized ``record`` column, preserving row order.

    The output is a folder of part files, or one file if ``single_file`` is set. The header is
    written even if there are no rows.
    """
    header_line = format_header(header)
    lines_expr = f"if({_IS_FIRST_IN_PARTITION}, array({literal(header_line)}, record), array(record))"
    text_df = records.selectExpr(
        "record" if single_file else f"explode({lines_expr}) AS record"
    )
    folder, name = Folder.holding(records.sparkSession, path)
    with folder.staging() as staging:
        _text_writer(text_df).text(staging.child("parts"))
        staging.publish(
            _finalize_parts(staging, "parts", header_line, single_file), name
        )


@contextmanager
def csv_with_notes(
    df: DataFrame, header: Sequence[str], path: str, single_file: bool = False
) -> Iterator[DataFrame]:
    """Write non-null ``record`` values like ``write_csv``, saving each ``note`` in the same pass.

    Yields a DataFrame of the ``note`` struct fields and publishes the CSV if the block succeeds.
    This lets a job audit all of its input without rereading or caching it.
    """
    header_line = format_header(header)
    header_expr = f"if({_IS_FIRST_IN_PARTITION} AND NOT {single_file}, {literal(header_line)}, NULL)"
    text_df = (
        df.selectExpr(
            "*", f"{header_expr} AS opening", "monotonically_increasing_id() AS place"
        )
        .selectExpr(
            "place",
            """stack(3, 'csv', false, opening, 'csv', true, record, 'notes', true, to_json(note))
                AS (output, is_row, text)""",
        )
        .where("text IS NOT NULL")
        .sortWithinPartitions("output", "place", "is_row")
        .select("output", "text")
    )
    folder, name = Folder.holding(df.sparkSession, path)
    with folder.staging() as staging:
        _text_writer(text_df).partitionBy("output").text(staging.path)
        staging.write_text("output=notes/_SUCCESS", "")
        reader = df.sparkSession.read.schema(df.schema["note"].dataType)
        yield reader.json(escape_glob(staging.child("output=notes")))
        staging.publish(
            _finalize_parts(staging, "output=csv", header_line, single_file), name
        )


def _finalize_parts(
    staging: StagingFolder, parts_dir: str, header_line: str, single_file: bool
) -> str:
    """Ensure the staged output has a header and return the relative path to publish."""
    if single_file or not any(part.size for part in staging.entries(parts_dir)):
        staging.write_text(f"{parts_dir}/header.txt", header_line + LINE_END)
    return _concatenate(staging, parts_dir) if single_file else parts_dir


def _concatenate(staging: StagingFolder, parts_dir: str) -> str:
    """Concatenate the part files in order without routing their data through the driver.

    HDFS relinks the blocks. On a mounted file system, tasks copy the parts to their offsets in
    parallel. Object stores support neither, so a single task uploads all parts.
    """
    sizes = {
        f"{parts_dir}/{part.name}": part.size
        for part in staging.entries(parts_dir)
        if part.size
    }
    names = sorted(sizes, key=lambda name: (len(name), name))
    if staging.path.startswith("hdfs:"):
        staging.relink(names)
        return names[0]
    paths = [staging.child(name) for name in names]
    copy_plan = [(0, paths)]
    if takes_range_writes(staging.path):
        offsets = accumulate((sizes[name] for name in names), initial=0)
        copy_plan = [
            (offset, [path]) for path, offset in zip(paths, offsets, strict=False)
        ]
    plan_df = create_small_frame(
        staging.spark, copy_plan, "offset bigint, sources array<string>"
    )
    map_batches(
        plan_df, _copy_parts, "offset bigint", staging.child("joined")
    ).collect()
    return "joined"


def _copy_parts(batches: Batches, target: str) -> Columns:
    for offset, sources in iter_rows(batches, "offset", "sources"):
        copy_into(target, offset, sources)
        yield [[offset]]


def write_combined(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the CSV at ``path`` with ``df``, writing nulls as empty cells and no index."""
    records = df.selectExpr(
        f"{csv_record_expr(df, df.columns, text_types={})} AS record"
    )
    write_csv(records, df.columns, path, single_file)


def write_csv_set(
    records: DataFrame,
    outputs: Sequence[CsvOutput],
    path: str,
    rows_per_part: int = ROWS_PER_PART,
    choose_part: str = _HASH_PART_EXPR,
    on_published: Callable[[CsvOutput], None] | None = None,
) -> None:
    """Overwrite multiple CSVs in one folder in a single job, publishing each only when complete.

    ``records`` contains ``file_name``, the serialized ``record`` and a unique ``position`` used
    as the sort key within each part file. The ``choose_part`` expression distributes a large
    output across its ``parts``. Records for files not in ``outputs`` are dropped.
    ``on_published`` is called for each output as soon as it is published.
    """
    if not outputs:
        return
    spark = records.sparkSession
    num_tasks, plan = _plan_tasks(
        outputs, rows_per_part, spark.sparkContext.defaultParallelism
    )
    plan_df = create_small_frame(
        spark,
        plan,
        "output int, file_name string, header_line string, first_task int, parts int",
    )
    headers_df = plan_df.selectExpr(
        "output",
        "explode(sequence(first_task, first_task + parts - 1)) AS task",
        "false AS is_row",
        "header_line AS record",
    )
    rows_df = records.join(
        broadcast_if_small(plan_df, len(plan)), "file_name"
    ).selectExpr(
        "output",
        f"int(first_task + {choose_part}) AS task",
        "true AS is_row",
        "record",
        "position",
    )
    partitioned_df = (
        rows_df.unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("output", "is_row", "position")
        .select("output", "record")
    )
    with Folder(spark, path).staging() as staging:
        _text_writer(partitioned_df).partitionBy("output").text(staging.child("set"))
        for output_id, output in enumerate(outputs):
            staging.publish(f"set/output={output_id}", output.name)
            if on_published:
                on_published(output)


def _plan_tasks(
    outputs: Sequence[CsvOutput], rows_per_part: int, num_cores: int
) -> tuple[int, list[tuple]]:
    """Return the task count and a plan assigning each output consecutive tasks, one per part."""
    min_tasks = math.ceil(sum(output.rows for output in outputs) / rows_per_part)
    num_tasks = max(min_tasks, min(len(outputs), num_cores))
    plan, next_task = [], 0
    for output_id, output in enumerate(outputs):
        num_parts = max(math.ceil(output.rows / rows_per_part), 1)
        first_task = next_task if next_task + num_parts <= num_tasks else 0
        plan.append((output_id, output.name, output.header_line, first_task, num_parts))
        next_task = first_task + num_parts
    return num_tasks, plan


def restore_folder(
    archive: FileSet, path: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Restore archived files to a folder, preserving every line verbatim."""
    write_files(archive.header_lines(), archive.raw_lines(), path, rows_per_part)


def write_files(
    files: Mapping[int, tuple[str, str | None]],
    lines_df: DataFrame,
    path: str,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write ``lines_df`` (``file_id``, ``line_id``, ``line_text``) to files in line order.

    ``files`` maps each file ID to a name and a header line. Large files are split into parts, and
    files without a header are written empty.
    """
    spark = lines_df.sparkSession
    if unsafe_names := [name for name, _ in files.values() if "/" in name]:
        raise ValueError(f"These names would lead out of the folder: {unsafe_names}")
    line_id = F.col("line_id").cast("double")
    stats = (
        lines_df.groupBy("file_id")
        .agg(F.count("*"), F.min(line_id), F.max(line_id))
        .collect()
    )
    counts = {file_id: count for file_id, count, _, _ in stats}
    ranges_df = create_small_frame(
        spark,
        [
            (file_id, files[file_id][0], min_id, max_id)
            for file_id, _, min_id, max_id in stats
        ],
        "file_id bigint, file_name string, low double, high double",
    )
    write_csv_set(
        lines_df.join(broadcast_if_small(ranges_df, len(stats)), "file_id").selectExpr(
            "file_name", "line_text AS record", "line_id AS position", "low", "high"
        ),
        [
            CsvOutput(name, line, counts.get(file_id, 0))
            for file_id, (name, line) in files.items()
            if line
        ],
        path,
        rows_per_part,
        choose_part="least(floor((position - low) / (high - low + 1) * parts), parts - 1)",
    )
    for name, header_line in files.values():
        if not header_line:
            Folder(spark, path).publish_text(name, "")


def _text_writer(df: DataFrame) -> DataFrameWriter:
    # Override any session-level maxRecordsPerFile, which would create part files without a header.
    return df.write.options(lineSep=LINE_END, maxRecordsPerFile=0, compression="none")
