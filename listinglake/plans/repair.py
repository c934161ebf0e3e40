"""Write repaired copies of monthly files: transcode to UTF-8 or impute missing coordinates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS, Dataset
from listinglake.functions.csv_text import join_cells
from listinglake.functions.encodings import UTF_8, decode_single_byte
from listinglake.functions.places import BAD_COORDINATES
from listinglake.functions.sql import literal, string_array
from listinglake.headers import format_header
from listinglake.operators.quantiles import exact_quantiles
from listinglake.runtime import run_concurrently, materialize
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.csv_sink import write_files
from listinglake.sources.file_set import (
    FileSet,
    compute_block_offsets,
    column_indexes_expr,
    with_line_numbers,
)
from listinglake.sources.storage import Folder, publish_table

logger = logging.getLogger(__name__)

UNREADABLE = "unreadable"
FILLED_FLAG = "CoordinatesFilled"
_COORDINATE_COLUMNS = ("Latitude", "Longitude")
# Bucket width of about a metre, so buckets stay small even if one ZIP code has a third of all rows.
_COORDINATE_STEP = 1e-5


@dataclass(frozen=True)
class TranscodeReport:
    """Per-line decoding results (``lines``) and per-file transcoded/unreadable counts (``files``)."""

    lines: DataFrame
    files: DataFrame


def transcode_files(
    spark: SparkSession,
    input_folder: str,
    encoding: str,
    output_folder: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> TranscodeReport:
    """Write each input file to ``output_folder`` as UTF-8, preserving its header and line order.

    A file may mix encodings, so each line is decoded independently: valid UTF-8 is left unchanged
    and anything else falls back to the single-byte ``encoding``. Undecodable lines are written as
    raw bytes to ``_quarantine/unreadable.parquet``. Counts are written to ``_recoded.parquet``.
    """
    if Folder(spark, input_folder).path == Folder(spark, output_folder).path:
        raise ValueError("The recoded files need a folder of their own")
    decode_expr = decode_single_byte("line_text", encoding)
    inputs = discover_files(spark, input_folder, encoding=encoding).inputs(datasets)
    lines = materialize(
        inputs.raw_lines()
        .selectExpr("*", "is_valid_utf8(line_text) AS is_utf8")
        .selectExpr("*", f"if(is_utf8, line_text, {decode_expr}) AS decoded")
        .selectExpr(
            "file_id",
            "line_id",
            f"""CASE WHEN is_utf8 THEN '{UTF_8}' WHEN decoded IS NULL THEN '{UNREADABLE}'
                     ELSE {literal(encoding.lower())} END AS read_as""",
            "decoded AS line_text",
            "if(decoded IS NULL, binary(line_text), NULL) AS line_bytes",
        )
    )
    file_names = inputs.files.select("file_id", "dataset", "file_name")
    numbered = with_line_numbers(lines, materialize(compute_block_offsets(lines))).join(
        file_names, "file_id"
    )
    unreadable = numbered.where("line_text IS NULL").select(
        "file_name", "line_no", "line_bytes"
    )
    counts = lines.groupBy("file_id").agg(
        F.expr(
            f"count_if(read_as NOT IN ('{UTF_8}', '{UNREADABLE}')) AS recoded_lines"
        ),
        F.expr(f"count_if(read_as = '{UNREADABLE}') AS unreadable_lines"),
    )
    counts = file_names.join(counts, "file_id", "left").drop("file_id").fillna(0)
    _, _, file_report = run_concurrently(
        spark,
        lambda: write_files(
            inputs.header_lines(), lines.where("line_text IS NOT NULL"), output_folder
        ),
        lambda: publish_table(
            unreadable, f"{output_folder}/_quarantine/unreadable.parquet"
        ),
        lambda: publish_table(counts, f"{output_folder}/_recoded.parquet"),
    )
    for _, name, transcoded_count, unreadable_count in sorted(file_report.collect()):
        logger.info(
            "%s: %d lines recoded, %d unreadable",
            name,
            transcoded_count,
            unreadable_count,
        )
    line_report = numbered.select(
        "dataset", "file_name", "line_no", "read_as", "line_text"
    )
    return TranscodeReport(line_report, file_report)


def fill_missing_coordinates(inputs: FileSet, output_folder: str) -> DataFrame:
    """Write a ``_filled`` copy of each file and return the rows that lacked valid coordinates.

    Coordinates are imputed with the exact median latitude and longitude of the valid rows in the
    same ``zone`` (the first five digits of the postal code), across all files. Imputed rows are
    flagged with ``CoordinatesFilled`` in the copy. Rows whose zone has no valid coordinates are
    left unchanged, as are all other cells. Blank and malformed lines are dropped.
    """
    required_columns = [*_COORDINATE_COLUMNS, FILLED_FLAG]
    files = inputs.with_columns(
        wide=f"array_union(columns, {string_array(required_columns)})"
    )
    files = files.with_columns(
        targets=column_indexes_expr(string_array(required_columns), among="wide")
    )
    rows = files.rows(["ListingKey", "PostalCode", *_COORDINATE_COLUMNS]).selectExpr(
        "*",
        "nullif(regexp_extract(PostalCode, '^[0-9]{5}', 0), '') AS zone",
        f"coalesce(NOT {BAD_COORDINATES}, false) AS located",
    )
    # Safe to broadcast: there are at most 100,000 five-digit ZIP codes.
    medians = F.broadcast(
        _compute_zone_medians(rows.where("located AND zone IS NOT NULL"))
    )
    cells_expr = """transform(wide, (name, place) -> CASE
        WHEN place = targets[2] THEN if(is_filled, 'True', 'False')
        WHEN is_filled AND place = targets[0] THEN string(zone_Latitude)
        WHEN is_filled AND place = targets[1] THEN string(zone_Longitude)
        ELSE get(cells, place) END)"""
    filled = materialize(
        rows.join(medians, "zone", "left")
        .selectExpr("*", "NOT located AND source_rows IS NOT NULL AS is_filled")
        .selectExpr(
            "line_id",
            "file_name",
            "ListingKey",
            "coalesce(source_rows, 0) AS source_rows",
            *(f"zone_{axis} AS {axis}" for axis in _COORDINATE_COLUMNS),
            "file_id",
            "located",
            f"{join_cells(cells_expr)} AS line_text",
        )
    )
    output_files = {
        file.file_id: (
            f"{file.file_name.removesuffix('.csv')}_filled.csv",
            (
                format_header(file.header + file.wide[len(file.header) :])
                if file.header
                else None
            ),
        )
        for file in files.files.collect()
    }
    write_files(
        output_files, filled.select("file_id", "line_id", "line_text"), output_folder
    )
    return filled.where("NOT located").drop("file_id", "located", "line_text")


def _compute_zone_medians(geocoded_rows: DataFrame) -> DataFrame:
    value_counts = materialize(
        geocoded_rows.selectExpr(
            "zone",
            f"posexplode(array({', '.join(_COORDINATE_COLUMNS)})) AS (axis, value)",
        )
        .groupBy("zone", "axis", "value")
        .count()
    )
    medians = exact_quantiles(
        value_counts,
        ["zone", "axis"],
        "value",
        {"median": 0.5},
        weight="count",
        step=_COORDINATE_STEP,
    )
    pivot_exprs = (
        F.expr(f"max(if(axis = {index}, median, NULL)) AS zone_{axis}")
        for index, axis in enumerate(_COORDINATE_COLUMNS)
    )
    return materialize(
        medians.groupBy("zone").agg(
            F.expr("max(value_count) AS source_rows"), *pivot_exprs
        )
    )
