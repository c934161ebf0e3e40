"""File-level audit reports: input selection, headers, lines and cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS
from listinglake.functions.csv_text import (
    is_null_marker,
    select_cells,
    unpack_cell,
    null_if_marker,
)
from listinglake.functions.sql import literal
from listinglake.functions.values import narrowest_type, possible_types
from listinglake.operators.filters import DERIVED_FILE_MARKER
from listinglake.plans.stacking import layout_by_dataset
from listinglake.sources.file_set import FileSet, with_dataset

_IS_DERIVED = f"contains(file_name, {literal(DERIVED_FILE_MARKER)})"


def explain_file_selection(file_listing: DataFrame, folder: str) -> DataFrame:
    """Report each file's read order in a combine run, or the reason it is skipped.

    ``file_listing`` identifies files by its ``folder`` and ``file_name`` columns.
    """
    verdict_expr = f"""CASE WHEN folder != {literal(folder)} THEN 'other_folder'
                       WHEN dataset IS NULL THEN 'other_name'
                       WHEN {_IS_DERIVED} THEN 'derived'
                       ELSE 'input' END"""
    read_order_expr = (
        "row_number() OVER (PARTITION BY folder, dataset, verdict ORDER BY file_name)"
    )
    return (
        with_dataset(file_listing)
        .withColumn("verdict", F.expr(verdict_expr))
        .selectExpr(
            "folder",
            "file_name",
            "verdict",
            "if(verdict IN ('input', 'derived'), dataset, NULL) AS dataset",
            f"if(verdict = 'input', {read_order_expr}, NULL) AS read_order",
            "if(verdict = 'input', file_month, NULL) AS month_label",
        )
    )


def detect_header_drift(inputs: FileSet) -> DataFrame:
    """Compare each header with its dataset's expected columns, without reading data lines."""
    layout = layout_by_dataset({dataset.name: dataset.fields for dataset in DATASETS})
    return inputs.with_columns(layout=layout).files.selectExpr(
        "file_name",
        "dataset",
        "array_join(array_except(layout, header), '|') AS missing_columns",
        "array_join(array_except(header, layout), '|') AS extra_columns",
        "array_intersect(header, layout) != array_intersect(layout, header) AS reordered",
        "size(header) - size(array_distinct(header)) AS repeated_positions",
    )


def audit_lines(inputs: FileSet) -> DataFrame:
    """Count each file's blank lines, malformed lines and data rows, including anomalous rows."""
    is_header = f"""size(cells) = width AND {unpack_cell("cells[0]")} = header[0]
        AND transform(cells, cell -> {unpack_cell("cell")}) = header"""
    # Detect duplicate rows by SHA-256 digest to shuffle 32 bytes instead of the full line.
    distinct_lines = (
        inputs.lines()
        .selectExpr(
            "file_id",
            "kind",
            "if(kind = 'row', unhex(sha2(line_text, 256)), NULL) AS digest",
            "kind = 'row' AND size(cells) < width AS is_short",
            r"kind = 'row' AND contains(line_text, '\n') AS is_multiline",
            f"kind = 'row' AND {is_header} AS is_header",
        )
        .groupBy("file_id", "kind", "digest", "is_short", "is_multiline", "is_header")
        .count()
    )
    metrics = {
        "line_count": "count",
        "blank_lines": "if(kind = 'blank', count, 0)",
        "broken_lines": "if(kind = 'broken', count, 0)",
        "row_count": "if(kind = 'row', count, 0)",
        "short_rows": "if(is_short, count, 0)",
        "multiline_rows": "if(is_multiline, count, 0)",
        "header_rows": "if(is_header, count, 0)",
        "repeated_rows": "if(kind = 'row', count - 1, 0)",
    }
    totals = distinct_lines.groupBy("file_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items())
    )
    return inputs.files.join(totals, "file_id", "left").selectExpr(
        "file_name", "dataset", "size(header) AS header_cells", *_zero_if_null(*metrics)
    )


def compare_repeated_columns(inputs: FileSet) -> DataFrame:
    """For each duplicate column, count the rows where it differs from the first occurrence."""
    files = inputs.with_columns(copies="""filter(
            transform(header, (name, place) -> named_struct(
                'place', place, 'first_place', int(array_position(header, name)) - 1)),
            copy -> copy.first_place < copy.place)""").where("size(copies) > 0")
    totals = (
        files.lines()
        .where("kind = 'row'")
        .selectExpr("file_id", "cells", "inline(copies)")
        .selectExpr(
            "file_id",
            "place",
            f"{null_if_marker('get(cells, first_place)')} AS original",
            f"{null_if_marker('get(cells, place)')} AS copy",
        )
        .groupBy("file_id", "place")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(original IS DISTINCT FROM copy) AS rows_differing"),
            F.expr("count_if(original IS NULL AND copy IS NOT NULL) AS only_in_copy"),
        )
    )
    duplicate_columns = files.files.selectExpr(
        "file_id", "file_name", "columns", "inline(copies)"
    )
    return duplicate_columns.join(totals, ["file_id", "place"], "left").selectExpr(
        "file_name",
        "place + 1 AS column_position",
        "columns[place] AS resolved_name",
        "first_place + 1 AS first_position",
        *_zero_if_null("row_count", "rows_differing", "only_in_copy"),
    )


def audit_union_columns(inputs: FileSet) -> DataFrame:
    """List each unioned history's columns in order, counting the rows that have or lack each."""
    row_counts = inputs.lines().where("kind = 'row'").groupBy("file_id").count()
    return (
        inputs.files.join(row_counts, "file_id", "left")
        .fillna({"count": 0})
        .selectExpr("*", "sum(count) OVER (PARTITION BY dataset) AS all_rows")
        .selectExpr("*", "posexplode(columns) AS (place, column_name)")
        .groupBy("dataset", "column_name", "all_rows")
        .agg(
            F.expr("min(struct(file_name, place)) AS first_seen"),
            F.expr("count(*) AS files_with"),
            F.expr("sum(count) AS rows_with"),
        )
        .selectExpr(
            "dataset",
            "column_name",
            "row_number() OVER (PARTITION BY dataset ORDER BY first_seen) AS column_position",
            "first_seen.file_name AS first_file",
            "files_with",
            "rows_with",
            "all_rows - rows_with AS rows_padded",
        )
    )


def count_null_markers(inputs: FileSet) -> DataFrame:
    """Count the cells that are parsed as null, by column and null marker."""
    return (
        _explode_cells(inputs)
        .where(is_null_marker("cell"))
        .groupBy("file_id", "place", F.expr("cell AS marker"))
        .count()
        .join(_explode_columns(inputs), ["file_id", "place"])
        .groupBy("dataset", "column_name", "marker")
        .agg(F.expr("sum(count) AS cell_count"), F.expr("count(*) AS file_count"))
    )


def infer_column_types(inputs: FileSet) -> DataFrame:
    """Infer each column's narrowest type, per file and across all files in its dataset."""
    type_stats = (
        _explode_cells(inputs)
        .where(f"NOT {is_null_marker('cell')}")
        .selectExpr("file_id", "place", f"{possible_types('cell')} AS types")
        .groupBy("file_id", "place")
        .agg(F.expr("count(*) AS value_count"), F.expr("bit_and(types) AS types"))
    )
    return (
        _explode_columns(inputs)
        .join(type_stats, ["file_id", "place"], "left")
        .selectExpr(
            "*",
            "bit_and(types) OVER (PARTITION BY dataset, column_name) AS shared_types",
        )
        .selectExpr(
            "dataset",
            "file_name",
            "column_name",
            *_zero_if_null("value_count"),
            f"{narrowest_type('types')} AS file_type",
            f"{narrowest_type('shared_types')} AS dataset_type",
        )
    )


def compare_filled_files(files: FileSet) -> DataFrame:
    """Count cells filled, cleared or changed from the original, per derived file and column.

    Rows are matched on ListingKey. If a file has duplicate keys, the last row per key is used.
    """
    original_name = (
        f"concat(substring_index(file_name, {literal(DERIVED_FILE_MARKER)}, 1), '.csv')"
    )
    file_pairs = (
        files.of_datasets()
        .files.where(_IS_DERIVED)
        .selectExpr(
            "file_name AS derived",
            f"{original_name} AS original",
            "array_distinct(header) AS names",
        )
        .join(files.files.selectExpr("file_name AS original"), "original", "left_semi")
    )
    pair_members = file_pairs.selectExpr(
        "derived", "names", "explode(array(derived, original)) AS file_name"
    )
    paired_files = replace(
        files, files=files.files.join(pair_members, "file_name")
    ).with_columns(
        places="transform(names, name -> int(array_position(header, name)) - 1)",
        key_place="int(array_position(header, 'ListingKey')) - 1",
    )
    totals = (
        paired_files.lines()
        .where("kind = 'row'")
        .selectExpr("*", f"{null_if_marker('get(cells, key_place)')} AS key")
        .where("key IS NOT NULL")
        .selectExpr("*", f"{select_cells('cells', 'places')} AS texts")
        .groupBy("derived", "key")
        .agg(
            F.expr("max_by(texts, line_id) FILTER (WHERE file_name != derived) AS old"),
            F.expr("max_by(texts, line_id) FILTER (WHERE file_name = derived) AS new"),
        )
        .where("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr("derived", "posexplode(arrays_zip(old, new)) AS (place, cell)")
        .groupBy("derived", "place")
        .agg(
            F.expr("count(*) AS matched_keys"),
            F.expr(
                "count_if(cell.old IS NULL AND cell.new IS NOT NULL) AS cells_filled"
            ),
            F.expr(
                "count_if(cell.old IS NOT NULL AND cell.new IS NULL) AS cells_cleared"
            ),
            F.expr("count_if(cell.old != cell.new) AS cells_changed"),
        )
    )
    return (
        file_pairs.selectExpr("derived", "posexplode(names) AS (place, column_name)")
        .join(totals, ["derived", "place"], "left")
        .selectExpr(
            "derived AS file_name",
            "column_name",
            *_zero_if_null(
                "matched_keys", "cells_filled", "cells_cleared", "cells_changed"
            ),
        )
    )


def _explode_cells(files: FileSet) -> DataFrame:
    """Explode data rows into one row per packed cell.

    Column names are joined after aggregation to avoid carrying them on every cell.
    """
    rows = files.lines().where("kind = 'row'")
    return rows.selectExpr("file_id", "posexplode(cells) AS (place, cell)")


def _explode_columns(inputs: FileSet) -> DataFrame:
    return inputs.files.selectExpr(
        "file_id", "dataset", "file_name", "posexplode(columns) AS (place, column_name)"
    )


def _zero_if_null(*columns: str) -> list[str]:
    return [f"coalesce({name}, 0) AS {name}" for name in columns]
