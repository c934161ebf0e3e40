"""Ordered, deduplicated and typed variants of the history outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from listinglake.datasets import DATASETS
from listinglake.fields import FIELD_TYPES, SOLD_FIELDS, TEXT
from listinglake.functions.csv_text import is_null_marker
from listinglake.functions.dates import month_label
from listinglake.functions.sql import let, literal
from listinglake.operators.columns import union_by_name
from listinglake.operators.latest import latest_per_key
from listinglake.operators.ordering import (
    RunningCount,
    with_running_counts,
    sort_into_range_partitions,
)
from listinglake.plans.stacking import (
    ROW_DATE,
    layout_by_dataset,
    parse_lines,
    get_history_columns,
)
from listinglake.runtime import cached, checkpoint_frame, run_concurrently
from listinglake.sources.csv_sink import write_csv
from listinglake.sources.file_set import FileSet, field_cell_expr
from listinglake.sources.storage import Folder, escape_glob, publish_table

_SOURCE_ORDER = ("dataset", "file_name", "line_id")


def write_ordered_histories(inputs: FileSet, folder: str) -> DataFrame:
    """Write each history as a single file in source order and return row-level lineage.

    ``output_index`` is a row's index in the output file and ``stacked_index`` is its index before
    filtering, both 0-based. ``file_row`` is its 1-based row number in its source file.
    """
    layouts = get_history_columns(inputs)
    rows = parse_lines(inputs, layout_by_dataset(layouts), ["ListingKey"]).where(
        "NOT broken"
    )
    sorted_rows = sort_into_range_partitions(
        rows.select(*_SOURCE_ORDER, "kept", "ListingKey", "record"), _SOURCE_ORDER
    )
    _write_filtered_rows(sorted_rows, layouts, folder, single_file=True)
    counters = {
        "output_index": RunningCount(["dataset"], "kept"),
        "stacked_index": RunningCount(["dataset"]),
        "earlier_in_file": RunningCount(["dataset", "file_name"]),
    }
    return (
        with_running_counts(sorted_rows.drop("record"), _SOURCE_ORDER, counters)
        .where("kept")
        .selectExpr(
            "dataset",
            "output_index",
            "stacked_index",
            "file_name",
            "earlier_in_file + 1 AS file_row",
            "ListingKey",
        )
    )


def deduplicate_histories(inputs: FileSet, folder: str) -> DataFrame:
    """Write each history with only the latest row per listing and return a summary of those rows.

    The latest row comes from the most recently modified file. Deduplication runs before filtering,
    so a listing corrected to another property type is dropped. Malformed lines and rows without a
    key are written to the ``quarantine`` table.
    """
    layouts = get_history_columns(inputs)
    report_columns = ["MlsStatus", "ListPrice", "CloseDate", "ClosePrice"]
    parsed_lines = parse_lines(
        inputs, layout_by_dataset(layouts), ["ListingKey", *report_columns]
    ).selectExpr(
        *_SOURCE_ORDER,
        "ListingKey",
        "modified_at",
        *report_columns,
        "kept",
        "CASE WHEN broken THEN 'broken' WHEN ListingKey IS NULL THEN 'no_key' END AS reason",
        "if(broken OR ListingKey IS NULL, line_text, record) AS record",
    )
    with cached(parsed_lines):
        latest_rows = latest_per_key(
            parsed_lines.where("reason IS NULL").drop("reason"),
            ["dataset", "ListingKey"],
            ["modified_at", "file_name", "line_id"],
            versions="count(*)",
        )
        latest_rows = checkpoint_frame(latest_rows.where("kept"))
        quarantined_lines = parsed_lines.where("reason IS NOT NULL").selectExpr(
            *_SOURCE_ORDER, "reason", "record AS line_text"
        )
        run_concurrently(
            parsed_lines.sparkSession,
            lambda: _write_filtered_rows(latest_rows, layouts, folder),
            lambda: publish_table(quarantined_lines, f"{folder}/quarantine"),
        )
    return latest_rows.select(
        "dataset", "ListingKey", "file_name", "line_id", *report_columns, "versions"
    )


def _write_filtered_rows(
    rows: DataFrame,
    layouts: dict[str, list[str]],
    folder: str,
    single_file: bool = False,
) -> None:
    jobs = []
    for dataset in DATASETS:
        filtered_rows = rows.where(f"kept AND dataset = {literal(dataset.name)}")
        columns = layouts.get(dataset.name) or dataset.fields
        path = f"{folder}/{dataset.history_file}"
        jobs.append(partial(write_csv, filtered_rows, columns, path, single_file))
    run_concurrently(rows.sparkSession, *jobs)


def load_typed_history(inputs: FileSet, folder: str) -> DataFrame:
    """Load rows of all property types into typed Parquet and return each line's load status.

    Rows that pass type validation go to their dataset's table, partitioned by ``month_label``.
    The rest go to ``quarantine`` with their raw text and rejection reason. All three tables are
    written in a single pass, and a rerun fully overwrites each one.
    """
    spark = inputs.files.sparkSession
    verdict_expr = "CASE WHEN kind != 'row' THEN kind WHEN unfit != '' THEN 'unfit' ELSE 'loaded' END"
    classified_lines = (
        inputs.lines_with(SOLD_FIELDS)
        .where("kind != 'blank'")
        .selectExpr("*", f"{_invalid_fields_expr()} AS unfit")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            *_SOURCE_ORDER,
            *SOLD_FIELDS,
            "verdict",
            "if(verdict = 'unfit', unfit, NULL) AS unfit_fields",
            "if(verdict = 'loaded', NULL, line_text) AS line_text",
            "if(verdict = 'loaded', dataset, 'quarantine') AS target",
            f"nvl(if(verdict = 'loaded', {month_label(ROW_DATE)}, NULL), 'unknown') AS month_label",
        )
    )
    partition_columns = ["target", "month_label"]
    target_tables = [*(dataset.name for dataset in DATASETS), "quarantine"]
    with Folder(spark, folder).staging() as staging:
        classified_lines.hint("rebalance", *partition_columns).write.parquet(
            staging.path, partitionBy=partition_columns
        )
        for name in target_tables:
            staging.write_text(f"target={name}/_SUCCESS", "")
            staging.publish(f"target={name}", name)
    report_columns = ["line_id", "dataset", "verdict", "unfit_fields"]
    reader = spark.read.schema(
        classified_lines.select(*report_columns, "month_label").schema
    )
    written_rows = union_by_name(
        reader.parquet(escape_glob(f"{folder}/{name}")) for name in target_tables
    )
    return written_rows.selectExpr(
        *report_columns, "if(verdict = 'loaded', month_label, NULL) AS month_label"
    )


def _invalid_fields_expr() -> str:
    """Build SQL for a comma-separated list of fields whose non-null raw value failed to parse."""
    checks = []
    for name in sorted(name for name in SOLD_FIELDS if FIELD_TYPES[name] != TEXT):
        cell = field_cell_expr(SOLD_FIELDS.index(name))
        name_unless_marker = let(
            "cell", cell, f"if({is_null_marker('cell')}, NULL, {literal(name)})"
        )
        checks.append(
            f"if({name} IS NULL AND {cell} != '', {name_unless_marker}, NULL)"
        )
    return f"concat_ws(',', {', '.join(checks)})"
