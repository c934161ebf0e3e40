"""Shared step for all history jobs: align files by column name and filter to residential rows."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS, Dataset
from listinglake.fields import MONEY_TOTAL
from listinglake.functions.csv_text import join_cells, select_cells
from listinglake.functions.sql import literal, string_array
from listinglake.headers import union_column_names
from listinglake.operators.filters import IS_RESIDENTIAL
from listinglake.sources.file_set import FileSet, column_indexes_expr


def case_by_dataset(build_expr: Callable[[Dataset], str]) -> str:
    """Build a SQL CASE on ``dataset``, using ``build_expr`` to generate each branch."""
    cases = " ".join(f"WHEN {literal(d.name)} THEN {build_expr(d)}" for d in DATASETS)
    return f"CASE dataset {cases} END"


ROW_DATE = case_by_dataset(lambda dataset: dataset.date_field)
ROW_PRICE = case_by_dataset(lambda dataset: dataset.price_field)


def parse_lines(
    files: FileSet, layout: str, fields: Sequence[str] = (), include_blank: bool = False
) -> DataFrame:
    """Parse lines into typed ``fields`` with ``broken`` (malformed) and ``kept`` flags.

    Blank lines are skipped by default. ``kept`` marks residential rows, for which ``record`` holds
    the row serialized as CSV in the order of ``layout``, a SQL array of column names. Null markers
    and missing columns are written as empty cells.
    """
    return (
        files.with_columns(layout=column_indexes_expr(layout))
        .lines_with(["PropertyType", *fields])
        .where(f"{include_blank} OR kind != 'blank'")
        .selectExpr(
            "*",
            "kind = 'broken' AS broken",
            f"kind = 'row' AND {IS_RESIDENTIAL} AS kept",
        )
        .selectExpr(
            "*",
            f"if(kept, {join_cells(select_cells('cells', 'layout'))}, NULL) AS record",
        )
    )


def prepare_history_lines(
    files: FileSet, layout: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into a narrow projection that is cheap to cache.

    Selects only the columns needed by a history, ``compute_file_counts`` and
    ``get_malformed_lines``.
    """
    control_fields = ["ListPrice", "ListingContractDate"]
    return parse_lines(files, layout, control_fields).selectExpr(
        "file_name",
        *extra_columns,
        "line_id",
        "broken",
        "kept",
        "record",
        *control_fields,
        "if(broken, line_text, NULL) AS line_text",
    )


def compute_file_counts(
    lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return per-file counts before and after filtering, plus two control totals of kept rows."""
    return lines.groupBy("file_name", *extra_columns).agg(
        F.expr("count_if(NOT broken) AS rows_before"),
        F.expr("count_if(kept) AS rows_after"),
        F.expr("count_if(broken) AS broken_lines"),
        F.expr(
            f"CAST(sum(if(kept, ListPrice, NULL)) AS {MONEY_TOTAL}) AS list_price_sum"
        ),
        F.expr("max(if(kept, ListingContractDate, NULL)) AS last_listed"),
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their file name and raw text."""
    return lines.where("broken").select("file_name", "line_id", "line_text")


def get_history_columns(inputs: FileSet) -> dict[str, list[str]]:
    """Return the union of columns across each dataset's files, in first-seen order."""
    file_metadata = sorted(
        inputs.files.select("dataset", "file_name", "columns").collect()
    )
    return {
        dataset: union_column_names(file.columns for file in files)
        for dataset, files in itertools.groupby(
            file_metadata, key=lambda file: file.dataset
        )
    }


def layout_by_dataset(layouts: Mapping[str, Sequence[str]]) -> str:
    """Build a ``layout`` expression that selects the column list for each file's dataset."""
    layout = string_array([])
    for name, columns in layouts.items():
        layout = f"if(dataset = {literal(name)}, {string_array(columns)}, {layout})"
    return layout
