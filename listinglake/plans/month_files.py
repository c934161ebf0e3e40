"""Partition records into monthly files and write multiple months in one batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from listinglake.datasets import DATASETS, LISTINGS, SOLD, Dataset
from listinglake.functions.dates import month_label
from listinglake.functions.sql import literal
from listinglake.headers import format_header
from listinglake.operators.filters import (
    dataset_date_expr,
    utc_date_expr,
    filter_status,
)
from listinglake.sources.csv_sink import CsvOutput, csv_record_expr, write_csv_set

# Row counts keyed by (dataset name, month label); size is bounded by the number of months.
MonthCounts = Mapping[tuple[str, str], int]

# A pull for any dataset other than sold is treated as a listings pull.
PULL_DATASET = f"if(dataset = '{SOLD.name}', '{SOLD.name}', '{LISTINGS.name}')"


def build_month_records(
    records: DataFrame, dataset: Dataset, position: str
) -> DataFrame:
    """Map a dataset's records to ``dataset``, ``month_label``, CSV ``record`` and ``position``."""
    if dataset.status:
        records = filter_status(records, dataset.status)
    date_expr = utc_date_expr(records, dataset.date_field)
    return records.where(f"{date_expr} IS NOT NULL").selectExpr(
        f"{literal(dataset.name)} AS dataset",
        f"{month_label(date_expr)} AS month_label",
        f"{csv_record_expr(records, dataset.header)} AS record",
        f"{position} AS position",
    )


def with_export_record(records: DataFrame) -> DataFrame:
    """Add a ``record`` column containing each row serialised as CSV.

    The value is null for rows that do not match their pull's ``dataset`` and ``month_label``.
    """
    cases = " ".join(
        f"""WHEN {PULL_DATASET} = {literal(dataset.name)} THEN if(
            {month_label(dataset_date_expr(records, dataset))} = month_label,
            {csv_record_expr(records, dataset.header)}, NULL)""" for dataset in DATASETS
    )
    return records.selectExpr("*", f"CASE {cases} END AS record")


def count_rows_by_month(records: DataFrame) -> MonthCounts:
    """Count rows by ``dataset`` and ``month_label``, in chronological order per dataset."""
    counts = records.groupBy("dataset", "month_label").count().collect()
    return {(name, label): row_count for name, label, row_count in sorted(counts)}


def write_months(
    records: DataFrame,
    counts: MonthCounts,
    folder: str,
    datasets: Sequence[Dataset] = DATASETS,
    suffix: str = "",
    on_published: Callable[[str, int], None] = lambda label, row_count: None,
) -> None:
    """Overwrite the file for each month in ``counts`` with its ``build_month_records`` rows.

    An empty month produces a header-only file. ``on_published`` is called with the month label and
    row count after each file is published.
    """
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    labels_by_output = {}
    for (name, label), row_count in counts.items():
        header_line = format_header(datasets_by_name[name].header)
        labels_by_output[
            CsvOutput(
                datasets_by_name[name].month_file(label + suffix),
                header_line,
                row_count,
            )
        ] = label
    prefix_cases = " ".join(
        f"WHEN {literal(d.name)} THEN {literal(d.prefix)}" for d in datasets
    )
    file_name_expr = f"concat(CASE dataset {prefix_cases} END, month_label, {literal(suffix)}, '.csv')"
    output_rows = records.selectExpr(
        f"{file_name_expr} AS file_name", "record", "position"
    )
    write_csv_set(
        output_rows,
        list(labels_by_output),
        folder,
        on_published=lambda output: on_published(labels_by_output[output], output.rows),
    )
