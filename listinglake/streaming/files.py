"""Incrementally update the residential history datasets from a stream of monthly file lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listinglake.datasets import DATASETS, Dataset
from listinglake.fields import MONEY_TOTAL
from listinglake.functions.sql import literal
from listinglake.plans.stacking import (
    get_malformed_lines,
    layout_by_dataset,
    prepare_history_lines,
    compute_file_counts,
)
from listinglake.runtime import cached, run_concurrently, materialize
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.csv_sink import write_csv
from listinglake.sources.file_set import FileSet, load_archived_files
from listinglake.sources.storage import publish_table
from listinglake.sources.versioned_table import VersionedTable
from listinglake.streaming.batches import start_stream

_COUNTS_SCHEMA = f"""file_name string, dataset string, rows_before bigint, rows_after bigint,
    broken_lines bigint, list_price_sum {MONEY_TOTAL}, last_listed date"""


class HistoryStream:
    """Appends each micro-batch's residential rows to ``folder/<dataset>`` in the dataset's schema.

    Malformed lines are written to ``quarantine``. Cumulative counts are tracked per input file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._counts = VersionedTable(
            spark, f"{folder}/counts", ["file_name"], _COUNTS_SCHEMA
        )

    def start(
        self,
        lines_df: DataFrame,
        list_files: Callable[[], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. ``list_files`` is called per batch to discover new files."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            self._append(load_archived_files(list_files(), batch_df).inputs(), version)

        return start_stream(
            lines_df, self._counts, process_batch, self._folder, trigger_interval
        )

    def counts(self) -> DataFrame:
        """Return cumulative pre- and post-filter row counts and control totals per input file."""
        return self._counts.read()

    def history(self, dataset: Dataset) -> FileSet:
        """Return the dataset's output files from all committed batches."""
        is_committed = (
            f"file_name < {literal(_batch_file_name(self._counts.next_version()))}"
        )
        return discover_files(self._spark, f"{self._folder}/{dataset.name}").where(
            is_committed
        )

    def _append(self, input_files: FileSet, version: int) -> None:
        layout = layout_by_dataset(
            {dataset.name: dataset.fields for dataset in DATASETS}
        )
        with cached(
            prepare_history_lines(input_files, layout, ["dataset"])
        ) as lines_df:
            counts_df = materialize(
                compute_file_counts(lines_df, ["dataset"])
                .unionByName(self._counts.read())
                .groupBy("file_name", "dataset")
                .agg(
                    F.expr("sum(rows_before) AS rows_before"),
                    F.expr("sum(rows_after) AS rows_after"),
                    F.expr("sum(broken_lines) AS broken_lines"),
                    F.expr(
                        f"CAST(sum(list_price_sum) AS {MONEY_TOTAL}) AS list_price_sum"
                    ),
                    F.expr("max(last_listed) AS last_listed"),
                )
            )
            quarantine_path = f"{self._folder}/quarantine/batch={version}"
            jobs = [
                partial(publish_table, get_malformed_lines(lines_df), quarantine_path)
            ]
            for dataset in DATASETS:
                residential_df = lines_df.where(
                    f"kept AND dataset = {literal(dataset.name)}"
                )
                path = f"{self._folder}/{dataset.name}/{_batch_file_name(version)}"
                jobs.append(partial(write_csv, residential_df, dataset.fields, path))
            run_concurrently(self._spark, *jobs)
        self._counts.replace(counts_df, version)


def _batch_file_name(version: int) -> str:
    return f"batch-{version:08d}.csv"
