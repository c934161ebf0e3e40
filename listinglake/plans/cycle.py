"""Run the extract and combine steps as a single job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from listinglake.datasets import DATASETS, Dataset
from listinglake.months import Month
from listinglake.plans.backfill import backfill_months
from listinglake.plans.combine import CombineReport, combine_datasets, write_history
from listinglake.plans.extract import ExtractReport, extract_month
from listinglake.runtime import run_concurrently
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.feed_log import FeedLog


@dataclass(frozen=True)
class RefreshReport:
    """Results of a monthly refresh, keyed by dataset name."""

    extracts: dict[str, ExtractReport]
    histories: dict[str, CombineReport]


def run_monthly_refresh(
    feed: FeedLog,
    month: Month,
    folder: str,
    datasets: Sequence[Dataset] = DATASETS,
    single_file: bool = False,
    require_complete: bool = False,
) -> RefreshReport:
    """Overwrite one month's files in the folder, then rebuild the histories from the folder.

    Each output is fully overwritten, so an interrupted job can be recovered by rerunning it.
    """
    spark = feed.pulls.sparkSession
    jobs = {
        d.name: partial(
            extract_month, feed, d, month, folder, single_file, require_complete
        )
        for d in datasets
    }
    extracts = dict(zip(jobs, run_concurrently(spark, *jobs.values()), strict=True))
    return RefreshReport(
        extracts, combine_datasets(spark, folder, datasets, single_file)
    )


def rebuild_histories(
    records: DataFrame, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[str, CombineReport]:
    """Backfill all months of each dataset and rebuild its history from only those files."""
    spark = records.sparkSession

    def rebuild_history(dataset: Dataset) -> CombineReport:
        file_names = [
            dataset.month_file(label)
            for label in backfill_months(records, dataset, folder)
        ]
        files = discover_files(spark, folder, dataset.pattern).named(file_names)
        return write_history(files, f"{folder}/{dataset.history_file}")

    reports = run_concurrently(
        spark, *(partial(rebuild_history, dataset) for dataset in datasets)
    )
    return dict(zip((dataset.name for dataset in datasets), reports, strict=True))
