"""Full backfills and incremental refreshes of monthly exports from a table of records."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS, Dataset
from listinglake.functions.sql import literal
from listinglake.months import Month, is_month_label
from listinglake.operators.columns import union_by_name
from listinglake.operators.filters import utc_date_expr, filter_months
from listinglake.operators.latest import get_latest_updates
from listinglake.plans.month_files import (
    MonthCounts,
    count_rows_by_month,
    build_month_records,
    write_months,
)
from listinglake.runtime import materialize
from listinglake.sources.storage import Folder

logger = logging.getLogger(__name__)

# Each batch rescans the records, so limit the number of batches and avoid very small ones.
TARGET_BATCH_COUNT = 12
MIN_ROWS_PER_BATCH = 1_000_000


def backfill_months(
    records: DataFrame,
    dataset: Dataset,
    folder: str,
    months: tuple[Month, Month] | None = None,
    rows_per_wave: int | None = None,
) -> dict[str, int]:
    """Export every month that has records, or those from ``months[0]`` to ``months[1]``.

    Months are written in batches, and each is checkpointed in the folder as soon as it is
    published, so an interruption loses only part of one batch. An incomplete backfill of the same
    range resumes with the remaining months; after a completed one, the next run starts from
    scratch. Returns the number of records exported per month.
    """
    if months:
        records = filter_months(records, dataset, *months)
    backfill_id = "-".join([dataset.name, *(month.label for month in months or ())])
    checkpoint = _BackfillCheckpoint(
        records.sparkSession, f"{folder}/_backfill/{backfill_id}"
    )
    exported = checkpoint.finished_months()
    month_counts = count_rows_by_month(
        build_month_records(records, dataset, position="record_id")
    )
    pending = {
        key: row_count
        for key, row_count in month_counts.items()
        if key[1] not in exported
    }
    rows_per_wave = rows_per_wave or max(
        sum(month_counts.values()) // TARGET_BATCH_COUNT, MIN_ROWS_PER_BATCH
    )
    for batch in _batch_months(pending, rows_per_wave):
        batch_counts = {label: row_count for (_, label), row_count in batch.items()}
        batch_records = _filter_to_months(records, dataset, list(batch_counts))
        csv_rows = build_month_records(batch_records, dataset, position="record_id")
        write_months(csv_rows, batch, folder, [dataset], on_published=checkpoint.note)
        exported.update(batch_counts)
        logger.info("Exported records of %s by month: %s", dataset.name, batch_counts)
    checkpoint.finish()
    return dict(sorted(exported.items()))


def _batch_months(counts: MonthCounts, rows_per_wave: int) -> Iterator[MonthCounts]:
    batch: dict[tuple[str, str], int] = {}
    for month, row_count in counts.items():
        if batch and sum(batch.values()) + row_count > rows_per_wave:
            yield batch
            batch = {}
        batch[month] = row_count
    if batch:
        yield batch


def _filter_to_months(
    records: DataFrame, dataset: Dataset, labels: Sequence[str]
) -> DataFrame:
    """Filter directly on the date column so the scan can skip data outside the labels' range."""
    if not all(map(is_month_label, labels)):
        return records
    date_expr = utc_date_expr(records, dataset.date_field)
    first = Month(min(labels))
    last = Month(max(labels))
    return records.where(
        f"{date_expr} >= {literal(first.start)} AND {date_expr} <= last_day({literal(last.start)})"
    )


class _BackfillCheckpoint:
    """Marker files tracking the progress of the first incomplete backfill under ``path``."""

    _FINISHED = "_SUCCESS"

    def __init__(self, spark: SparkSession, path: str) -> None:
        attempts = (
            Folder(spark, f"{path}/{attempt_no}") for attempt_no in itertools.count(1)
        )
        self._folder = next(
            folder for folder in attempts if not folder.exists(self._FINISHED)
        )

    def finished_months(self) -> dict[str, int]:
        markers = (
            marker.name.split("=")
            for marker in self._folder.entries(regex=r".+=[0-9]+")
        )
        return {label: int(row_count) for label, row_count in markers}

    def note(self, label: str, row_count: int) -> None:
        """Mark a month complete. All data is in the file name, so the write is atomic."""
        self._folder.write_text(f"{label}={row_count}", "")

    def finish(self) -> None:
        self._folder.write_text(self._FINISHED, "")


def export_snapshot(
    snapshot: DataFrame, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Export a snapshot with one row per listing to each dataset's monthly CSVs."""
    csv_rows = _get_snapshot_records(snapshot, datasets)
    write_months(csv_rows, count_rows_by_month(csv_rows), folder, datasets)


def refresh_touched_months(
    snapshot: DataFrame,
    updates: DataFrame,
    folder: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Re-export only the months that contain an updated listing before or after its update.

    ``snapshot`` is the table that the folder was exported from. Returns each affected month's row
    counts before and after, and how many listings entered and left it.
    """
    latest_updates = materialize(get_latest_updates(updates))
    changed_keys = latest_updates.selectExpr("ListingKey AS position")
    before = _get_snapshot_records(snapshot, datasets)
    after = _get_snapshot_records(latest_updates, datasets)
    month_keys = ["dataset", "month_label"]
    deltas = (
        before.join(changed_keys, "position", "left_semi")
        .selectExpr(*month_keys, "position", "-1 AS change")
        .unionByName(after.selectExpr(*month_keys, "position", "1 AS change"))
        .groupBy(*month_keys, "position")
        .agg(F.expr("sum(change) AS change"))
        .groupBy(*month_keys)
        .agg(
            F.expr("count_if(change > 0) AS rows_entered"),
            F.expr("count_if(change < 0) AS rows_left"),
        )
    )
    report = materialize(
        deltas.join(before.groupBy(*month_keys).count(), month_keys, "left").selectExpr(
            *month_keys,
            "coalesce(count, 0) AS rows_before",
            "coalesce(count, 0) + rows_entered - rows_left AS rows_after",
            "rows_entered",
            "rows_left",
        )
    )
    affected_counts = {
        (row.dataset, row.month_label): row.rows_after for row in report.collect()
    }
    is_affected = F.concat_ws("/", *month_keys).isin(
        ["/".join(key) for key in affected_counts]
    )
    unchanged = before.where(is_affected).join(changed_keys, "position", "left_anti")
    write_months(unchanged.unionByName(after), affected_counts, folder, datasets)
    return report


def _get_snapshot_records(
    snapshot: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    return union_by_name(
        build_month_records(snapshot, dataset, "ListingKey") for dataset in datasets
    )
