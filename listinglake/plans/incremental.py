"""Incremental loading of new input files into an append-only residential history."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, fields
from decimal import Decimal

from pyspark.sql import SparkSession

from listinglake.datasets import Dataset
from listinglake.plans.combine import FileCount, write_history
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.file_set import FileSet
from listinglake.sources.storage import Folder

logger = logging.getLogger(__name__)


class IncrementalHistory:
    """A dataset's history, stored as CSV increments with a ledger of their input files.

    Each increment has the columns of its own inputs. Columns are aligned by name on read, so a new
    column is null for earlier rows. An increment is committed once its ledger entry is written. If
    a run fails before then, the next run reuses the increment name, so no file is ingested twice.

    If an ingested file's modification time or size changes, a warning is logged and the file is
    not reloaded. Run a full combine to pick up the change.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset) -> None:
        self._dataset = dataset
        self._folder = Folder(spark, f"{folder}/{dataset.name}")
        self._ledger = Folder(spark, self._folder.child("_ledger"))

    def increments(self) -> dict[str, list[FileCount]]:
        """Return the counts for each increment's input files, keyed by increment file name."""
        return {
            name: [_parse_file_count(entry) for entry in entries]
            for name, entries in self._entries().items()
        }

    def add_new_files(self, files: FileSet) -> list[FileCount]:
        """Ingest the dataset's unprocessed input files and return their counts."""
        increments = self._entries()
        ledger_entries = (entry for entries in increments.values() for entry in entries)
        ingested = {entry["file_name"]: entry for entry in ledger_entries}
        inputs = files.inputs([self._dataset])
        mtimes = inputs.files.selectExpr("file_name", "string(modified_at)").collect()
        metadata = {
            name: {"modified_at": mtime, "size": files.sizes.get(name)}
            for name, mtime in mtimes
        }
        if changed_names := [
            name
            for name in metadata
            if _has_file_changed(ingested.get(name, {}), metadata[name])
        ]:
            logger.warning(
                "The history has older versions of %s", ", ".join(sorted(changed_names))
            )
        new_names = [name for name in metadata if name not in ingested]
        if not new_names:
            return []
        name = f"increment-{len(increments) + 1:06d}.csv"
        report = write_history(
            inputs.named(new_names), self._folder.child(name), ordered=False
        )
        entries = [asdict(file) | metadata[file.file_name] for file in report.files]
        self._ledger.publish_text(f"{name}.json", json.dumps(entries, default=str))
        return report.files

    def read(self) -> FileSet:
        """Return the committed increments as a ``FileSet``."""
        return discover_files(self._folder.spark, self._folder.path).named(
            self.increments()
        )

    def _entries(self) -> dict[str, list[dict]]:
        names = sorted(entry.name for entry in self._ledger.entries())
        return {
            n.removesuffix(".json"): json.loads(self._ledger.read_text(n))
            for n in names
        }


def _has_file_changed(entry: dict, metadata: dict) -> bool:
    """Check whether a file's metadata differs from its ledger entry.

    Only values present on both sides are compared, since a file stored in a table has no size.
    """
    pairs = ((entry.get(key), current) for key, current in metadata.items())
    return any(
        None not in (recorded, current) and recorded != current
        for recorded, current in pairs
    )


def _parse_file_count(entry: dict) -> FileCount:
    counts = {field.name: entry[field.name] for field in fields(FileCount)}
    total = counts.pop("list_price_sum")
    return FileCount(list_price_sum=None if total is None else Decimal(total), **counts)
