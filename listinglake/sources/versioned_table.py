"""A keyed Parquet table with atomic, versioned commits."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listinglake.operators.joins import join_groups
from listinglake.operators.latest import latest_per_key
from listinglake.runtime import create_small_frame, materialize
from listinglake.sources.storage import Folder, escape_glob, publish_table

_VERSION_NAME = re.compile(r"([0-9]+)-(full|changes)")


class VersionedTable:
    """A table with one row per key, stored as a full snapshot plus subsequent deltas.

    Each version is committed by a single rename, so an interrupted write leaves the previous state
    readable. An upsert writes only the changed rows; every ``compact_every``-th upsert compacts the
    table into a new snapshot to keep reads fast. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        compact_every: int = 16,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self._schema = schema
        self._struct = StructType.fromDDL(schema)
        self._compact_every = compact_every

    def last_version(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max(self._versions(), default=None)

    def next_version(self) -> int:
        """Return the default version number for the next write, starting at 1."""
        return (self.last_version() or 0) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state ``before`` a version; empty if none exists."""
        version_names = self._live_names(before)
        if not version_names:
            return create_small_frame(self.spark, [], self._schema)
        snapshot_path, *delta_paths = (
            escape_glob(self._folder.child(name)) for name in version_names
        )
        snapshot = self.spark.read.schema(self._schema).parquet(snapshot_path)
        if not delta_paths:
            return snapshot
        deltas = self.spark.read.schema(f"{self._schema}, _version bigint").parquet(
            *delta_paths
        )
        if len(delta_paths) > 1:
            deltas = latest_per_key(deltas, self._keys, ["_version"])
        return self._overlay(snapshot, deltas)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self._checked(version), "full")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key; ``df`` must have one row per key."""
        version = self._checked(version)
        num_live_versions = len(self._live_names())
        if num_live_versions == 0:
            self._write(df, version, "full")
        elif num_live_versions < self._compact_every:
            self._write(df, version, "changes")
        else:
            self._write(self._overlay(self.read(), materialize(df)), version, "full")

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = join_groups(
            base, updates.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged.union(updates.to(self._struct))

    def _checked(self, version: int | None) -> int:
        if version is None:
            return self.next_version()
        latest_version = self.last_version()
        if latest_version is not None and version <= latest_version:
            raise ValueError(
                f"{self._folder.path} is already at version {latest_version}"
            )
        return version

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.to(self._struct)
        if kind == "changes":
            df = df.selectExpr("*", f"{version}L AS _version")
        publish_table(df, self._folder.child(f"{version:08d}-{kind}"))

    def _versions(self) -> dict[int, str]:
        matches = (
            _VERSION_NAME.fullmatch(entry.name) for entry in self._folder.entries()
        )
        return {int(match[1]): match[0] for match in matches if match}

    def _live_names(self, before: int | None = None) -> list[str]:
        """Return the folder names of the latest snapshot and its subsequent deltas, in order."""
        names: list[str] = []
        for version, name in sorted(self._versions().items()):
            if before is None or version < before:
                names = [name] if name.endswith("full") else [*names, name]
        return names
