"""Folder access and atomic publishing on any file system that Spark supports.

Outputs are written to a staging folder and renamed into place once complete. Any existing output
with the same name is moved to a sibling ``_superseded`` folder. Only a run's own scratch folders
are ever deleted, so a mistyped output path cannot cause data loss.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Entry:
    """Metadata for a file or subfolder; ``modified_at`` is a naive datetime in UTC."""

    name: str
    is_folder: bool
    size: int
    modified_at: datetime


class Folder:
    """A folder accessed through the Hadoop file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    @classmethod
    def holding(cls, spark: SparkSession, path: str) -> tuple[Folder, str]:
        """Split ``path`` into its parent folder and base name."""
        parent, _, name = cls(spark, path).path.rpartition("/")
        return cls(spark, parent + "/"), name

    def child(self, name: str) -> str:
        """Return the full path of the child entry ``name``."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its child entry ``name``, exists."""
        return self._files.exists(self._locate(name))

    def entries(self, subfolder: str = "", regex: str = "(?s:.*)") -> Iterator[Entry]:
        """Yield entries with a matching name in arbitrary order, skipping hidden ones (_x, .x)."""
        if not self.exists(subfolder):
            return
        statuses = self._files.listStatus(self._locate(subfolder))
        for index in range(len(statuses)):
            status = statuses[index]
            name = status.getPath().getName()
            if re.fullmatch(regex, name) and not name.startswith(("_", ".")):
                modified_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                )
                yield Entry(
                    name,
                    status.isDirectory(),
                    status.getLen(),
                    modified_at.replace(tzinfo=None),
                )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._files.create(self._locate(name), False)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        self.write_bytes(name, text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create or replace a small file without exposing a partial write to readers."""
        with self.staging() as staging:
            staging.write_text("text", text)
            staging.publish("text", name)

    @contextmanager
    def staging(self) -> Iterator[StagingFolder]:
        """Yield a hidden staging folder; unpublished contents are deleted on exit."""
        staging = StagingFolder(self)
        try:
            yield staging
        finally:
            staging.discard()

    def _locate(self, name: str):
        return self._new_path(self.child(name))


class Scratch(Folder):
    """A uniquely named temporary folder in ``parent``; the only kind that is ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, parent.child(f"{prefix}-{self.run_id}"))

    def discard(self) -> None:
        """Delete the folder."""
        self._files.delete(self._locate(""), True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._locate(""))


class StagingFolder(Scratch):
    """A hidden per-run folder inside ``target``, from which outputs are renamed into place."""

    def __init__(self, target: Folder) -> None:
        super().__init__(target, "_staging")
        self._target = target

    def publish(self, staged_name: str, name: str) -> None:
        """Move a staged file or folder to ``name`` in the target, replacing any existing entry."""
        staged_path = self._locate(staged_name)
        target_path = self._target._locate(name)
        if not self._files.exists(target_path):
            self._rename(staged_path, target_path)
            return
        backup_path = self._target._locate(f"{SUPERSEDED}/{self.run_id}/{name}")
        self._files.mkdirs(backup_path.getParent())
        self._rename(target_path, backup_path)
        try:
            self._rename(staged_path, target_path)
        except BaseException:
            self._rename(backup_path, target_path)
            raise

    def relink(self, names: Sequence[str]) -> None:
        """Append the remaining files to the first using HDFS concat, which copies no data."""
        target_path, *source_paths = map(self._locate, names)
        java_paths = self.spark.sparkContext._gateway.new_array(
            self._new_path, len(source_paths)
        )
        for index, source_path in enumerate(source_paths):
            java_paths[index] = source_path
        if source_paths:
            self._files.concat(target_path, java_paths)

    def _rename(self, source, destination) -> None:
        if not self._files.rename(source, destination):
            raise OSError(
                f"Could not rename {source.toString()} to {destination.toString()}"
            )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the entire Parquet table at ``path`` and return the written table."""
    folder, name = Folder.holding(df.sparkSession, path)
    with folder.staging() as staging:
        df.write.parquet(staging.child("table"), partitionBy=list(partition_by) or None)
        staging.publish("table", name)
    return df.sparkSession.read.schema(df.schema).parquet(
        escape_glob(folder.child(name))
    )
