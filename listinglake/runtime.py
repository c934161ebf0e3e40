"""Spark runtime helpers for the shared work folder, caching and concurrency."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglake.sources.storage import Folder, Scratch, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 20_000

_MIN_TASK_BYTES = 1 << 20
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; on a cluster it would not be shared.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="listinglake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Use this for the lookup side of a join. With accurate size statistics, Spark broadcasts the
    table only if it is small. Otherwise it can split the join's skewed partitions, which it
    cannot do while the lookup side is still an aggregation.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return _store(df, _SCRATCH_SCOPE.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in the block on exit, so long-running jobs do not leak storage.

    Yields a function that materializes a result in the parent scope, so it outlives the block.
    """
    parent_scope = _SCRATCH_SCOPE.get()
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield lambda df: _store(df, parent_scope)


def _store(df: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    scratch = Scratch(Folder(spark, get_shared_folder(spark)), "lookup")
    if scope:
        scope.callback(scratch.discard)
    df.write.parquet(scratch.path)
    if not scope:
        scratch.discard_on_exit()
    return spark.read.schema(df.schema).parquet(escape_glob(scratch.path))


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def is_small_table(df: DataFrame) -> bool:
    """Return whether a stored table has fewer partitions than half the default parallelism."""
    return (
        df.rdd.getNumPartitions() * 2 < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small table across all cores; the shuffle is cheap compared to parsing."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, id_column)


def bytes_per_task(spark: SparkSession, total_bytes: int) -> int:
    """Return a split size that uses all cores, capped at ``spark.sql.files.maxPartitionBytes``."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.match(r"\s*(\d+)([kmgt]?)", setting).groups()
    limit = int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)
    return min(
        max(total_bytes // spark.sparkContext.defaultParallelism + 1, _MIN_TASK_BYTES),
        limit,
    )


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from job metadata, such as a folder listing."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small; otherwise let Spark choose the strategy."""
    return df.hint("broadcast") if row_count <= MAX_BROADCAST_ROWS else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to avoid idle executors."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
