"""Running the library's own Python code inside Spark tasks, on Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglake.runtime import get_shared_folder
from listinglake.sources.storage import Folder, Scratch

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]

_ROW_CONVERSION_BATCH_SIZE = 128
_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()
_PACKAGE_LOCK = threading.Lock()


def map_batches(
    frame: DataFrame, function: Callable[..., Columns], schema: str, *arguments: object
) -> DataFrame:
    """Run ``function(batches, *arguments)`` on each partition; it yields columns for ``schema``."""
    _distribute_package(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    large = (
        frame.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(struct, prefers_large_types=large)

    def run(batches: Batches) -> Batches:
        for columns in function(batches, *arguments):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__.strip("_")
    return frame.mapInArrow(run, struct)


def iter_rows(batches: Batches, *names: str) -> Iterator[tuple]:
    """The named columns row by row, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_CONVERSION_BATCH_SIZE):
            rows = batch.slice(start, _ROW_CONVERSION_BATCH_SIZE)
            yield from zip(*(rows[name].to_pylist() for name in names), strict=True)


def _distribute_package(spark: SparkSession) -> None:
    """Send the library's sources to the executors, so that they need not have it installed."""
    with _PACKAGE_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
            return
        root = Path(__file__).parent
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        scratch = Scratch(Folder(spark, get_shared_folder(spark)), "sources")
        name = f"{root.name}-{scratch.run_id}.zip"
        scratch.write_bytes(name, content.getvalue())
        scratch.discard_on_exit()
        spark.sparkContext.addPyFile(scratch.child(name))
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
