"""Shared helpers for document operators: input columns, size-bounded batches and scratch space."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm.arrays import sizes_to_offsets, run_start_mask
from listinglake.runtime import configured, scratch_scope
from listinglake.tasks import Batches

# About 600,000 words, whose arrays use less than 200 MB in a Python worker.
BLOCK_BYTES = 4 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def rebatch_by_size(
    batches: Batches, size: int = BLOCK_BYTES, keys: Sequence[str] = ()
) -> Batches:
    """Regroup rows into batches with about ``size`` bytes of ``text`` each.

    A row is never split, and consecutive rows with equal ``keys`` stay in the same batch.
    """
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        starts = np.arange(len(table))
        if keys:
            starts = starts[run_start_mask(*(table[key].to_numpy() for key in keys))]
        # Add a per-row overhead so that batches of empty texts are bounded too.
        offsets = sizes_to_offsets(
            pc.binary_length(table["text"]).fill_null(0).to_numpy() + 16
        )
        split_points = starts[run_start_mask(offsets[starts] // size)]
        for start, stop in pairwise(split_points):
            yield pa.concat_batches(table[start:stop].to_batches())
        pending = [pa.concat_batches(table[split_points[-1] :].to_batches())]
    yield from pending


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that also deletes a step's shuffle files once it is materialized."""
    with configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        with scratch_scope() as keep:
            yield keep
