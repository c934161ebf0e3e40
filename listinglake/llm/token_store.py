"""Store token ids as flat binary arrays with Elias-Fano encoded document boundaries.

A store is a directory of shards covering consecutive ``doc_id`` ranges:

* ``*.bin``: the concatenated token ids of a shard's documents, as little-endian uint16, or uint32
  for larger vocabularies. A training job can memory-map this file.
* ``*.idx``: the encoded document boundaries, followed by the encoded document ids.
* ``shards``: a Parquet table with one row per shard, including its global token offset.

Shards are written and read on the executors. Texts are shuffled once, into range partitions of
roughly equal size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglake.llm.arrays import sizes_to_offsets, run_bounds
from listinglake.llm.corpus import (
    BLOCK_BYTES,
    rebatch_by_size,
    select_id_and_text,
    workspace,
)
from listinglake.llm.elias_fano import EliasFano, encode_ascending
from listinglake.llm.tokenizing import (
    ChunkEncoder,
    LibraryChunkEncoder,
    load_tokenizer,
    broadcast_definition,
)
from listinglake.llm.words import slice_bytes
from listinglake.sources.storage import Folder, escape_glob
from listinglake.sources.task_files import ContentAddressedFile, open_file, write_file
from listinglake.tasks import Batches, Columns, map_batches

_SHARD_SCHEMA = (
    "ids_file string, index_file string, id_bytes int,"
    " first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
# Per-document overhead, in tokens, when sizing shards. Caps the boundaries a writer buffers.
_DOCUMENT_WEIGHT = 128
_READ_TOKENS = 1 << 20
_READ_DOCUMENTS = 1 << 14


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Encode each text in full with the ``tokenizers`` library and overwrite the store at ``path``.

    Each document ends with ``end_id``; a null or empty text produces only that token. Documents are
    sorted by ascending ``doc_id``. Rows with duplicate ids are all written, ordered by text, and
    rows with a null id are dropped. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    definition = broadcast_definition(spark, tokenizer_path)
    sorted_docs = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # File names sort in shard order, and the unpartitioned window has only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("ids_file"))
    folder, name = Folder.holding(spark, path)
    with workspace(spark), folder.staging() as staging:
        writer_args = staging.child("store"), definition, end_id, shard_tokens
        shards = map_batches(sorted_docs, _write_shards, _SHARD_SCHEMA, *writer_args)
        shards = shards.withColumn("start", cumulative_tokens - F.col("n_tokens"))
        shards.write.parquet(staging.child("store/shards"))
        staging.publish("store", name)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: range | None = None, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``doc_ids``, a contiguous range, limits the read to the shards and bytes of those documents.
    ``packed`` returns the token ids as little-endian uint32 values in a binary column.
    """
    folder = Folder(spark, path)
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        escape_glob(folder.child("shards"))
    )
    limits = np.iinfo(np.int64)
    low, high = (
        (limits.min, limits.max)
        if doc_ids is None
        else (doc_ids.start, doc_ids.stop - 1)
    )
    shards = shards.where(
        (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    partitioned_shards = shards.repartition(max(shards.count(), 1))
    return map_batches(
        partitioned_shards, _read_shards, schema, folder.path, low, high, packed
    )


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[ChunkEncoder, int]:
    """Return a ``tokenizers``-backed encoder and its maximum token id."""
    tokenizer = load_tokenizer(definition)
    return ChunkEncoder(tokenizer, LibraryChunkEncoder(tokenizer)), max(
        tokenizer.get_vocab().values()
    )


def _write_shards(
    batches: Batches, folder: str, definition: Broadcast, end_id: int, shard_tokens: int
) -> Columns:
    def encode_batches() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        weight = 0
        for batch in rebatch_by_size(batches, min(BLOCK_BYTES, shard_tokens)):
            encoder, max_token_id = _encoder(definition.value)
            ids, bounds = encoder.encode(batch["text"])
            ids = ids.astype("<u2" if max(max_token_id, end_id) < 1 << 16 else "<u4")
            ids = np.insert(ids, bounds[1:], end_id)
            yield weight // shard_tokens, np.array(batch["doc_id"]), np.diff(
                bounds
            ) + 1, ids
            weight += len(ids) + _DOCUMENT_WEIGHT * len(batch)

    for shard_index, blocks in groupby(encode_batches(), itemgetter(0)):
        stem = f"part-{TaskContext.get().partitionId():07d}-{shard_index:05d}"
        file = ContentAddressedFile(folder)
        doc_ids = []
        sizes = []
        for _, block_doc_ids, block_sizes, ids in blocks:
            file.write(ids.tobytes())
            doc_ids.append(block_doc_ids)
            sizes.append(block_sizes)
        doc_ids, bounds = np.concatenate(doc_ids), sizes_to_offsets(
            np.concatenate(sizes)
        )
        index = encode_ascending(bounds) + encode_ascending(doc_ids)
        filenames = file.finish(stem, ".bin"), write_file(folder, stem, ".idx", index)
        row = (
            *filenames,
            ids.itemsize,
            doc_ids[0],
            doc_ids[-1],
            len(doc_ids),
            bounds[-1],
        )
        yield [[value] for value in row]


def _read_shards(
    batches: Batches, folder: str, low: int, high: int, packed: bool
) -> Columns:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{shard['index_file']}") as file:
            index = file.read()
        boundaries = EliasFano(index)
        doc_ids = EliasFano(index[boundaries.size :])
        (first,) = doc_ids.count_below(np.array([low]))
        (stop,) = doc_ids.count_below(np.array([high]), or_equal=True)
        width = shard["id_bytes"]
        with open_file(f"{folder}/{shard['ids_file']}") as file:
            for indices, bounds in _plan_read_ranges(boundaries, first, stop):
                offsets = bounds - bounds[0]
                data = file.read_at(int(offsets[-1]) * width, int(bounds[0]) * width)
                ids = np.frombuffer(data, f"<u{width}", offsets[-1]).astype("<i4")
                doc_tokens = (
                    slice_bytes(ids, 4 * offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, ids)
                )
                yield doc_ids.select(indices), shard["start"] + bounds[:-1], np.diff(
                    bounds
                ), doc_tokens


def _plan_read_ranges(
    boundaries: EliasFano, first: int, stop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and boundaries of the consecutive documents to fetch in each read."""
    for start in range(first, stop, _READ_DOCUMENTS):
        indices = np.arange(start, min(start + _READ_DOCUMENTS, stop) + 1)
        bounds = boundaries.select(indices)
        for run_start, run_stop in pairwise(run_bounds(bounds[:-1] // _READ_TOKENS)):
            yield indices[run_start:run_stop], bounds[run_start : run_stop + 1]
