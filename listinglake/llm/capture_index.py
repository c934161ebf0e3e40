"""A two-level index from URLs to byte ranges in WARC files, in the ZipNum layout.

* ``index/*.cdx.gz``: CDXJ lines (SURT key, timestamp, JSON) sorted by key across all shards, with
  each block compressed as a separate gzip member.
* ``index/*.idx``: a shard's sparse index, holding each block's first key, offset and length.
* ``shards``: a Parquet table with each shard's key range, one row per sort task.

A lookup binary-searches the sparse index, reads only the blocks that may contain its key, and
binary-searches their lines. A host or URL with very many captures simply spans several shards.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listinglake.llm.urls import surt_key
from listinglake.sources.storage import Folder, escape_glob
from listinglake.sources.task_files import ContentAddressedFile, open_file, write_file
from listinglake.tasks import Batches, Columns, map_batches, iter_rows

GZIP_WBITS = 16 + zlib.MAX_WBITS

_CDXJ_SCHEMA = (
    "url string, mime string, digest string, offset long, length long, filename string"
)
_SHARD_SCHEMA = (
    "blocks_file string, directory_file string, first_key binary, last_key binary"
)
# Keys in the shard list are truncated to this length because the list is broadcast.
_ROUTING_BYTES = 256
_BATCH_ROWS = 4096


def write_index(
    captures: DataFrame, folder: str, timestamp: str, block_lines: int
) -> None:
    """Write an index of ``captures``, which must have the CDXJ fields, to a new ``folder``."""
    sort_cols = "key", "filename", "offset"
    fields = F.to_json(
        F.struct("url", "mime", "digest", "offset", "length", "filename")
    )
    lines = (
        captures.withColumn("key", surt_key(F.col("url")))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            F.concat_ws(" ", "key", F.lit(timestamp), fields)
            .cast("binary")
            .alias("line")
        )
    )
    shards = map_batches(
        lines, _write_shard, _SHARD_SCHEMA, f"{folder}/index", block_lines
    )
    shards.repartition(1).write.parquet(f"{folder}/shards")


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return the index entries matching the key of any ``url``, once each; see ``surt_key``.

    The result has ``key``, ``timestamp``, ``url``, ``mime``, ``digest``, and the ``offset`` and
    ``length`` of the record in ``filename``. URLs that were never captured produce no rows.
    """
    spark = urls.sparkSession
    folder = Folder(spark, path)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(
        escape_glob(folder.child("shards"))
    )
    shards_bc = spark.sparkContext.broadcast(sorted(shards.collect()))
    keys = urls.select(
        surt_key(F.col("url").cast("string")).cast("binary").alias("key")
    )
    routed = (
        map_batches(keys.distinct(), _route_keys, "shard int, key binary", shards_bc)
        .repartition("shard")
        .sortWithinPartitions("shard", "key")
    )
    lines = map_batches(
        routed, _search_shards, "line string", folder.child("index"), shards_bc
    )
    key, timestamp, fields = (F.split("line", " ", 3)[i] for i in range(3))
    return lines.select(
        key.alias("key"),
        timestamp.alias("timestamp"),
        F.inline(F.array(F.from_json(fields, _CDXJ_SCHEMA))),
    )


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _write_shard(batches: Batches, folder: str, block_lines: int) -> Columns:
    file, idx_lines = None, []
    for block in batched((line for (line,) in iter_rows(batches, "line")), block_lines):
        file = file or ContentAddressedFile(folder)
        member = zlib.compress(b"\n".join(block) + b"\n", wbits=GZIP_WBITS)
        idx_lines.append(
            b"%s %d %d\n" % (_extract_key(block[0]), file.write(member), len(member))
        )
    if file:
        stem = f"part-{TaskContext.get().partitionId():07d}"
        names = file.finish(stem, ".cdx.gz"), write_file(
            folder, stem, ".idx", b"".join(idx_lines)
        )
        key_range = (
            _extract_key(line)[:_ROUTING_BYTES] for line in (idx_lines[0], block[-1])
        )
        yield [[value] for value in (*names, *key_range)]


def _route_keys(batches: Batches, shards: Broadcast) -> Columns:
    min_keys = [shard.first_key for shard in shards.value]
    max_keys = [shard.last_key for shard in shards.value]
    routes = (
        (shard_id, key)
        for (key,) in iter_rows(batches, "key")
        for shard_id in range(
            bisect_left(max_keys, key[:_ROUTING_BYTES]),
            bisect_right(min_keys, key[:_ROUTING_BYTES]),
        )
    )
    for rows in batched(routes, _BATCH_ROWS):
        yield list(zip(*rows, strict=True))


def _search_shards(batches: Batches, folder: str, shards: Broadcast) -> Columns:
    for shard_id, rows in groupby(iter_rows(batches, "shard", "key"), itemgetter(0)):
        lines = _search_shard(folder, shards.value[shard_id], (key for _, key in rows))
        for matches in batched(lines, _BATCH_ROWS):
            yield [matches]


def _search_shard(folder: str, shard: Row, keys: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the shard's lines matching ``keys``. Keys are sorted, so no block is read twice."""
    with open_file(f"{folder}/{shard.directory_file}") as file:
        idx_lines = file.read().splitlines()
    with open_file(f"{folder}/{shard.blocks_file}") as file:

        @lru_cache(maxsize=1)
        def read_block(block_id: int) -> tuple[list[bytes], list[bytes]]:
            _, offset, length = idx_lines[block_id].split(b" ")
            lines = zlib.decompress(
                file.read_at(int(length), int(offset)), GZIP_WBITS
            ).splitlines()
            return list(map(_extract_key, lines)), lines

        min_keys = list(map(_extract_key, idx_lines))
        for key in keys:
            for i in range(
                max(bisect_left(min_keys, key) - 1, 0), bisect_right(min_keys, key)
            ):
                block_keys, lines = read_block(i)
                yield from lines[
                    bisect_left(block_keys, key) : bisect_right(block_keys, key)
                ]
