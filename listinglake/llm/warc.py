"""Write web pages to WARC 1.1 archives (ISO 28500) and read them through a capture index.

An archive directory contains ``warc/*.warc.gz``, with one gzip member per record, and the index
described in ``capture_index``. All files are written and read on the executors. Payloads are
deduplicated: later pages with an identical payload become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.capture_index import GZIP_WBITS, find_captures, write_index
from listinglake.llm.corpus import workspace
from listinglake.operators.joins import join_salted
from listinglake.runtime import materialize
from listinglake.sources.storage import Folder
from listinglake.sources.task_files import ContentAddressedFile, open_file
from listinglake.tasks import Batches, Columns, map_batches, iter_rows

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CAPTURE_SCHEMA = (
    "url string, mime string, digest string, offset long, length long, filename string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " refers_to long, refers_to_url string, payload binary"
)
# Captures are buffered until the file name is known, so cap the record count as well as the size.
_FILE_RECORDS = 200_000
_READ_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Overwrite the archive at ``path`` with one record per row (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads of
    at least ``min_revisit_bytes``, the lowest ``page_id`` becomes the response and the rest become
    revisits. Deduplication groups only the digests. Duplicate rows each get a record of the same
    type, and a row with a null id is always a response.

    A null or empty URL is recorded as ``about:blank`` and retrieved by looking up null. Spaces and
    control characters in URLs are percent-encoded. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("checksum", F.xxhash64("payload"))
    folder, name = Folder.holding(spark, path)
    with workspace(spark), folder.staging() as staging:
        revisits = _find_revisits(
            payloads.where(F.length("payload") >= min_revisit_bytes)
        )
        records = payloads.join(revisits, ["page_id", "checksum"], "left")
        staging_path = staging.child("archive")
        writer_args = (
            f"{staging_path}/warc",
            f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        captures = materialize(
            map_batches(records, _write_files, _CAPTURE_SCHEMA, *writer_args)
        )
        write_index(captures, staging_path, f"{captured_at:%Y%m%d%H%M%S}", block_lines)
        staging.publish("archive", name)


def read_records(urls: DataFrame, path: str) -> DataFrame:
    """Read the records in the archive at ``path`` whose key matches any ``url``, once each.

    Each record is fetched with one range read. The result has ``page_id``, ``url`` and
    ``record_type``, plus the ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full
    payload. Responses include the ``payload``, and a digest mismatch fails the job. Revisits
    reference their original response through ``refers_to`` and ``refers_to_url``.
    """
    folder = Folder(urls.sparkSession, path)
    # Set the count explicitly, or Spark sizes partitions by the small index rows, not the records.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    byte_ranges = (
        find_captures(urls, path)
        .select("filename", "offset", "length")
        .repartition(num_partitions, "filename", F.floor(F.col("offset") / _READ_BYTES))
        .sortWithinPartitions("filename", "offset")
    )
    return map_batches(byte_ranges, _read_ranges, _RECORD_SCHEMA, folder.child("warc"))


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map duplicate pages to their original, comparing payloads by both SHA-1 and xxHash64."""
    digests = materialize(
        payloads.where("page_id IS NOT NULL").select(
            "page_id", "url", "checksum", F.unhex(F.sha1("payload")).alias("digest")
        )
    )
    originals = (
        digests.groupBy("checksum", "digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    return materialize(
        join_salted(digests, originals, ["checksum", "digest"], "pages")
        .where("page_id > original.page_id")
        .selectExpr(
            "page_id", "checksum", "original.page_id AS to_id", "original.url AS to_url"
        )
        .distinct()
    )


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int) -> Columns:
    rows = iter_rows(batches, "page_id", "url", "payload", "to_id", "to_url")
    for file_index, first_row in zip(count(), rows):
        stem = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}"
        file, captures = ContentAddressedFile(folder), []
        fields = {"Content-Type": "application/warc-fields"}
        warcinfo = b"software: listinglake\r\nformat: WARC File Format 1.1\r\n"
        file.write(
            _build_gzip_member(
                "warcinfo", _record_id(date, stem), date, fields, warcinfo
            )
        )
        for page_id, url, payload, to_id, to_url in chain([first_row], rows):
            digest = _digest(payload)
            member = _build_page_member(
                date, page_id, url, payload, digest, to_id, to_url
            )
            mime = "text/html" if to_id is None else "warc/revisit"
            captures.append((url, mime, digest, file.write(member), len(member)))
            if file.size >= file_bytes or len(captures) >= _FILE_RECORDS:
                break
        yield *zip(*captures, strict=True), [file.finish(stem, ".warc.gz")] * len(
            captures
        )


def _build_page_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    to_id: int | None,
    to_url: str | None,
) -> bytes:
    record_id = _record_id(date, page_id, url, digest)
    http_header = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Target-URI": _target(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if to_id is None:
        return _build_gzip_member(
            "response", record_id, date, fields, http_header + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, to_id, to_url, digest),
        "WARC-Refers-To-Target-URI": _target(to_url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": to_id,
    }
    return _build_gzip_member("revisit", record_id, date, fields, http_header)


def _build_gzip_member(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), wbits=GZIP_WBITS
    )


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _target(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or _NO_URL
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_ranges(batches: Batches, folder: str) -> Columns:
    def decompress_records() -> Iterator[bytes]:
        for name, rows in groupby(
            iter_rows(batches, "filename", "offset", "length"), itemgetter(0)
        ):
            with open_file(f"{folder}/{name}") as file:
                for _, offset, length in rows:
                    yield zlib.decompress(file.read_at(length, offset), GZIP_WBITS)

    records, size = [], 0
    for record in decompress_records():
        records.append(_parse_record(record))
        if (size := size + len(record)) >= _READ_BYTES:
            yield list(zip(*records, strict=True))
            records, size = [], 0
    if records:
        yield list(zip(*records, strict=True))


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif _digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, to_id = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    to_url = fields.get("WARC-Refers-To-Target-URI")
    size = int(http_headers["Content-Length"])
    return page_id, url, fields["WARC-Type"], size, digest, to_id, to_url, payload


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
