"""Test WARC archives of synthetic pages through index lookups and sequential scans."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import shutil

import pytest

from listinglake.llm.capture_index import find_captures
from listinglake.llm.queries import warc_round_trip
from listinglake.llm.tables import read_table
from listinglake.llm.warc import read_records, write_archive
from listinglake.runtime import create_small_frame
from tests.llm.support import with_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "https://WWW.Example.org:443/A?b=2&a=1#top", "<p>é 🙂</p>"),
    (2, "http://blog.example.org:8080", "x\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, None, None),
    (4, "", ""),
    (5, "no scheme\r\nWARC-Type: forged", "<p>é 🙂</p>"),
    (6, "http://example.com/" + "long/" * 200, "word " * 1_000_000),
    *(
        (page_id, "http://hot.example.net/", f"version {page_id % 3}")
        for page_id in range(10, 40)
    ),
    *(
        (page_id, f"http://example.com/{page_id}", f"page {page_id}")
        for page_id in range(40, 70)
    ),
    (12, "http://hot.example.net/", "version 0"),
    (15, "http://hot.example.net/", "version 0"),
]


def build_expected_records(pages):
    first_id_by_payload = {}
    for page_id, payload in sorted((n, (html or "").encode()) for n, _, html in pages):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "archive 100%"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = with_columns(
        create_small_frame(session, PAGES, SCHEMA), "digest", "payload", "checksum"
    )
    write_archive(pages_df, str(path), file_bytes=2000, block_lines=3)
    return path


def create_urls_df(spark, *urls):
    return create_small_frame(spark, [(url,) for url in urls], "url string")


def test_index_lookup_returns_every_page(spark, archive):
    records = read_records(
        create_small_frame(spark, PAGES, SCHEMA), str(archive)
    ).collect()
    assert sorted(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ) == list(build_expected_records(PAGES))
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert all(
        r.payload == (None if r.refers_to else payloads[r.page_id]) for r in records
    )


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    headers = []
    for file in archive.glob("warc/*"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert sum(
        header["WARC-Type"] in ("response", "revisit") for header in headers
    ) == len(PAGES)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_index_is_sorted_by_surt_key_and_block_index_is_sparse(archive):
    shards = sorted(archive.glob("index/*.cdx.gz"))
    lines = [
        line
        for shard in shards
        for line in gzip.decompress(shard.read_bytes()).splitlines()
    ]
    keys = [line.split(b" ")[0] for line in lines]
    assert len(shards) > 1 and keys == sorted(keys) and len(keys) == len(PAGES)
    assert keys[-2:] == [b"org,example)/a?a=1&b=2", b"org,example,blog:8080)/"]
    n_entries = sum(
        len(file.read_bytes().splitlines()) for file in archive.glob("index/*.idx")
    )
    assert n_entries <= len(PAGES) // 3 + len(shards)


def test_lookup_reads_only_candidate_index_blocks(spark, archive, tmp_path):
    # Deliberately corrupt every index block except the last two.
    archive_copy = shutil.copytree(archive, tmp_path / "damaged")
    *other_shards, last_shard = sorted(archive_copy.glob("index/*.cdx.gz"))
    intact_offset = int(
        max(archive_copy.glob("index/*.idx"))
        .read_bytes()
        .splitlines()[-2]
        .split(b" ")[1]
    )
    last_shard.write_bytes(
        bytes(intact_offset) + last_shard.read_bytes()[intact_offset:]
    )
    for shard in other_shards:
        shard.write_bytes(b"")
    urls_df = create_urls_df(
        spark, "http://example.org/a?a=1&b=2", "http://example.org/never-captured"
    )
    assert [row.url for row in find_captures(urls_df, str(archive_copy)).collect()] == [
        PAGES[0][1]
    ]


def test_small_payloads_and_null_id_rows_are_not_deduplicated(
    spark, tmp_path, either_join
):
    rows = [
        (1, None, "a"),
        (2, None, "a"),
        (3, None, "ab"),
        (4, None, "ab"),
        (None, None, "ab"),
    ]
    write_archive(
        create_small_frame(spark, rows, SCHEMA),
        str(tmp_path / "a"),
        min_revisit_bytes=2,
    )
    records = read_records(create_urls_df(spark, None), str(tmp_path / "a")).collect()
    original_ids = {record.page_id: record.refers_to for record in records}
    assert original_ids == {1: None, 2: None, 3: None, 4: 3, None: None}


def test_sample_table_round_trips_through_warc(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    assert sorted(warc_round_trip(spark, sample_dir).collect()) == list(
        build_expected_records(pages)
    )
