"""Helpers for building small test tables and feed responses; omitted columns are null."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from listinglake.sources.feed_log import FeedLog
from listinglake.sources.tables import SCHEMAS

NOON = datetime(2026, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    schema = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    return spark.createDataFrame(create_arrow_table(name, rows), schema)


def append_rows(folder: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet part file to a table; streaming reads see the files in call order."""
    table = create_arrow_table(name, rows)
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(
        table.rename_columns([column.lower() for column in table.column_names]), path
    )
    os.utime(path, (NOON.timestamp() + part_index,) * 2)


def write_tables(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    for name in SCHEMAS:
        append_rows(folder, name, rows_by_table.get(name, []))
    return str(folder)


def page(*records: object, link: str | None = None) -> str:
    body = {"value": list(records)}
    return json.dumps(body if link is None else {**body, "@odata.nextLink": link})


def make_pull(pull_id: int, dataset: str = "sold", **overrides: object) -> dict:
    defaults = {
        "slice_id": pull_id,
        "month_label": "202602",
        "started_at": NOON,
        "first_url": "p1",
    }
    return {"pull_id": pull_id, "dataset": dataset, **defaults, **overrides}


def replies(*requests: tuple[int, str, int | None, str | None]) -> list[dict]:
    """Build feed_pages rows from (pull ID, URL, status, body) tuples, in input order."""
    columns = ("page_id", "pull_id", "request_url", "http_status", "response_body")
    return [
        {**dict(zip(columns, (page_id, *request), strict=True)), "fetched_at": NOON}
        for page_id, request in enumerate(requests, 1)
    ]


def make_feed_log(
    spark: SparkSession, pulls: Sequence[Mapping], *requests: tuple
) -> FeedLog:
    pages = replies(*requests)
    return FeedLog(
        create_df(spark, "feed_pulls", pulls), create_df(spark, "feed_pages", pages)
    )
