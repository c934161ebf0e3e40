"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from listinglake.queries import (
    exports,
    feed,
    files,
    histories,
    market,
    records,
    repairs,
    steps,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        exports,
        histories,
        feed,
        files,
        repairs,
        records,
        market,
        streams,
        steps,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
