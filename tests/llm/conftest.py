"""Fixtures for the text operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_text_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty text tables with the same schemas as the sample data."""
    folder = tmp_path_factory.mktemp("no-text")
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
