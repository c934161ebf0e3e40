"""Helpers to parse and format CSV headers and resolve duplicate column names."""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterable, Sequence

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_header(line: str | None) -> list[str]:
    """Return a header's column names, including duplicates, or ``[]`` if there is no header."""
    text = (line or "").removeprefix(BYTE_ORDER_MARK)
    return next(csv.reader(io.StringIO(text, newline="")), [])


def format_header(names: Sequence[str]) -> str:
    """Format ``names`` as a CSV header without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(names)
    return buffer.getvalue().removesuffix(csv.excel.lineterminator)


def unique_names(names: Sequence[str], ignore_case: bool = False) -> list[str]:
    """Rename duplicates of column ``X`` to ``X.1``, ``X.2``, etc., skipping names in use."""
    normalize = str.lower if ignore_case else str
    reserved = set(map(normalize, names))
    seen = set()
    unique = []
    for name in names:
        if normalize(name) in seen:
            candidates = (f"{name}.{suffix}" for suffix in itertools.count(1))
            unique.append(
                next(alias for alias in candidates if normalize(alias) not in reserved)
            )
        else:
            unique.append(name)
        seen.add(normalize(name))
        reserved.add(normalize(unique[-1]))
    return unique


def union_column_names(headers: Iterable[Sequence[str]]) -> list[str]:
    """Return the distinct column names across ``headers`` in first-seen order."""
    return list(dict.fromkeys(itertools.chain.from_iterable(headers)))
