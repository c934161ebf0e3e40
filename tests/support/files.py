"""Helpers to read and write CSV files without listinglake, so tests can verify it independently."""

from __future__ import annotations

import csv
from pathlib import Path


def write_file(path: Path, *lines: str, terminator: str = "\r\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + terminator for line in lines).encode())


def list_part_files(path: Path) -> list[Path]:
    if path.is_file():
        return [path]
    return sorted(part for part in path.glob("[!._]*") if part.stat().st_size)


def read_csv(path: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and rows of a CSV file or directory. All part file headers must match."""
    headers, rows = [], []
    for part in list_part_files(path):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file, strict=True)
        headers.append(header)
        rows += part_rows
    assert headers and all(header == headers[0] for header in headers)
    return headers[0], rows


def read_column(path: Path, name: str = "ListingKey") -> list[str]:
    header, rows = read_csv(path)
    return [row[header.index(name)] for row in rows]


def list_visible_names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.glob("[!._]*"))
