"""Find record boundaries in any byte range of a CSV file. This module runs on the executors.

Spark's built-in readers either read a whole file in one task or split records at quoted line
breaks. Here, a task reads a margin around its range until it finds an unambiguous record start.
Line splitting and validation are vectorized; only lines that fail validation, such as those with
an unclosed quote, are processed individually.

A line with an unclosed quote is merged with the following lines if they close the quote. It is left
as a malformed record if one of them is itself a complete row, or if the merged record would exceed
``MAX_RECORD_BYTES``. Either way, every byte belongs to exactly one record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listinglake.functions.csv_text import CELL_PATTERN, QUOTED_TEXT_PATTERN
from listinglake.headers import BYTE_ORDER_MARK

MAX_RECORD_BYTES = 4 << 20
_FIRST_MARGIN = 1 << 14

_RECORD = rf"{CELL_PATTERN}(?:,{CELL_PATTERN})*+\r?\n?"
_OPEN_QUOTE_PATTERN = rf'(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}'
_IS_RECORD = re.compile(_RECORD.encode()).fullmatch
_OPENS_QUOTE = re.compile(_OPEN_QUOTE_PATTERN.encode()).fullmatch
_CONTINUES_QUOTE = re.compile(
    rf'{QUOTED_TEXT_PATTERN}(?:",{_OPEN_QUOTE_PATTERN})?'.encode()
).fullmatch
_CLOSES_QUOTE = re.compile(
    rf'{QUOTED_TEXT_PATTERN}"(?:,{CELL_PATTERN})*+\r?\n?'.encode()
).fullmatch
_FIND_CELLS = re.compile(f"{CELL_PATTERN},".encode()).findall
# Arrow's regex engine neither supports nor needs possessive quantifiers.
_ARROW_RECORD = rf"\A{_RECORD.replace('*+', '*')}\z"

_HEADER_CELL = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+'
_BEFORE_HEADER = rf"(?:{BYTE_ORDER_MARK})?+(?:[ \t]*\r?\n)*+"
_HEADER = re.compile(
    rf"{_BEFORE_HEADER}({_HEADER_CELL}(?:,{_HEADER_CELL})*)(\r?\n)".encode()
)


@dataclass(frozen=True)
class Header:
    """A file's first non-blank record, its line terminator and the offset of the next record."""

    line: bytes
    terminator: bytes
    end: int

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(_FIND_CELLS(self.line + b","))


def read_header(file: pa.NativeFile, name: str) -> Header | None:
    """Return the header, or ``None`` if the file is blank. ``name`` is used in error messages."""
    for size in (_FIRST_MARGIN, MAX_RECORD_BYTES):
        prefix = file.read_at(min(size, file.size()), 0)
        at_eof = len(prefix) == file.size()
        if match := _HEADER.match(prefix + b"\r\n" * at_eof):
            return Header(match[1], match[2], match.end())
    if at_eof and not prefix.decode("utf-8-sig", errors="replace").strip():
        return None
    raise ValueError(f"{name} has no whole CSV header in its first {len(prefix)} bytes")


def read_records(
    file: pa.NativeFile, header: Header, start: int, stop: int
) -> pa.Array:
    """Return the raw records starting in byte range ``[start, stop)``, without line terminators."""
    start = max(start, header.end)
    margin = _FIRST_MARGIN
    while start < stop:
        try:
            return _LineBuffer(file, header, start - margin, stop + margin).records(
                start, stop
            )
        except _NeedMoreData:
            margin *= 4
    return pa.array([], pa.binary())


class _NeedMoreData(Exception):
    """Raised when a record boundary depends on bytes outside the buffer."""


class _LineBuffer:
    """A buffer of the complete lines, including terminators, between two file offsets."""

    def __init__(
        self, file: pa.NativeFile, header: Header, low: int, high: int
    ) -> None:
        self._terminator = header.terminator
        self._width = header.width
        self._has_first = low <= header.end
        self._has_last = high >= file.size()
        self._offset = max(low, header.end)
        self._data = file.read_at(min(high, file.size()) - self._offset, self._offset)
        if self._has_last and not self._data.endswith(b"\n"):
            self._data += b"\n"
        line_ends = np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord("\n")) + 1
        self._bounds = np.append(0, line_ends) if self._has_first else line_ends
        self._count = len(self._bounds) - 1

    def records(self, start: int, stop: int) -> pa.Array:
        first, last = np.searchsorted(
            self._bounds, [start - self._offset, stop - self._offset]
        )
        if last > self._count:
            raise _NeedMoreData
        is_record_start = np.ones(self._count + 1, bool)
        sync_index = self._sure_start(first) if first < last else last
        lines = self._between(self._bounds[sync_index : last + 1])
        is_record = pc.match_substring_regex(lines, _ARROW_RECORD).to_numpy(False)
        for line_index in (sync_index + np.flatnonzero(~is_record)).tolist():
            if is_record_start[line_index]:
                is_record_start[line_index + 1 : self._end_of_record(line_index)] = (
                    False
                )
        record_starts = first + np.flatnonzero(is_record_start[first:])
        bounds = self._bounds[record_starts[: np.searchsorted(record_starts, last) + 1]]
        has_crlf = np.frombuffer(self._data, np.uint8)[bounds[1:] - 2] == ord("\r")
        offsets = np.repeat(bounds, 2)[1:]
        offsets[1::2] -= np.minimum(1 + has_crlf, np.diff(bounds))
        return self._between(offsets).take(np.arange(0, len(offsets) - 1, 2))

    def _sure_start(self, line_index: int) -> int:
        """Scan backwards from ``line_index`` for the nearest unambiguous record start."""
        seen_open_quote = False
        for index in range(line_index, 0, -1):
            previous_text = self._line(index - 1)
            text = self._line(index)
            may_continue = _CLOSES_QUOTE(text) or _CONTINUES_QUOTE(text)
            may_be_open = _OPENS_QUOTE(previous_text) or _CONTINUES_QUOTE(previous_text)
            seen_open_quote = seen_open_quote or _OPENS_QUOTE(previous_text)
            exceeds_lookback = (
                self._bounds[line_index] - self._bounds[index] > 2 * MAX_RECORD_BYTES
            )
            if self._is_whole_row(text) or (exceeds_lookback and not seen_open_quote):
                return index
            if previous_text.endswith(self._terminator) and not (
                may_be_open and may_continue
            ):
                return index
        if not self._has_first:
            raise _NeedMoreData
        return 0

    def _end_of_record(self, first: int) -> int:
        """Return the exclusive end index of a record whose first line is not valid on its own."""
        end = first + 1
        in_quotes = _OPENS_QUOTE(self._line(first))
        while in_quotes and self._may_join(first, end):
            if _CLOSES_QUOTE(self._line(end)):
                return end + 1
            end, in_quotes = end + 1, _CONTINUES_QUOTE(self._line(end))
        # The record is malformed. In CRLF files, bare LFs inside its cells remain part of it.
        end = first + 1
        while not self._line(end - 1).endswith(self._terminator) and self._may_join(
            first, end
        ):
            end += 1
        return end

    def _may_join(self, first: int, line_index: int) -> bool:
        if line_index == self._count:
            if not self._has_last:
                raise _NeedMoreData
            return False
        size = self._bounds[line_index + 1] - self._bounds[first]
        return size <= MAX_RECORD_BYTES and not self._is_whole_row(
            self._line(line_index)
        )

    def _is_whole_row(self, text: bytes) -> bool:
        """Check for a full-width row that is not the continuation of a multiline first cell."""
        cells = _FIND_CELLS(text.rstrip(b"\r\n") + b",") if _IS_RECORD(text) else []
        return len(cells) == self._width > 1 and not _CLOSES_QUOTE(cells[0])

    def _line(self, index: int) -> bytes:
        return self._data[self._bounds[index] : self._bounds[index + 1]]

    def _between(self, bounds: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(self._data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
