"""Calendar months, the unit in which records are extracted and stored."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

MONTH_LABEL_PATTERN = r"(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"


def is_month_label(text: str) -> bool:
    """Return whether ``text`` is a valid ``YYYYMM`` label."""
    return re.fullmatch(MONTH_LABEL_PATTERN, text) is not None


@dataclass(frozen=True, order=True)
class Month:
    """The half-open date range ``[start, end)`` identified by a ``YYYYMM`` label."""

    label: str

    def __post_init__(self) -> None:
        if not is_month_label(self.label):
            raise ValueError(f"A month is written YYYYMM, not {self.label!r}")

    @property
    def start(self) -> date:
        """The first day of the month."""
        return date(int(self.label[:4]), int(self.label[4:]), 1)

    @property
    def end(self) -> date:
        """The first day of the next month."""
        years, month = divmod(self.start.month, 12)
        return date(self.start.year + years, month + 1, 1)
