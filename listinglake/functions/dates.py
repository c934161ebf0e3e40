"""SQL expressions for formatting and truncating dates."""

from __future__ import annotations


def month_label(date_expr: str) -> str:
    """Format a date as ``YYYYMM``."""
    return f"date_format({date_expr}, 'yyyyMM')"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def midnight_iso(date_expr: str) -> str:
    """A date as the feed's filters write it, such as ``2026-02-01T00:00:00.000Z``."""
    return f"concat(string({date_expr}), 'T00:00:00.000Z')"
