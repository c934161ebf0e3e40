"""Helpers for building SQL strings with safely escaped literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated literals for an ``IN (...)`` clause."""
    return ", ".join(literal(value) for value in values)


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({literals(values)}) AS array<string>)"


def quote_column(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_non_empty(text: str) -> str:
    """Check that ``text`` is neither null nor empty. The result is never null."""
    return f"({text} IS NOT NULL AND {text} != '')"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
