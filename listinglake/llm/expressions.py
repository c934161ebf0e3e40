"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    A projected column is not enough: Spark may inline it into a lambda and evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_tail(values: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(values, 2, F.size(values))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
