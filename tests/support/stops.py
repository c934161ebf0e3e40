"""Fault injection helpers that simulate a job crashing at a chosen step."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class Stop(Exception):
    """Raised to simulate a process crash."""


def inject_failure(
    target: object, name: str, after: int = 0, late: bool = False
) -> AbstractContextManager:
    """Patch ``target.name`` to raise ``Stop`` after the first ``after`` calls.

    If ``late`` is true, failing calls run the original function before raising.
    """
    original = getattr(target, name)
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) < after:
            return original(*args, **kwargs)
        if late:
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target, name, wrapper)
