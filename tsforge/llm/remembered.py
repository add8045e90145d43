"""Memory that a Python worker keeps from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")
_kept: dict[str, object] = {}
#: The C library's own call for it, where it has one. Without it, room between blocks in use stays with the worker.
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)


def remembered(name: str, make: Callable[[], Kept]) -> Kept:
    """What was made under ``name`` before, or else a new one, for which everything else is forgotten.

    Workers outlive a job, so the memory of one operator would otherwise still
    take room when the next one runs.
    """
    if name not in _kept:
        forget()
        _kept[name] = make()
    return _kept[name]


def forget() -> None:
    """Free the memory of earlier operators; for those that need room but remember nothing."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Give freed memory back to the system, or the worker would keep it beside what comes next."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
