"""What a Python worker process keeps for its next tasks: bounded memo tables, and one operator's model at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_held: dict = {}


def forget() -> None:
    """Free what earlier tasks left in this worker, which Spark passes on from one operator to the next."""
    _held.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory otherwise
        trim(0)


def held_alone(make: Callable) -> Callable:
    """Keep the last result of ``make`` for a worker's next tasks, until another operator needs the memory."""

    @wraps(make)
    def get(*given):
        if (make, given) not in _held:
            forget()
            _held[make, given] = make(*given)
        return _held[make, given]

    return get


class Memo(dict):
    """Maps a key to ``compute(key)``, computed on first use.

    The table is emptied when it holds ``limit`` entries, so a worker's memory
    stays bounded however many different keys its tasks meet; only speed, never
    a value, depends on that.
    """

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
