"""Results remembered by text, within a bound of bytes, for the life of a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memory(dict):
    """Calls ``compute`` once for each key and remembers the result.

    Entries take turns in two halves. When the newer half holds ``limit`` bytes
    of keys and values (by ``weigh``), it becomes the older one, whose entries
    live on only if they are asked for again. Frequent ones therefore stay.
    """

    def __init__(self, compute: Callable[[Any], Any], weigh: Callable[[Any, Any], int], limit: int = 96 << 20):
        super().__init__()
        self.compute, self.weigh, self.limit = compute, weigh, limit
        self.older: dict = {}
        self.held = 0

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.held += self.weigh(key, value)
        if self.held > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self[key] = value
        return value
