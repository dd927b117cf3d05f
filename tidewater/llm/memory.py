"""What Python workers keep between batches and tasks: results already made, within bounds.

Workers serve one task after another, also those of later jobs.  What an operator has
built there is given up when another one starts or when no task comes for :data:`IDLE`
seconds, or it would stand beside what later jobs need.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

#: Seconds between two tasks of one job that a worker keeps its results.
IDLE = 1.0

_held: dict[str, dict] = {}
_release: list[threading.Timer] = []


@contextmanager
def task() -> Iterator[None]:
    """Keep results while a task runs and shortly after."""
    while _release:
        _release.pop().cancel()
    try:
        yield
    finally:
        timer = threading.Timer(IDLE, _held.clear)
        timer.daemon = True
        _release.append(timer)
        timer.start()


def held(operator: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once per worker while ``operator`` is the one in use there."""
    if operator not in _held:
        _held.clear()
        _held[operator] = {}
    kept = _held[operator]
    if key not in kept:
        kept[key] = make()
    return kept[key]


class Remembered(dict):
    """Results of ``make`` by key: the latest ``limit`` at least, and twice as many at most."""

    def __init__(self, make: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
