"""What Python workers remember between tasks: one operator's words at a time.

Spark keeps its Python workers, so whatever an operator remembers there would stay
while the next one runs, and add up over a pipeline.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa

_remembered: dict[str, Callable[[], object]] = {}


def remember(owner: str, forget: Callable[[], object]) -> None:
    """Say that ``owner`` keeps something in this worker until ``forget`` is called; all others' is forgotten now."""
    others = [o for o in _remembered if o != owner]
    for other in others:
        _remembered.pop(other)()
    if others:
        gc.collect()
        pa.default_memory_pool().release_unused()
    _remembered[owner] = forget
