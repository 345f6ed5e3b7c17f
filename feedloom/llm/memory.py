"""What a Python worker remembers between tasks.

Spark gives the tasks of all stages to the same few workers. What a stage remembers to save
work would stay in each of them when the next stage comes, so all share one place: what is
remembered for one purpose goes when another purpose comes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_held: dict[Hashable, object] = {}


def remember[T](purpose: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gave when this purpose came last, unless another has come since."""
    if purpose not in _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
        _held[purpose] = make()
    return _held[purpose]
