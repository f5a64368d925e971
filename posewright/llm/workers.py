"""State cached in a Python worker across tasks.

Spark reuses its workers for every stage of an application. Without eviction, a worker would hold the caches of every
operator it has run, and the C allocator would retain the memory used by their largest batches.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import cache

import pyarrow as pa

_state_cache: dict[str, object] = {}


def get_or_create_state[State](
    key: str, factory: Callable[[], State] = lambda: None
) -> State:
    """Return the cached state for ``key``. On a miss, evict the previous state before calling ``factory``."""
    if key not in _state_cache:
        _state_cache.clear()
        _state_cache[key] = factory()
        pa.default_memory_pool().release_unused()
        _load_malloc_trim()(ctypes.c_size_t(0))
    return _state_cache[key]


@cache
def _load_malloc_trim() -> Callable[[ctypes.c_size_t], int]:
    """Load ``malloc_trim``, which returns freed memory to the OS. Only glibc needs it, so fall back to a no-op."""
    try:
        return ctypes.CDLL("libc.so.6").malloc_trim
    except (AttributeError, OSError):
        return lambda pad: 0
