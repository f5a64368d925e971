"""Limits NumPy's BLAS threads so they do not compete with Spark for driver cores.

OpenBLAS starts one thread per core, and these threads busy-wait on each other. Alongside running tasks or other fits,
this makes an eigendecomposition many times slower than on a single thread. Spark already limits threads on its workers.
"""

from __future__ import annotations

import ctypes
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np

_lock = threading.Lock()
_previous_thread_counts: list[int] = []


@contextmanager
def single_threaded_blas() -> Iterator[None]:
    """Limit BLAS to one thread process-wide until the last caller exits the context. No-op without OpenBLAS."""
    with _lock:
        _previous_thread_counts.append(_thread_setter()(1))
    try:
        yield
    finally:
        with _lock:
            _thread_setter()(_previous_thread_counts.pop())


@cache
def _thread_setter() -> Callable[[int], int]:
    """Return a function that sets the OpenBLAS thread count and returns the previous count."""
    try:
        return ctypes.CDLL(
            np.linalg._umath_linalg.__file__
        ).openblas_set_num_threads_local
    except (AttributeError, OSError):
        return lambda num_threads: num_threads
