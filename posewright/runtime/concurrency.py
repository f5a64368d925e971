"""Runs independent Spark jobs concurrently to keep the cluster busy during each job's serial phases."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Driver memory budget shared by all running model fits, in MB. Defaults to half of the driver's JVM heap.
FIT_MEMORY_SETTING = "spark.posewright.fitMemoryMb"


def together[Item, Result](
    spark: SparkSession,
    run: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Apply ``run`` to the items concurrently (one thread per core by default) and return results in input order.

    Jobs inherit the caller's job group and tags. The first error or interrupt cancels the other Spark jobs
    and any pending items, and is then re-raised.
    """
    sc = spark.sparkContext
    tag = f"posewright-{uuid.uuid4().hex}"

    def run_with_tag(item: Item) -> Result:
        sc.addJobTag(tag)
        return run(item)

    with ThreadPoolExecutor(at_once or max(2, sc.defaultParallelism)) as pool:
        # Wrap per item: threads that share one copy of Spark's local properties interfere with each other.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            running = [future for future in futures if not future.cancel()]
            # Cancel repeatedly: a single cancellation would miss a thread that is between two Spark jobs.
            while running:
                sc.cancelJobsWithTag(tag)
                running = wait(running, timeout=0.02).not_done
            raise
        return [future.result() for future in futures]


def get_fit_memory_bytes(spark: SparkSession) -> int:
    """Return the ``FIT_MEMORY_SETTING`` budget in bytes."""
    if megabytes := spark.conf.get(FIT_MEMORY_SETTING, None):
        return int(megabytes) << 20
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2


class ResourceBudget:
    """A weighted semaphore that serves requests one at a time. A request above capacity waits for exclusive access."""

    def __init__(self):
        self._turn = threading.Lock()
        self._changed = threading.Condition()
        self._used = 0

    @contextmanager
    def claim(self, amount: int, capacity: int) -> Iterator[None]:
        with self._turn, self._changed:
            self._changed.wait_for(
                lambda: not self._used or self._used + amount <= capacity
            )
            self._used += amount
        try:
            yield
        finally:
            with self._changed:
                self._used -= amount
                self._changed.notify_all()


_TASKS = ResourceBudget()
_MEMORY = ResourceBudget()


@contextmanager
def room_to_fit(spark: SparkSession, tasks: int, memory_bytes: int) -> Iterator[None]:
    """Block until a fit can reserve cores for its ``tasks`` and memory from the ``get_fit_memory_bytes`` budget.

    Cores are oversubscribed 2x because they sit idle while a fit computes its next step on the driver.
    """
    cores = spark.sparkContext.defaultParallelism
    with (
        _TASKS.claim(min(tasks, cores), 2 * cores),
        _MEMORY.claim(memory_bytes, get_fit_memory_bytes(spark)),
    ):
        yield


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> list[list[Item]]:
    """Split ``items``, in order, into batches totalling at most ``max_size``. An oversized item gets its own batch."""
    batches, batch_size = [], 0
    for item in items:
        if not batches or batch_size + size_fn(item) > max_size:
            batches.append([])
            batch_size = 0
        batches[-1].append(item)
        batch_size += size_fn(item)
    return batches
