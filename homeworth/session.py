"""SparkSession setup, size limits used by operators, and concurrent job submission."""

from __future__ import annotations

import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS = "spark.homeworth.taskRows"
BROADCAST_ROWS = "spark.homeworth.broadcastRows"
BROADCAST_BYTES = "spark.homeworth.broadcastBytes"
CONCURRENT_JOBS = "spark.homeworth.concurrentJobs"
FIT_PARTITIONS = "spark.homeworth.fitPartitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SCHEDULER_POOL = "spark.scheduler.pool"

# Overridden by anything set with ``spark-submit --conf`` or in the cluster defaults.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The streaming queries keep state for every key seen, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TASKS_PER_CORE = 4
# Below this size, task launch overhead exceeds the cost of processing the rows.
_MIN_ROWS_PER_TASK = 25_000

Result = TypeVar("Result")

_slots = cache(threading.Semaphore)
_slots_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("homeworth").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or {})}
    for key in defaults.keys() - configured_keys:
        spark.conf.set(key, defaults[key])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group that a single task may process; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def max_in_memory_rows(spark: SparkSession) -> int:
    """Return the maximum rows a task may hold in memory: a quarter of the limit for tasks that can spill."""
    return max(max_task_rows(spark) // 4, 1)


def balanced_task_rows(spark: SparkSession, rows: float, limit: int) -> int:
    """Return a per-task row count that balances ``rows`` across cores to avoid stragglers, capped at ``limit``."""
    rows_per_task = int(rows) // (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(max(rows_per_task, _MIN_ROWS_PER_TASK), limit)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum data size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(128 << 20)))


def max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of independent Spark jobs, such as model fits, to submit concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS, "8"))


def fit_partitions(spark: SparkSession) -> int:
    """Return the partition count for fitting on a medium-sized table. Results of seeded fits depend on it."""
    return int(spark.conf.get(FIT_PARTITIONS, "8"))


class _Pickled:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: object):
        self._data = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._data,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, like a task closure, so executors do not need this package."""
    return spark.sparkContext.broadcast(_Pickled(value))


def get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore that caps fits at ``max_concurrent_jobs``, bounding memory even with nested thread pools."""
    with _slots_lock:
        return _slots(max_concurrent_jobs(spark))


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Submit this thread's jobs to a dedicated pool so the fair scheduler does not queue them behind other jobs."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(SCHEDULER_POOL)
    sc.setLocalProperty(SCHEDULER_POOL, name)
    try:
        yield
    finally:
        sc.setLocalProperty(SCHEDULER_POOL, previous_pool)


@contextmanager
def job_queue(spark: SparkSession) -> Iterator[Callable[..., list]]:
    """Yield a thread-safe, ``map``-like function backed by a shared FIFO thread pool.

    All of one caller's tasks start before any of the next caller's, so callers finish one after another.
    """
    submit_lock = threading.Lock()

    def map_fifo(func: Callable[..., Result], *iterables: Iterable) -> list[Result]:
        # Each call gets its own copy of the context variables, the job group and the scheduler properties.
        calls = [
            (inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables, strict=True)
        ]
        with submit_lock:
            futures = [executor.submit(copy_context().run, *call) for call in calls]
        try:
            return [future.result() for future in futures]
        finally:
            wait([future for future in futures if not future.cancel()])

    with ThreadPoolExecutor(max_concurrent_jobs(spark)) as executor:
        yield map_fifo


def map_concurrently(
    spark: SparkSession, func: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Map ``func`` over ``iterables`` in a thread pool so that the resulting Spark jobs run concurrently."""
    with job_queue(spark) as map_fifo:
        return map_fifo(func, *iterables)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
