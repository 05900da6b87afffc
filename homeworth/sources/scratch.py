"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing an intermediate result truncates its lineage, survives executor loss, and gives the optimiser
accurate size statistics and column pruning for downstream steps.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from homeworth.session import is_local
from homeworth.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_made_here: set[str] = set()
_temporary_paths: ContextVar[set[str] | None] = ContextVar(
    "temporary_scratch", default=None
)
_lean_mode: ContextVar[bool] = ContextVar("lean_scratch", default=False)
# Faster writes leave too few shuffle files to justify a garbage collection.
_SLOW_WRITE_SECONDS = 2


@dataclass(frozen=True)
class StagedTable:
    """A materialized table with its row count and requested aggregates."""

    table: DataFrame
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)
    path: str | None = None

    def discard(self) -> None:
        """Delete the table's files. Loops call this after writing the next iteration, so at most two are on disk."""
        delete_scratch_path(self.table.sparkSession, self.path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homeworth-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset. Spark ML needs it to truncate lineage during long fits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory and register it for cleanup."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/homeworth-{purpose}-{uuid.uuid4().hex}"
    _made_here.add(path)
    if (scope_paths := _temporary_paths.get()) is not None:
        scope_paths.add(path)
    return path


def _delete_path(spark: SparkSession, path: str) -> None:
    _made_here.remove(path)
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def delete_scratch_path(spark: SparkSession, path: str | None) -> None:
    """Delete a directory if this process created it with ``new_scratch_path``. Other paths are ignored."""
    if path in _made_here:
        _delete_path(spark, path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all scratch directories created by this process, invalidating any DataFrames that read them."""
    for path in list(_made_here):
        _delete_path(spark, path)


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[StagedTable], StagedTable]]:
    """On exit, delete scratch directories created in the block, except for tables passed to the yielded function.

    The scope includes work started with ``map_concurrently``, but not directories created by unrelated threads.
    """
    parent_paths = _temporary_paths.get()
    scope_paths = set()

    def retain(staged: StagedTable) -> StagedTable:
        scope_paths.remove(staged.path)
        if parent_paths is not None:
            parent_paths.add(staged.path)
        return staged

    token = _temporary_paths.set(scope_paths)
    try:
        yield retain
    finally:
        _temporary_paths.reset(token)
        for path in scope_paths & _made_here:
            _delete_path(spark, path)


@contextmanager
def lean_scratch() -> Iterator[None]:
    """Reduce disk usage within the block by compressing tables with zstd and freeing shuffle files after writes.

    The session configuration is unchanged, so other work in the same session is not affected.
    """
    token = _lean_mode.set(True)
    try:
        yield
    finally:
        _lean_mode.reset(token)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd" if _lean_mode.get() else None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame backed by the written files."""
    return (
        stage(df).table
        if _lean_mode.get()
        else _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))
    )


def stage(df: DataFrame, **measures: Column) -> StagedTable:
    """Materialize ``df``, then compute the row count and the given aggregates from the stored table.

    ``Observation`` would avoid the extra scan, but in Spark 4.1 using it makes the session unserialisable, which
    breaks every Spark ML model that has a training summary.
    """
    path = new_scratch_path(df.sparkSession, "table")
    start_time = time.monotonic()
    staged_df = _write_and_reload(df, path)
    row_count, *measure_values = staged_df.agg(
        count("*"), *measures.values()
    ).collect()[0]
    if _lean_mode.get() and time.monotonic() - start_time > _SLOW_WRITE_SECONDS:
        # Spark deletes shuffle files once garbage collection finds the shuffle unreferenced. The write's shuffles
        # only become unreferenced after another query has run, such as the count above.
        df.sparkSession._jvm.System.gc()
    return StagedTable(staged_df, row_count, dict(zip(measures, measure_values)), path)
