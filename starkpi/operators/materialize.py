"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation

from starkpi.sources.files import resolve
from starkpi.workspace import new_shared_path, get_shared_folder

_StagedPaths = list[tuple[JavaObject, JavaObject]]
_scoped_staged_paths: ContextVar[_StagedPaths | None] = ContextVar(
    "staged_in_block", default=None
)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Compute `df` now and truncate its lineage, so that every later use reads the same partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and return a DataFrame that reads it.

    This costs more than `checkpoint_eagerly`, but later reads benefit from column pruning, and Spark knows
    the table's actual size when it decides whether to broadcast it. The table is deleted at the end of the
    enclosing `scratch_tables` block, or otherwise when the application exits.
    """
    return _write(df, _scoped_staged_paths.get())


def stage_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` and compute the aggregates in `measures` during the write, avoiding a second scan."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
    )
    return staged_df, observation.get


def stage_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df`, then immediately delete any intermediate tables it staged."""
    outer_paths = _scoped_staged_paths.get()
    with scratch_tables():
        return _write(build_df(), outer_paths)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete the tables staged within the block on exit. Write or collect any results inside the block."""
    staged_paths: _StagedPaths = []
    token = _scoped_staged_paths.set(staged_paths)
    try:
        yield
    finally:
        _scoped_staged_paths.reset(token)
        for file_system, hadoop_path in staged_paths:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _write(df: DataFrame, staged_paths: _StagedPaths | None) -> DataFrame:
    spark = df.sparkSession
    path = new_shared_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    file_system, hadoop_path = resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if staged_paths is not None:
        staged_paths.append((file_system, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)
