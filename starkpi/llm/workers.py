"""Helpers for running this package's NumPy code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkpi.workspace import distribute_package


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    byte_limit: tuple[str, int] | None = None,
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch of `df`.

    `batch_fn` returns the columns of `schema` as lists, NumPy arrays or Arrow arrays. `byte_limit` is an optional
    (column name, bytes) pair that sets the approximate maximum size of that column per batch.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            rebatch_by_bytes(batches, *byte_limit)
            if byte_limit
            else filter(len, batches)
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        # Python workers are reused, so release Arrow memory that the next task may need for NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty batches with at most `max_bytes` of `column`, excluding each one's first row."""
    for batch in filter(len, batches):
        batch_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(batch)]
        ):
            yield batch[start:end]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def signed_digest(content: bytes | np.ndarray, seed: int = 0) -> int:
    """Return a signed 64-bit digest that fits Spark's `LongType`."""
    return xxhash.xxh3_64_intdigest(content, seed) - (1 << 63)
