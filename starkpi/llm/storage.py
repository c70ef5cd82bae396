"""Materialized intermediate tables with size statistics, collected on write and used to choose join strategies.

Intended for models and narrow ID lists. Tables that contain document text are joined with
`operators.joins.join_dimensions`, which uses the session's broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starkpi.operators.joins import is_broadcast_enabled, join_dimensions
from starkpi.operators.materialize import stage
from starkpi.operators.membership import rows_with_keys

# Maximum uncompressed broadcast size. Higher than Spark's default because the other join side is a whole corpus.
BROADCAST_BYTES = 32 << 20

_SLOT_BYTES = 8
_ROW_BYTES = 32


@dataclass(frozen=True)
class StoredTable:
    """A table materialized in the shared directory, with its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES and is_broadcast_enabled(self.frame)

    @property
    def side(self) -> DataFrame:
        """The DataFrame to use in a join on a non-skewed key: broadcast if small, otherwise shuffled."""
        return broadcast(self.frame) if self.is_small else self.frame

    def attach_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join this table to `df` on a possibly skewed `key`: broadcast if small, otherwise salt the hot keys."""
        return (
            df.join(self.side, key, how)
            if self.is_small
            else join_dimensions(df, {key: self.frame}, how)
        )

    def select_from(self, df: DataFrame, key: str) -> DataFrame:
        """Semi-join `df` with this table on `key`. If this table is large, a Bloom filter reduces the shuffle."""
        return (
            df.join(self.side, key, "left_semi")
            if self.is_small
            else rows_with_keys(df, self.frame, key)
        )

    def exclude_from(self, df: DataFrame, key: str) -> DataFrame:
        """Anti-join `df` with this table on `key`, leaving the columns of `df` unchanged."""
        keys = self.side.select(key).alias("excluded")
        return df.alias("rows").join(
            keys, col(f"rows.{key}") == col(f"excluded.{key}"), "left_anti"
        )


def store(df: DataFrame) -> StoredTable:
    """Eagerly materialize `df` in the shared directory, collecting its row count and size during the write."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(_ROW_BYTES),
    )
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("size")
        )
    )
    return StoredTable(staged_df, observation.get["rows"], observation.get["size"] or 0)


def hash_sample(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Sample about `num_rows` rows (all, if there are no more) by hashing `key`, independent of partitioning."""
    return df.filter(pmod(xxhash64(key), lit(max(df.count(), 1))) < num_rows)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    return slot_bytes
