"""Join and union helpers that handle large dimensions and heavy skew, such as one key in a third of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from starkpi.session import get_parallelism

# Hot keys are detected from a sample. This affects only partitioning, never the result.
MAX_HOT_KEYS = 256
SAMPLE_FRACTION = 0.01

_BYTES_PER_NARROW_ROW = 64
_SALT_COLUMN = "_salt"
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, list[str]]] = WeakKeyDictionary()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled in the session of `df`."""
    return _get_broadcast_threshold(df) >= 0


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, which is far too high when statistics are unavailable."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `max_rows` rows, if it fits the session's threshold.

    Intended for checkpointed DataFrames, whose size Spark does not know.
    """
    return (
        broadcast(df)
        if max_rows * _BYTES_PER_NARROW_ROW <= _get_broadcast_threshold(df)
        else df
    )


def join_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to each table in `dimensions`, a mapping from join key to dimension.

    Dimensions within the broadcast threshold are broadcast. Larger ones use a shuffle join, with hot
    keys and null keys salted across all partitions. `how` is 'left' to keep unmatched rows, or 'inner'
    to drop them. Hot keys are detected from a sample of `df`; if `df` is expensive to compute, pass a
    cheaper table with a similar key distribution as `like`. Hot keys are cached, so each table is
    sampled only once per join key.

    To keep shuffled rows narrow, large dimensions are joined from smallest to largest, followed by the
    broadcast ones. Inner joins apply the broadcast dimensions first, since they can drop rows.
    """
    columns = df.columns + [
        c for key, dim_df in dimensions.items() for c in dim_df.columns if c != key
    ]
    shuffle_keys = [
        key for key, dim_df in dimensions.items() if not fits_broadcast(dim_df)
    ]
    sample_source_df = df if like is None else like
    hot_keys = _hot_key_cache.setdefault(sample_source_df, {})
    if uncached_keys := [key for key in shuffle_keys if key not in hot_keys]:
        hot_keys.update(_find_hot_keys(sample_source_df, uncached_keys))
    broadcast_keys = [key for key in dimensions if key not in shuffle_keys]
    shuffle_keys.sort(key=lambda key: estimate_size_bytes(dimensions[key]))
    for key in (
        [*shuffle_keys, *broadcast_keys]
        if how == "left"
        else [*broadcast_keys, *shuffle_keys]
    ):
        if key in broadcast_keys:
            df = df.join(broadcast(dimensions[key]), key, how)
        else:
            df = _salted_join(df, dimensions[key], key, hot_keys[key], how)
    return df.select(*columns)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list[str]]:
    """Return the most frequent values of the key columns as strings, using one pass over a sample."""
    key_values = posexplode(array(*[col(key).cast("string") for key in keys])).alias(
        "position", "value"
    )
    counts_df = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(key_values)
        .groupBy("position", "value")
        .count()
    )
    repeated_df = counts_df.filter(col("value").isNotNull() & (col("count") > 1))
    top_rows = (
        repeated_df.orderBy(desc("count")).limit(MAX_HOT_KEYS * len(keys)).collect()
    )
    return {
        key: [row.value for row in top_rows if row.position == position]
        for position, key in enumerate(keys)
    }


def _salted_join(
    df: DataFrame, dim_df: DataFrame, key: str, hot_keys: list[str], how: str
) -> DataFrame:
    num_salts = get_parallelism(df.sparkSession)
    is_hot = col(key).isNull() | col(key).cast("string").isin(hot_keys)
    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
    hashable_cols = [
        df[f"`{name}`"]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_salts))
    salted_df = df.withColumn(_SALT_COLUMN, when(is_hot, salt).otherwise(0))
    replicated_df = dim_df.withColumn(
        _SALT_COLUMN,
        explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def cross_join_within(
    left: DataFrame, right: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Cross join the rows of `left` and `right` that have equal, non-null `within` columns.

    Use this only when the result needs every combination. Both sides are hashed into blocks, and each pair of
    blocks is an equi-join key, so the work is spread over all tasks and neither side has to be small.
    """
    num_partitions = get_parallelism(left.sparkSession)
    num_blocks = math.isqrt(num_partitions) + 1
    block_cols = ["_left_block", "_right_block"]

    def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(hash_col, pmod(F.hash(*df.columns), lit(num_blocks)))
        df = df.withColumn(replica_col, explode(sequence(lit(0), lit(num_blocks - 1))))
        return df.repartition(num_partitions, *within, *block_cols)

    return (
        assign_blocks(left, *block_cols)
        .join(assign_blocks(right, *reversed(block_cols)), [*within, *block_cols])
        .drop(*block_cols)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
