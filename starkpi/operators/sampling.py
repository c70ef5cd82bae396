"""Weighting and deterministic random sampling.

Random values are derived by hashing the seed and the row key, so they do not depend on input order or
partitioning and are stable across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starkpi.functions.numbers import ratio
from starkpi.operators.ordering import with_running_totals
from starkpi.session import get_parallelism

# Weights are scaled to integers totalling at most about this value, so sums are exact in any order.
_RANDOM_RESOLUTION = 2**52
# Maximum number of buckets a row is exploded into in a single step.
_BUCKETS_PER_CHUNK = 4096


def uniform(seed: int, salt: str, *key_cols: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) per key. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *key_cols), 11) / float(
        2**53
    )


def lookup_factor(
    label: Column, factors: Mapping[Any, Any], default: Any = 0
) -> Column:
    """Look up `label` in `factors`, falling back to `default`."""
    return coalesce(
        *[when(label == key, lit(factor)) for key, factor in factors.items()],
        lit(default),
    )


def with_weights(df: DataFrame, factor: Column) -> DataFrame:
    """Add each row's `factor` and its normalised weight (`peso`), which is null if the factors sum to zero."""
    total = df.agg(F.sum(factor)).scalar()
    return df.withColumns(
        {"factor": factor.cast("double"), "peso": ratio(factor, total)}
    )


def weighted_choice(draw: Column, weights: Mapping[Any, float]) -> Column:
    """Map a uniform `draw` to a key of `weights`, with probability proportional to its weight."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) == 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    bounds = list(accumulate(weights.values()))
    return coalesce(
        *[
            when(draw < bound / bounds[-1], lit(value))
            for value, bound in zip(weights, bounds)
        ]
    )


def assign_category(
    df: DataFrame,
    key: str,
    output_col: str,
    weights: Mapping[Any, Any],
    seed: int,
    given: str | None = None,
) -> DataFrame:
    """Add `output_col` with a category sampled from `weights` for each `key`.

    If `given` is set, `weights` maps each value of that column to a distribution. Unmapped values yield null.
    """
    draw = uniform(seed, output_col, col(key))
    if given is None:
        return df.withColumn(output_col, weighted_choice(draw, weights))
    cases = [
        when(col(given) == value, weighted_choice(draw, distribution))
        for value, distribution in weights.items()
    ]
    return df.withColumn(output_col, coalesce(*cases))


def weighted_sample(
    df: DataFrame, key: str, weight: Column, n: int, seed: int
) -> DataFrame:
    """Sample `n` rows with replacement, in proportion to `weight`, numbered from 1 in `nro`.

    Rows are ordered by their unique `key` and assigned consecutive cumulative-weight intervals. Each draw
    is a random point in the total range. The range is split into as many buckets as there are rows, so
    points are matched to intervals with an equi-join on the bucket. Points are uniformly distributed,
    which avoids hot buckets even when the weights are skewed.
    """
    eligible = df.withColumn("_weight", weight.cast("double")).filter(
        col("_weight") > 0
    )
    row_count, max_weight = eligible.agg(count("*"), F.max("_weight")).first()
    if not row_count:
        return df.limit(0).select(lit(0).cast("bigint").alias("nro"), "*")

    max_length = _RANDOM_RESOLUTION // row_count
    quantised = eligible.withColumn(
        "_ticks", ceil(col("_weight") / max_weight * max_length)
    )
    total = quantised.agg(F.sum("_ticks")).first()[0]
    bucket_width = -(-total // row_count)
    intervals = with_running_totals(quantised, [key], {"_end": col("_ticks")})
    intervals = intervals.withColumn("_start", col("_end") - col("_ticks"))

    point = least(
        floor(uniform(seed, f"sample by {key}", col("id")) * total), lit(total - 1)
    )
    spark = df.sparkSession
    points = spark.range(1, n + 1, numPartitions=get_parallelism(spark))
    points = points.select(col("id").alias("nro"), point.alias("_point"))
    return (
        points.withColumn("_bucket", expr(f"_point div {bucket_width}"))
        .join(_explode_to_buckets(intervals, bucket_width, max_length), "_bucket")
        .filter((col("_start") <= col("_point")) & (col("_point") < col("_end")))
        .select("nro", *df.columns)
    )


def _explode_to_buckets(intervals: DataFrame, width: int, max_length: int) -> DataFrame:
    """Emit one row per interval and `_bucket` it overlaps. Very long intervals are chunked and repartitioned first."""
    spans = intervals.withColumns(
        {"_from": expr(f"_start div {width}"), "_to": expr(f"(_end - 1) div {width}")}
    )
    if max_length > width * _BUCKETS_PER_CHUNK:
        chunks = spans.withColumn(
            "_from", explode(sequence("_from", "_to", lit(_BUCKETS_PER_CHUNK)))
        )
        chunks = chunks.withColumn(
            "_to", least("_to", col("_from") + _BUCKETS_PER_CHUNK - 1)
        )
        spans = chunks.repartition(get_parallelism(chunks.sparkSession), "_from")
    return spans.withColumn("_bucket", explode(sequence("_from", "_to")))
