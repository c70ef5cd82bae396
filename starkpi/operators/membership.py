"""Semi-joins and anti-joins of a large table against many keys, without shuffling the whole table.

A day's changed keys are often too many to broadcast, yet match only a tiny fraction of the sales. A Bloom
filter of the keys has a bounded size, so it can be broadcast regardless of the key count. Only rows that pass
it reach the exact join. A saturated filter yields more false positives, which costs time but never changes
the result. Sessions with broadcast joins disabled fall back to a plain join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starkpi.functions.bitsets import singleton_bitset
from starkpi.operators.joins import is_broadcast_enabled, fits_broadcast
from starkpi.operators.materialize import stage

# The Bloom filter is a table with one block of 64-bit words per row; a key sets one bit in each word of its block.
# Broadcasting this many words takes about 20 MB, including the hash table.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyFilter:
    """The count, bounds and optional Bloom filter of a key set, reusable across several scans of a table.

    When passed as `sieve` with a Bloom filter, `rows_with_keys` and `split_anti_join` treat every row that passes
    it as a match. Their results remain complementary, but both skip the exact join, so the caller must handle
    false positives.
    """

    count: int
    bounds: tuple[Any, Any]
    bloom: DataFrame | None

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        key: str,
        count: int,
        bounds: tuple[Any, Any],
        compact: bool = False,
    ) -> KeyFilter:
        """Build a key filter. `compact` saves memory by using a Bloom filter even if the keys could be broadcast."""
        use_bloom = (
            is_broadcast_enabled(keys)
            if compact
            else _should_use_bloom_filter(keys.select(key))
        )
        return cls(
            count,
            bounds,
            stage(_build_bloom_filter(keys, key, count)) if use_bloom else None,
        )

    @property
    def is_exact(self) -> bool:
        return self.bloom is None


def rows_with_keys(
    rows: DataFrame, keys: DataFrame, key: str, sieve: KeyFilter | None = None
) -> DataFrame:
    """Return the `rows` whose `key` is in `keys`, which is read several times and should be materialized."""
    keys = keys.select(key)
    num_keys, *bounds = (
        (sieve.count, *sieve.bounds)
        if sieve
        else keys.agg(F.count(key), F.min(key), F.max(key)).first()
    )
    # Literal bounds are pushed down to the scan, which can then skip files outside the key range.
    rows = rows.filter(col(key).between(*bounds))
    if sieve and not sieve.is_exact:
        return _split_by_bloom_filter(rows, keys, key, num_keys, sieve)[0]
    if _should_use_bloom_filter(keys):
        rows = _split_by_bloom_filter(rows, keys, key, num_keys)[0]
    return rows.join(keys, key, "left_semi").select(*rows.columns)


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is not in `keys`, which is read several times and should be materialized."""
    unshuffled_df, shuffled_df = split_anti_join(rows, keys, key)
    return unshuffled_df.unionByName(shuffled_df)


def split_anti_join(
    rows: DataFrame, keys: DataFrame, key: str, sieve: KeyFilter | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `rows_without_keys` as two DataFrames: the unshuffled rows and the shuffled rows."""
    keys = keys.select(key)
    if sieve and not sieve.is_exact:
        return _split_by_bloom_filter(rows, keys, key, sieve.count, sieve)[
            1
        ], rows.limit(0)
    if not _should_use_bloom_filter(keys):
        unmatched_df = rows.join(keys, key, "left_anti").select(*rows.columns)
        return (
            (unmatched_df, rows.limit(0))
            if fits_broadcast(keys)
            else (rows.limit(0), unmatched_df)
        )
    candidates_df, non_candidates_df = _split_by_bloom_filter(
        rows, keys, key, keys.count()
    )
    return non_candidates_df, candidates_df.join(keys, key, "left_anti").select(
        *rows.columns
    )


def _should_use_bloom_filter(keys: DataFrame) -> bool:
    return is_broadcast_enabled(keys) and not fits_broadcast(keys)


def _bloom_block_and_bits(
    key_hash: Column, num_keys: int
) -> tuple[Column, dict[str, Column]]:
    """Return the block index and per-word bit masks of `key_hash` in a Bloom filter sized for `num_keys` keys."""
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    block = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % math.ceil(
        num_words / _BITS_PER_KEY
    )
    return block, {
        f"_word{n}": singleton_bitset(shiftright(key_hash, 6 * n).bitwiseAND(63))
        for n in range(_BITS_PER_KEY)
    }


def _build_bloom_filter(keys: DataFrame, key: str, num_keys: int) -> DataFrame:
    block, bits = _bloom_block_and_bits(xxhash64(key), num_keys)
    return keys.groupBy(block.alias("_block")).agg(
        *[bit_or(bit).alias(word) for word, bit in bits.items()]
    )


def _split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    num_keys: int,
    sieve: KeyFilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `keys` and those whose key is definitely not."""
    block, bits = _bloom_block_and_bits(col("_hash"), num_keys)
    bloom_df = sieve.bloom if sieve else _build_bloom_filter(keys, key, num_keys)
    hashed_df = rows.withColumn("_hash", xxhash64(key)).withColumn("_block", block)
    probed_df = hashed_df.join(broadcast(bloom_df), "_block", "left")
    might_contain = reduce(
        and_, [col(word).bitwiseAND(bit) != 0 for word, bit in bits.items()]
    )
    if sieve:
        might_contain &= col(key).between(*sieve.bounds)
    is_candidate = might_contain.eqNullSafe(True)
    return probed_df.filter(is_candidate).select(*rows.columns), probed_df.filter(
        ~is_candidate
    ).select(*rows.columns)
