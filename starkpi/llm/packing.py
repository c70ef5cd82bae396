"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, 2011).
Only token counts are shuffled, never texts. Pieces are hash-partitioned into shards of bounded size, each
a representative sample of the corpus, and the shards are packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from starkpi.llm.storage import store
from starkpi.workspace import distribute_package

# Training cost of one sequence, in tokens: fixed overhead + token count + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 131_072
    for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_SCHEMA = "doc_id long, piece long, token_start long, n_tokens long"
_PLACEMENT_COLUMNS = ["sequence_id", "sequence_offset", "sequence_tokens", "capacity"]
_SHARD_SHIFT = 24


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Assign documents in `token_counts` (`doc_id`, `n_tokens`) to sequences whose lengths are the keys of `costs`.

    Only documents above the maximum length are split, into pieces of that length plus a remainder. Returns one
    row per document `piece`: the `n_tokens` tokens starting at `token_start` are placed at `sequence_offset` in
    sequence `sequence_id`, which holds `sequence_tokens` in total and is padded to `capacity`.

    A null, zero or negative count yields one row with zero tokens and no sequence. Length ties are broken by
    `doc_id` and duplicate rows are each packed, so the result does not depend on the input partitioning.
    """
    if (
        not costs
        or min(costs) < 1
        or not 0 < pieces_per_shard <= 1 << (_SHARD_SHIFT - 2)
    ):
        raise ValueError(
            "sequence lengths and the shard size must be positive, and a shard at most four million"
        )
    costs, pieces = dict(costs), store(_split_into_pieces(token_counts, max(costs)))
    num_shards = max(1, math.ceil(pieces.rows / pieces_per_shard))
    sharded = pieces.frame.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece", "copy"), lit(num_shards))
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        sizes = shard["n_tokens"].to_pylist()
        placements = np.zeros((len(_PLACEMENT_COLUMNS), len(sizes)), np.int64)
        for bin_index, sequence in enumerate(
            pack_best_fit([size for size in sizes if size], costs)
        ):
            offset = 0
            for item in sequence.items:
                placements[:, item] = (
                    key[0].as_py() << _SHARD_SHIFT | bin_index,
                    offset,
                    sequence.used,
                    sequence.capacity,
                )
                offset += sizes[item]
        for name, values in zip(_PLACEMENT_COLUMNS, placements):
            shard = shard.append_column(name, pa.array(values, mask=np.equal(sizes, 0)))
        return shard.drop_columns(["shard", "copy"])

    distribute_package(token_counts.sparkSession)
    return sharded.groupBy("shard").applyInArrow(
        pack_shard,
        ", ".join([_PIECE_SCHEMA, *[f"{c} long" for c in _PLACEMENT_COLUMNS]]),
    )


def _split_into_pieces(token_counts: DataFrame, max_length: int) -> DataFrame:
    """Split documents at `max_length` tokens. Duplicate rows are numbered in `copy` to avoid shard skew."""
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    documents = token_counts.groupBy(
        col("doc_id").cast("long").alias("doc_id"), total_tokens
    ).count()
    copies = documents.withColumn("copy", explode(F.sequence(lit(1), "count")))
    starts = F.sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    return copies.select("*", posexplode(starts).alias("piece", "token_start")).select(
        "doc_id",
        col("piece").cast("long"),
        "token_start",
        least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
        "copy",
    )


@dataclass
class Bin:
    capacity: int
    used: int = 0
    items: list[int] = field(default_factory=list)


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack item indices into bins. `sizes` must be positive and sorted in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none fits, a new
    bin is opened with the capacity that has the lowest cost per token it could still hold. Finally, each bin
    is resized to the cheapest capacity that fits its contents.
    """
    bins: list[Bin] = []
    free_space: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)

    def unit_cost(capacity: int, size: int) -> float:
        fits_another_item = capacity - size >= sizes[-1]
        return costs[capacity] / (
            min(capacity, remaining_tokens) if fits_another_item else size
        )

    for item, size in enumerate(sizes):
        best_fit = bisect_left(free_space, (size, 0))
        if best_fit < len(free_space):
            bin_index = free_space.pop(best_fit)[1]
        else:
            bin_index = len(bins)
            bins.append(
                Bin(
                    min(
                        (unit_cost(capacity, size), capacity)
                        for capacity in costs
                        if capacity >= size
                    )[1]
                )
            )
        target_bin = bins[bin_index]
        target_bin.items.append(item)
        target_bin.used += size
        remaining_tokens -= size
        insort(free_space, (target_bin.capacity - target_bin.used, bin_index))
    for packed_bin in bins:
        packed_bin.capacity = min(
            (cost, capacity)
            for capacity, cost in costs.items()
            if capacity >= packed_bin.used
        )[1]
    return bins
