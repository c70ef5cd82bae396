"""Exact co-occurrence counts for item pairs that meet a minimum support.

Small baskets are exploded into pairs, at a bounded cost per item. Pairs from large baskets are never exploded.
Instead, items are hashed into groups, and one task per pair of groups accumulates a co-occurrence matrix over all
large baskets. It emits only the frequent pairs, each once. Items that occur in too few large baskets to be frequent
from those alone are excluded from the matrices, so the cost of a few huge baskets stays linear in their row count.
Those items' large baskets are looked up only for pairs that also co-occur in a small basket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.session import get_parallelism
from starkpi.workspace import distribute_package

# Maximum number of rows in a small basket.
BLOCK_SIZE = 64
# Approximate limits on items and large-basket rows per group. They bound a task's memory usage.
GROUP_ITEMS, GROUP_ROWS = 2048, 2_000_000

_DENSE_GROUP_SIZE = 1024


@dataclass(frozen=True)
class Baskets:
    """Staged baskets of items, split by basket size.

    Attributes:
        small: One row per small basket, with its sorted `items`.
        large: One row per large `basket` and `item`; None if there are no large baskets.
        dense_share: Baskets that fill more than this fraction of a matrix use batched matrix multiplication.
    """

    small: DataFrame
    large: DataFrame | None
    dense_share: float = 1 / 64

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        basket: Sequence[str],
        item: str,
        block_size: int = BLOCK_SIZE,
    ) -> Baskets:
        """Group `rows`, which must have no nulls, into baskets, deduplicating the items in each basket."""
        basket = list(basket)
        # Count by hash to keep rows narrow. A collision only causes a small basket to be treated as large.
        rows = rows.select(
            *basket, col(item).alias("item"), xxhash64(*basket).alias("_hash")
        )
        large_hashes_df = stage(
            rows.groupBy("_hash")
            .count()
            .filter(col("count") > block_size)
            .select("_hash")
        )
        large_df = None
        if not large_hashes_df.isEmpty():
            items_df = rows.join(large_hashes_df, "_hash", "left_semi").select(
                struct(*basket).alias("key"), "item"
            )
            items_df = stage(items_df.distinct())
            basket_ids_df = stage(
                items_df.select("key")
                .distinct()
                .withColumn("basket", monotonically_increasing_id())
            )
            large_df = stage(
                join_dimensions(items_df, {"key": basket_ids_df}).drop("key")
            )
            rows = rows.join(large_hashes_df, "_hash", "left_anti")
        # The remaining rows have no hot keys and gain little from partial aggregation, so shuffle them first.
        by_basket = rows.repartition("_hash").groupBy("_hash", *basket)
        small_df = by_basket.agg(sort_array(collect_set("item")).alias("items"))
        return cls(stage(small_df.select("items")), large_df)

    def total(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        baskets_df = self.small.select()
        if self.large is not None:
            baskets_df = baskets_df.union(
                self.large.select("basket").distinct().select()
            )
        return baskets_df.agg(count("*")).scalar()

    def item_counts(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        items_df = self.small.select(explode("items").alias("item"))
        if self.large is not None:
            items_df = items_df.union(self.large.select("item"))
        return items_df.groupBy("item").agg(count("*").alias("baskets"))

    def frequent_pairs(
        self,
        min_support: int,
        min_share: Decimal = Decimal(0),
        min_confidence: Decimal = Decimal(0),
    ) -> DataFrame:
        """Return the item pairs `a` < `b` that meet the support and confidence thresholds.

        A pair must co-occur in at least `min_support` baskets, `min_share` of each item's baskets, and
        `min_confidence` of either item's baskets. The result includes the basket counts for the pair
        (`together`) and for each item (`baskets_a`, `baskets_b`).
        """
        thresholds_df = self.item_counts().withColumns(
            {
                "needed": greatest(
                    ceil(col("baskets") * min_share), lit(max(min_support, 1))
                ).cast("bigint"),
                "confident": ceil(col("baskets") * min_confidence).cast("bigint"),
            }
        )
        pairs_df = (
            _explode_item_pairs(self.small)
            .groupBy("a", "b")
            .agg(count("*").alias("together"))
        )
        if self.large is not None:
            thresholds_df = stage(thresholds_df)
            pairs_df = _add_large_basket_counts(
                stage(pairs_df), self.large, thresholds_df, self.dense_share
            )

        pairs_df = pairs_df.filter(col("together") >= min_support)
        for side in "ab":
            pairs_df = pairs_df.join(
                thresholds_df.toDF(
                    side, *[f"{column}_{side}" for column in thresholds_df.columns[1:]]
                ),
                side,
            )
        is_frequent = col("together") >= greatest(
            "needed_a", "needed_b", least("confident_a", "confident_b")
        )
        return pairs_df.filter(is_frequent).select(
            "a", "b", "together", "baskets_a", "baskets_b"
        )


def _explode_item_pairs(baskets_df: DataFrame) -> DataFrame:
    exploded_df = baskets_df.filter(size("items") > 1).select(
        "items", posexplode("items").alias("position", "a")
    )
    return exploded_df.select(
        "a", explode(F.slice("items", col("position") + 2, size("items"))).alias("b")
    )


def _add_large_basket_counts(
    pairs_df: DataFrame,
    large_df: DataFrame,
    thresholds_df: DataFrame,
    dense_share: float,
) -> DataFrame:
    """Return total counts for a superset of the frequent pairs, given the small-basket counts in `pairs_df`."""
    item_counts_df = stage(large_df.groupBy("item").count().join(thresholds_df, "item"))
    frequent_items_df = stage(item_counts_df.filter(col("count") >= col("needed")))
    for side in "ab":
        pairs_df = pairs_df.join(
            frequent_items_df.select(
                col("item").alias(side), lit(True).alias(f"recurs_{side}")
            ),
            side,
            "left",
        )
    rare_item = when(col("recurs_a").isNull(), col("a")).when(
        col("recurs_b").isNull(), col("b")
    )
    pairs_df = stage(pairs_df.select("a", "b", "together", rare_item.alias("item")))
    matrix_counts_df = _count_pairs_by_matrix(
        pairs_df.filter(col("item").isNull()).drop("item"),
        large_df,
        frequent_items_df,
        dense_share,
    )
    return matrix_counts_df.unionByName(
        _count_pairs_by_lookup(pairs_df.dropna(subset="item"), large_df)
    )


def _count_pairs_by_lookup(pairs_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Add to each pair's count the large baskets that contain both items, looked up by its rare `item`."""
    other_item = when(col("item") == col("a"), col("b")).otherwise(col("a"))
    candidates_df = pairs_df.join(large_df, "item").select(
        "a", "b", "basket", other_item.alias("item")
    )
    matched_df = candidates_df.join(large_df, ["basket", "item"], "left_semi").select(
        "a", "b", lit(1)
    )
    return (
        pairs_df.select("a", "b", "together")
        .union(matched_df)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _count_pairs_by_matrix(
    pairs_df: DataFrame,
    large_df: DataFrame,
    frequent_items_df: DataFrame,
    dense_share: float,
) -> DataFrame:
    distribute_package(large_df.sparkSession)
    num_items, num_rows = (
        frequent_items_df.agg(count("*"), F.sum("count")).fillna(0).first()
    )
    min_groups = math.isqrt(2 * get_parallelism(large_df.sparkSession))
    num_groups = max(
        math.ceil(num_items / GROUP_ITEMS), math.ceil(num_rows / GROUP_ROWS), min_groups
    )

    def get_group_id(item: str) -> Column:
        return pmod(xxhash64(item), lit(num_groups))

    def group_by_matrix(df: DataFrame, group_a: Column, group_b: Column) -> GroupedData:
        keyed_df = df.withColumns(
            {"rows": least(group_a, group_b), "columns": greatest(group_a, group_b)}
        )
        return keyed_df.repartition(
            get_parallelism(df.sparkSession), "rows", "columns"
        ).groupBy("rows", "columns")

    grouped_items = join_dimensions(
        large_df, {"item": frequent_items_df}, "inner"
    ).groupBy("basket", get_group_id("item").alias("group"))
    item_lists_df = stage(
        grouped_items.agg(
            collect_list(struct("item", "needed", "confident")).alias("items")
        )
    )
    basket_groups_df = stage(
        item_lists_df.groupBy("basket").agg(collect_list("group").alias("present"))
    )
    # Replicate a basket's item list for one group only to the matrices whose other group is also in the basket.
    replicated_df = join_dimensions(item_lists_df, {"basket": basket_groups_df}).select(
        *item_lists_df.columns, explode("present").alias("other")
    )
    cogrouped = group_by_matrix(replicated_df, col("group"), col("other")).cogroup(
        group_by_matrix(pairs_df, get_group_id("a"), get_group_id("b"))
    )
    counts_df = cogrouped.applyInArrow(
        lambda key, item_lists, small_counts: _find_frequent_pairs_in_matrix(
            key, item_lists, small_counts, dense_share
        ),
        pairs_df.schema,
    )
    return counts_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "together"
    )


def _find_frequent_pairs_in_matrix(
    groups: tuple[pa.Scalar, ...],
    item_lists: pa.Table,
    small_counts: pa.Table,
    dense_share: float,
) -> pa.Table:
    """Find the frequent pairs across two item groups from large-basket item lists and small-basket pair counts."""
    left, right = (
        _MatrixAxis(item_lists.filter(pc.equal(item_lists["group"], group)))
        for group in groups
    )
    counts = np.zeros((len(left.items), len(right.items)), np.int64)
    is_dense = left.sizes * right.sizes > dense_share * counts.size
    for basket in np.flatnonzero(~is_dense):
        counts[left.held_by(basket)[:, None], right.held_by(basket)] += 1
    dense_baskets = np.flatnonzero(is_dense)
    for start in range(0, len(dense_baskets), _DENSE_GROUP_SIZE):
        batch = dense_baskets[start : start + _DENSE_GROUP_SIZE]
        counts += (left.incidence(batch).T @ right.incidence(batch)).astype(np.int64)

    is_merged = np.zeros(len(small_counts), bool)
    for left_side, right_side in ("ab", "ba"):
        row = left.places_of(small_counts[left_side])
        column = right.places_of(small_counts[right_side])
        in_matrix = (row >= 0) & (column >= 0)
        counts[row[in_matrix], column[in_matrix]] += small_counts[
            "together"
        ].to_numpy()[in_matrix]
        is_merged |= in_matrix
    row, column = np.nonzero(
        (counts >= left.needed[:, None]) & (counts >= right.needed)
    )
    mask = counts[row, column] >= np.minimum(
        left.confident[row], right.confident[column]
    )
    if groups[0] == groups[1]:
        mask &= row < column
    row, column = row[mask], column[mask]
    frequent_pairs = pa.table(
        {
            "a": left.items.take(row),
            "b": right.items.take(column),
            "together": counts[row, column],
        }
    )
    # A pair with an item missing from the matrix co-occurs in no large basket, so its count is already complete.
    return pa.concat_tables(
        [
            frequent_pairs,
            small_counts.select(frequent_pairs.column_names)
            .filter(~is_merged)
            .cast(frequent_pairs.schema),
        ]
    )


class _MatrixAxis:
    """One axis of a co-occurrence matrix: its distinct `items` and each basket's item indices, ordered by basket."""

    def __init__(self, item_lists: pa.Table) -> None:
        by_basket = item_lists.sort_by("basket")["items"].combine_chunks()
        entries = by_basket.flatten()
        encoded = entries.field("item").dictionary_encode()
        self.items = encoded.dictionary
        self._places = encoded.indices.to_numpy().astype(np.intp)
        self.sizes = pc.list_value_length(by_basket).to_numpy().astype(np.int64)
        self._ends = np.cumsum(self.sizes)
        self.needed, self.confident = np.empty((2, len(self.items)), np.int64)
        self.needed[self._places], self.confident[self._places] = entries.field(
            "needed"
        ), entries.field("confident")

    def held_by(self, basket: int) -> np.ndarray:
        return self._places[
            self._ends[basket] - self.sizes[basket] : self._ends[basket]
        ]

    def incidence(self, baskets: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(baskets), len(self.items)), np.float32)
        for row, basket in enumerate(baskets):
            matrix[row, self.held_by(basket)] = 1
        return matrix

    def places_of(self, items: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(items, self.items).fill_null(-1).to_numpy()
