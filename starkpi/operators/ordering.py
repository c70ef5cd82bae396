"""Exact row numbers, running totals, ranks and ntiles for data too large to sort in one task.

A window without partition keys, or with one dominant group, runs in a single task. These operators
range-partition the rows instead, compute within each partition, and add an offset from the preceding
partitions. Only a partition's first group can have started earlier, so the offsets have at most one row
per partition and are safe to broadcast.

They trigger Spark jobs when called: the partitions are checkpointed because Spark samples the range boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starkpi.functions.numbers import zero_if_null
from starkpi.operators.joins import join_null_safe
from starkpi.operators.materialize import checkpoint_eagerly

_PARTITION_ID_COLUMN = "_slice"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID_COLUMN, spark_partition_id()
    )


def _slice_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(_PARTITION_ID_COLUMN)


def _preceding_slices_window(within: Sequence[str]) -> WindowSpec:
    return _slice_window(within).rowsBetween(Window.unboundedPreceding, -1)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each expression in `totals`.

    `order_by` must have no ties. Nulls count as zero.
    """
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = checkpoint_eagerly(_range_partition(df, order_by))
    offset_cols = {name: f"_before_{name}" for name in totals}
    sums_df = partitioned_df.groupBy(_PARTITION_ID_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets_df = sums_df.select(
        _PARTITION_ID_COLUMN,
        *[
            F.sum(name).over(_preceding_slices_window([])).alias(offset_cols[name])
            for name in totals
        ],
    )
    return partitioned_df.join(broadcast(offsets_df), _PARTITION_ID_COLUMN).select(
        *df.columns,
        *[
            (
                zero_if_null(offset_cols[name])
                + zero_if_null(F.sum(value).over(running_window))
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1 without gaps, with a single shuffle. `order_by` must have no ties."""
    if within:
        return _with_grouped_row_number(df, order_by, output_col, within)
    partitioned_df = _sorted_slices_with_ids(df, order_by)
    sizes_df = partitioned_df.groupBy(_PARTITION_ID_COLUMN).agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    rows_before = zero_if_null(F.sum("rows").over(_preceding_slices_window([])))
    offsets_df = sizes_df.select(
        _PARTITION_ID_COLUMN, (rows_before - col("first_id") + 1).alias("_shift")
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), _PARTITION_ID_COLUMN)
    return joined_df.select(*df.columns, (col("_id") + col("_shift")).alias(output_col))


def _with_grouped_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str],
) -> DataFrame:
    partitioned_df = _sorted_slices_with_ids(df, [*within, *order_by])
    sizes_df = partitioned_df.groupBy(_PARTITION_ID_COLUMN, *within).agg(
        count("*").alias("_rows")
    )
    offsets_df = sizes_df.select(
        _PARTITION_ID_COLUMN,
        *within,
        F.sum("_rows").over(_preceding_slices_window(within)).alias("_before"),
    )
    numbered_df = partitioned_df.withColumn(
        "_place",
        row_number().over(
            Window.partitionBy(_PARTITION_ID_COLUMN, *within).orderBy("_id")
        ),
    )
    joined_df = join_null_safe(
        numbered_df,
        broadcast(offsets_df.dropna(subset="_before")),
        [_PARTITION_ID_COLUMN, *within],
        "left",
    )
    return joined_df.select(
        *df.columns, (zero_if_null("_before") + col("_place")).alias(output_col)
    )


def with_lag(
    df: DataFrame,
    value_col: str,
    output_col: str,
    within: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col` with `value_col` from the group's previous row, or null. `order_by` must have no ties."""
    partitioned_df = _sorted_slices_with_ids(df, [*within, *order_by])
    group_key = struct(*within)
    row = struct(group_key.alias("group"), col(value_col).alias("value"))
    last_rows_df = partitioned_df.groupBy(_PARTITION_ID_COLUMN).agg(
        max_by(row, "_id").alias("_last")
    )
    boundary_rows_df = last_rows_df.select(
        _PARTITION_ID_COLUMN, lag("_last").over(_slice_window([])).alias("_carried")
    )
    lagged_df = partitioned_df.withColumn(
        "_local",
        lag(row).over(Window.partitionBy(_PARTITION_ID_COLUMN, *within).orderBy("_id")),
    )
    prev_row = coalesce("_local", "_carried")
    prev_value = when(prev_row["group"] == group_key, prev_row["value"]).alias(
        output_col
    )
    return lagged_df.join(broadcast(boundary_rows_df), _PARTITION_ID_COLUMN).select(
        *df.columns, prev_value
    )


def _sorted_slices_with_ids(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and checkpoint `df`, adding an `_id` that is consecutive within each partition."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    return checkpoint_eagerly(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )


def with_ranks(df: DataFrame, value: Column, within: Sequence[str] = ()) -> DataFrame:
    """Add `rank` (with gaps) and `dense_rank` within each group, by `value` descending with nulls last.

    Tied rows may span partitions, so a heavily skewed value does not end up in a single task.
    """
    value_desc = desc_nulls_last("_value")
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *within).orderBy(value_desc)
    partitioned_df = _range_partition(
        df.withColumn("_value", value), [*within, value_desc, xxhash64(*df.columns)]
    )
    partitioned_df = checkpoint_eagerly(
        partitioned_df.withColumns(
            {
                "_rank": rank().over(local_window),
                "_dense_rank": dense_rank().over(local_window),
            }
        )
    )
    if partitioned_df.filter(col(_PARTITION_ID_COLUMN) > 0).isEmpty():
        return partitioned_df.select(
            *df.columns,
            *[col(c).cast("bigint").alias(c[1:]) for c in ["_rank", "_dense_rank"]],
        )

    joined_df = join_null_safe(
        partitioned_df,
        broadcast(_compute_rank_offsets(partitioned_df, within)),
        [_PARTITION_ID_COLUMN, *within],
        "left",
    )
    tied_rank = when(col("_rank") == 1, col("_open_rank"))
    return joined_df.select(
        *df.columns,
        coalesce(tied_rank, zero_if_null("_rows_before") + col("_rank")).alias("rank"),
        (zero_if_null("_values_before") + col("_dense_rank")).alias("dense_rank"),
    )


def _compute_rank_offsets(
    partitioned_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return the row and distinct-value offsets per partition and group, and the rank of any tie continuing into it."""
    preceding_window = _preceding_slices_window(within)
    stats_df = partitioned_df.groupBy(_PARTITION_ID_COLUMN, *within).agg(
        count("*").alias("_rows"),
        F.max("_dense_rank").alias("_values"),
        F.max("_rank").alias("_last_rank"),
        min_by("_value", "_rank").alias("_first"),
        max_by("_value", "_rank").alias("_last"),
    )
    rows_before = F.sum("_rows").over(preceding_window)
    continues_tie = lag("_last").over(_slice_window(within)).eqNullSafe(col("_first"))
    stats_df = stats_df.withColumns(
        {"_rows_before": rows_before, "_tied": rows_before.isNotNull() & continues_tie}
    )
    tie_adjustment = col("_tied").cast("int")
    new_value_count = col("_values") - tie_adjustment
    last_global_rank = when(
        new_value_count > 0, zero_if_null("_rows_before") + col("_last_rank")
    )
    return stats_df.select(
        _PARTITION_ID_COLUMN,
        *within,
        "_rows_before",
        (F.sum(new_value_count).over(preceding_window) - tie_adjustment).alias(
            "_values_before"
        ),
        when(col("_tied"), F.max(last_global_rank).over(preceding_window)).alias(
            "_open_rank"
        ),
    ).filter(col("_rows_before").isNotNull())


def with_ntiles(
    df: DataFrame, key: str, scores: Mapping[str, Column], num_tiles: int = 4
) -> DataFrame:
    """Add an equal-count tile number for each expression in `scores`, matching SQL's NTILE.

    Tile 1 has the highest scores, ties are broken by the unique `key`, and earlier tiles take the remainder.
    Rows with a null score are excluded from that ordering. `df` is read several times, so checkpoint it first.

    Only the narrow (score, key) pairs are sorted, for all orderings at once. The few pairs at the tile
    boundaries are collected to the driver, and each row is assigned a tile by comparison with them.
    """
    exploded_scores = posexplode(array(*scores.values())).alias("ordering", "score")
    scores_df = df.select(exploded_scores, col(key).alias("key"))
    partitioned_df = _sorted_slices_with_ids(
        scores_df.filter(col("score").isNotNull()), ["ordering", desc("score"), "key"]
    )
    boundaries = partitioned_df.filter(
        col("_id").isin(_find_ntile_boundaries(partitioned_df, num_tiles))
    ).collect()

    def assign_tile(ordering: int, score: Column) -> Column:
        tile = lit(1)
        for boundary in boundaries:
            if boundary.ordering == ordering:
                tile += (
                    (score < boundary.score)
                    | ((score == boundary.score) & (col(key) > boundary.key))
                ).cast("int")
        return when(score.isNotNull(), tile)

    return df.withColumns(
        {name: assign_tile(i, score) for i, (name, score) in enumerate(scores.items())}
    )


def _find_ntile_boundaries(partitioned_df: DataFrame, num_tiles: int) -> list[int]:
    """Return the `_id` of the last row of every tile except the final one, per ordering, from the partition sizes."""
    sizes_df = partitioned_df.groupBy("ordering", _PARTITION_ID_COLUMN).agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    boundary_ids = []
    for _, group in groupby(
        sorted(sizes_df.collect()), lambda partition: partition.ordering
    ):
        partitions = list(group)
        offsets = [0, *accumulate(partition.rows for partition in partitions)]
        tile_size, remainder = divmod(offsets[-1], num_tiles)
        for tile in range(1, num_tiles):
            last_row = tile * tile_size + min(tile, remainder) - 1
            partition_index = bisect_right(offsets, last_row) - 1
            boundary_ids.append(
                partitions[partition_index].first_id
                + last_row
                - offsets[partition_index]
            )
    return boundary_ids


def top_n(
    df: DataFrame, value_col: str, n: int, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group by `value_col` descending, including ties, with their rank in `rank_col`.

    Spark applies the rank limit in every task before the shuffle, so only candidate rows are shuffled.
    """
    rank_window = Window.partitionBy(*within).orderBy(desc_nulls_last(value_col))
    return df.withColumn(rank_col, rank().over(rank_window)).filter(col(rank_col) <= n)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, using partial aggregation before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *[column if column in keys else f"_latest.{column}" for column in df.columns]
    )
