"""Exact distinct counts at multiple grouping levels, without replicating every row for every level.

A distinct count becomes additive when only the first occurrence of each value in each group is counted. With a
value's rows sorted by the grouping columns, a first occurrence is a row that differs from the previous row. One
sort serves all the levels of a hierarchy, and a few hierarchies cover a cube.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from starkpi.operators.joins import union_by_name
from starkpi.operators.materialize import stage
from starkpi.session import estimate_task_count

Level = frozenset[str]

# Values that occur in more groups than this are counted by aggregation instead of being sorted in a single task.
MAX_SORTED_ROWS = 10_000
# A task buffers its rows once per hierarchy, which Spark does not account for when it sizes tasks by shuffle bytes.
ROWS_PER_TASK = 100_000


def count_first_occurrences(
    rows: DataFrame,
    value: Sequence[str],
    by: Sequence[str],
    levels: Mapping[str, Collection[str]],
) -> DataFrame:
    """Return each `by` group's additive contribution to the distinct count of `value` at each of `levels`.

    Each level is a subset of `by` and produces a column with the level's name. Summing that column over a group
    of that level gives the group's distinct count, with null counted as a value. Columns that are functionally
    dependent on the counted one, such as a customer's segment, can also be listed in `value` to save sorts.

    Rows are first deduplicated to one per value and group. No task sorts more than `MAX_SORTED_ROWS` rows of one
    value, and larger inputs increase the number of tasks rather than their size.
    """
    varying = {name: frozenset(level) - set(value) for name, level in levels.items()}
    rows = stage(rows.select(*dict.fromkeys([*value, *by])).distinct()).withColumn(
        "_hash", xxhash64(*value)
    )
    hot_hashes_df = stage(
        rows.groupBy("_hash")
        .count()
        .filter(col("count") > MAX_SORTED_ROWS)
        .select("_hash")
    )
    num_partitions = estimate_task_count(rows, ROWS_PER_TASK)
    if hot_hashes_df.isEmpty():
        flagged_df = _firsts_by_sorting(
            rows.repartition(num_partitions, *value), value, by, varying
        )
    else:
        regular_df, skewed_df = (
            rows.join(hot_hashes_df, "_hash", how) for how in ("left_anti", "left_semi")
        )
        flagged_df = _firsts_by_sorting(
            regular_df.repartition(num_partitions, *value), value, by, varying
        )
        flagged_df = union_by_name(
            [flagged_df, _flag_first_occurrences_by_min(skewed_df, value, by, varying)]
        )
    return flagged_df.groupBy(*by).agg(
        *[count_if(name).alias(name) for name in varying]
    )


def _flag_first_occurrences_by_min(
    rows: DataFrame,
    value: Sequence[str],
    by: Sequence[str],
    varying: Mapping[str, Level],
) -> DataFrame:
    """Return the minimum row per level, group and value, flagged for that level."""
    level = col("_level")
    group_cols = [
        when(
            level.isin([name for name in varying if column in varying[name]]),
            col(column),
        )
        for column in by
    ]
    grouped = rows.withColumn("_level", explode(lit(list(varying)))).groupBy(
        level, *value, *group_cols
    )
    min_rows_df = grouped.agg(F.min(struct(*by)).alias("_least"))
    return min_rows_df.select(
        "_least.*", *[(level == name).alias(name) for name in varying]
    )


def _firsts_by_sorting(
    rows: DataFrame,
    value: Sequence[str],
    by: Sequence[str],
    varying: Mapping[str, Level],
) -> DataFrame:
    """Return every row with one flag per level, true if it is the first occurrence of its value in its group."""
    flag_names = {
        level: f"_first_{index}"
        for index, level in enumerate(dict.fromkeys(varying.values()))
    }
    for hierarchy in _build_hierarchies(flag_names):
        order_by = (
            list(
                dict.fromkeys(column for level in hierarchy for column in sorted(level))
            )
            or value
        )
        rows = rows.withColumn(
            "_before",
            lag(struct(*order_by)).over(Window.partitionBy(*value).orderBy(*order_by)),
        )
        prev_row = col("_before")
        changed = {
            column: ~prev_row[column].eqNullSafe(col(column)) for column in order_by
        }
        is_first = {
            flag_names[level]: reduce(
                or_, map(changed.get, sorted(level)), prev_row.isNull()
            )
            for level in hierarchy
        }
        rows = rows.withColumns(is_first).drop("_before")
    return rows.select(
        *by, *[col(flag_names[level]).alias(name) for name, level in varying.items()]
    )


def _build_hierarchies(levels: Iterable[Level]) -> list[list[Level]]:
    """Arrange `levels` into chains in which each level is a superset of the previous one."""
    hierarchies: list[list[Level]] = []
    for level in sorted(levels, key=lambda level: (len(level), sorted(level))):
        candidates = [hierarchy for hierarchy in hierarchies if hierarchy[-1] < level]
        if candidates:
            candidates[0].append(level)
        else:
            hierarchies.append([level])
    return hierarchies
