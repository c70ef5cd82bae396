"""Compare the distributed operators with their single-task or brute-force equivalents."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    lag,
    length,
    lit,
    ntile,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from starkpi.measures import cube
from starkpi.operators import distinct, membership
from starkpi.operators.components import connected_components
from starkpi.operators.cooccurrence import Baskets
from starkpi.operators.distinct import count_first_occurrences
from starkpi.operators.joins import (
    cross_join_within,
    fits_broadcast,
    join_null_safe,
    join_dimensions,
)
from starkpi.operators.materialize import (
    checkpoint_eagerly,
    scratch_tables,
    stage,
    stage_with_cleanup,
)
from starkpi.operators.ordering import (
    latest_by_key,
    top_n,
    with_lag,
    with_ranks,
    with_row_number,
    with_running_totals,
    with_ntiles,
)
from starkpi.sources.files import exists
from tests.support import assert_same_rows, settings

pytestmark = [pytest.mark.side_by_side, pytest.mark.usefixtures("as_if_large")]


def make_skewed_scores(spark, size, seed=0):
    """Build a DataFrame of scores with skewed groups, many ties, and nulls."""
    rng = random.Random(seed)
    values = [
        (
            f"k{n:04d}",
            rng.choice(["a", "a", "a", "b", None, f"g{n}"]),
            rng.choice([7, 7, 7, None, None, rng.randrange(-9, 20)]),
        )
        for n in range(size)
    ]
    return checkpoint_eagerly(
        spark.createDataFrame(values, "key string, grp string, score int")
    )


@pytest.mark.parametrize("size", [0, 1, 400])
@pytest.mark.parametrize("within", [[], ["grp"]])
def test_ranks(spark, size, within):
    df = make_skewed_scores(spark, size)
    window = Window.partitionBy(*within).orderBy(desc_nulls_last("score"))
    expected = df.select("*", rank().over(window), dense_rank().over(window))
    assert_same_rows(with_ranks(df, col("score"), within), expected)


@pytest.mark.parametrize("size", [0, 400])
def test_row_numbers_and_running_totals(spark, size):
    df = make_skewed_scores(spark, size)
    order = [asc_nulls_last("score"), col("key")]
    window = Window.orderBy(*order)
    assert_same_rows(
        with_row_number(df, order, "n"), df.select("*", row_number().over(window))
    )
    assert_same_rows(
        with_running_totals(df, order, {"sum": col("score")}),
        df.select("*", F.sum("score").over(window)),
    )


@pytest.mark.parametrize("size", [0, 400])
def test_row_numbers_and_lag_within_groups(spark, size):
    df = make_skewed_scores(spark, size)
    order = [desc("key")]
    window = Window.partitionBy("grp").orderBy(*order)
    assert_same_rows(
        with_row_number(df, order, "n", ["grp"]),
        df.select("*", row_number().over(window)),
    )
    assert_same_rows(
        with_lag(df, "score", "p", ["grp"], order),
        df.select("*", lag("score").over(window)),
    )


@pytest.mark.parametrize(
    "size, tiles", [(0, 4), (1, 4), (3, 4), (10, 4), (403, 4), (403, 10)]
)
def test_ntiles(spark, size, tiles):
    df = make_skewed_scores(spark, size)
    scores = {"by_score": col("score"), "by_length": length("grp")}
    expected = [
        when(
            score.isNotNull(),
            ntile(tiles).over(
                Window.partitionBy(score.isNull()).orderBy(score.desc(), "key")
            ),
        )
        for score in scores.values()
    ]
    assert_same_rows(with_ntiles(df, "key", scores, tiles), df.select("*", *expected))


def test_top_n_keeps_ties_at_the_cutoff(spark):
    df = spark.createDataFrame([(9,), (5,), (5,), (5,), (1,), (None,)], "score int")
    assert_same_rows(top_n(df, "score", 2, "place"), [(9, 1), (5, 2), (5, 2), (5, 2)])


def test_latest_by_key_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [("x", 1, 9, "old"), ("x", 2, 1, "tie"), ("x", 2, 2, None)],
        "key string, a int, b int, v string",
    )
    assert_same_rows(latest_by_key(df, ["key"], ["a", "b"]), [("x", 2, 2, None)])


@pytest.mark.parametrize("how, splits", [("left", 16), ("inner", 16), ("left", 1)])
@pytest.mark.parametrize("hot_key", [7, None])
def test_join_dimensions_avoids_skew_and_matches_plain_join(
    spark, how, splits, hot_key
):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5003)
    facts = spark.range(40_000, numPartitions=splits).select("id", key.alias("key"))
    dimension = spark.range(5000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined = join_dimensions(facts, {"key": dimension}, how)
    assert_same_rows(
        joined, facts.join(dimension, "key", how).select("id", "key", "value")
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 12_000


def test_fits_broadcast_respects_session_threshold(spark):
    table = stage(spark.range(1000))
    assert not fits_broadcast(table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(table)
        assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize(
    "count, words", [(0, 8), (3000, 1), (3000, membership.MAX_FILTER_WORDS)]
)
@pytest.mark.parametrize("threshold", ["1", "-1"])
def test_membership_matches_semi_and_anti_joins_for_any_filter_size(
    spark, monkeypatch, count, words, threshold
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    table = spark.range(10_000).select(
        "id", when(col("id") > 5, F.hex(col("id") % 9000)).alias("key")
    )
    keys = spark.range(count).select(F.hex(col("id") % 2000 * 7).alias("key"))
    for filter_rows, how in [
        (membership.rows_with_keys, "left_semi"),
        (membership.rows_without_keys, "left_anti"),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert_same_rows(
                filter_rows(table, keys, "key"),
                table.join(keys, "key", how).select("id", "key"),
            )


def test_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "key string, a int")
    right = spark.createDataFrame([(None, 3)], "key string, b int")
    assert_same_rows(
        join_null_safe(left, right, ["key"], "left"), [(None, 1, 3), ("x", 2, None)]
    )


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file for file in stage(spark.range(3)).inputFiles()
            )


def test_staged_tables_are_deleted_on_scope_exit(spark):
    intermediates = []

    def build():
        intermediates.append(stage(spark.range(3)))
        return intermediates[0].filter("id > 0")

    with scratch_tables():
        result = stage_with_cleanup(build)
        assert result.count() == 2 and not exists(
            spark, intermediates[0].inputFiles()[0]
        )
    assert not exists(spark, result.inputFiles()[0])


def test_cross_join_is_distributed_across_partitions(spark):
    joined = cross_join_within(spark.range(300).toDF("a"), spark.range(200).toDF("b"))
    assert_same_rows(joined, [(a, b) for a in range(300) for b in range(200)])
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_hot_key_is_not_sorted_in_a_single_task(spark, monkeypatch):
    max_rows = []
    original_sort = distinct._firsts_by_sorting

    def sort_spy(df, *args):
        max_rows.append(df.groupBy("customer").count().agg(F.max("count")).first()[0])
        return original_sort(df, *args)

    monkeypatch.setattr(distinct, "_firsts_by_sorting", sort_spy)
    sales = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS customer", "id AS day", "id % 2 AS year"
    )
    counts = count_first_occurrences(
        sales, ["customer"], ["year", "day"], {"all": [], "yearly": ["year"]}
    )
    assert counts.agg(F.sum("all"), F.sum("yearly")).first() == (
        2001,
        4002,
    ) and max_rows == [20]


@pytest.mark.parametrize("size", [10_000, 30_000])
def test_sort_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    max_rows = []
    original_sort = distinct._firsts_by_sorting

    def sort_spy(*args):
        result = original_sort(*args)
        per_task = result.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), count_if("yearly")
        )
        max_rows.append(max(task.rows for task in per_task.collect()))
        return result

    monkeypatch.setattr(distinct, "_firsts_by_sorting", sort_spy)
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 500, raising=False)
    sales = spark.range(size).selectExpr("id div 2 AS customer", "id % 2 AS year")
    counts = count_first_occurrences(
        sales, ["customer"], ["year"], {"all": [], "yearly": ["year"]}
    )
    assert (
        counts.agg(F.sum("all"), F.sum("yearly")).first() == (size // 2, size)
        and max_rows[0] < 750
    )


@pytest.mark.parametrize("most_sorted", [20, 10_000])
@pytest.mark.parametrize("value", [["score"], ["score", "sign"]])
def test_first_occurrences_sum_to_distinct_counts_at_every_level(
    spark, monkeypatch, value, most_sorted
):
    monkeypatch.setattr(distinct, "MAX_SORTED_ROWS", most_sorted)
    df = make_skewed_scores(spark, 400).withColumns(
        {"digit": F.right("key", lit(1)), "sign": col("score") > 0}
    )
    group_cols = ["grp", "digit", "sign"]
    levels = {f"level_{index}": level for index, level in enumerate(cube(group_cols))}
    rows = df.collect()
    partial_counts = count_first_occurrences(df, value, group_cols, levels).collect()
    for name, level in levels.items():
        totals = Counter()
        for partial in partial_counts:
            totals[tuple(partial[column] for column in level)] += partial[name]
        distinct_pairs = {
            (tuple(row[column] for column in level), row.score) for row in rows
        }
        assert totals == Counter(group for group, _ in distinct_pairs)


@pytest.mark.parametrize(
    "min_support, block, min_share, min_confidence, dense_share",
    [
        *[
            (min_support, block, "0", "0", 0.02)
            for min_support, block in [(1, 3), (2, 3), (3, 2), (3, 5), (3, 64)]
        ],
        (2, 2, "0.6", "0", 0.3),
        (3, 5, "0.5", "0", 1),
        (1, 3, "0.5", "0", 0),
        (3, 64, "0.5", "0", 0.3),
        (6, 12, "0", "0", 0.3),
        (2, 5, "0", "0.8", 0.3),
    ],
)
def test_frequent_pairs(
    spark, min_support, block, min_share, min_confidence, dense_share
):
    rng = random.Random(block)
    transactions = [
        rng.sample(range(30), rng.choice([1, 2, 2, 3, 3, 4, 6, 9, 25]))
        for _ in range(45)
    ]
    items_df = checkpoint_eagerly(
        spark.createDataFrame(
            [(n, i) for n, items in enumerate(transactions) for i in items],
            "basket int, sku int",
        )
    )
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in transactions for item in items)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count
        >= max(min_support, Decimal(min_share) * max(item_counts[a], item_counts[b]))
        and count >= Decimal(min_confidence) * min(item_counts[a], item_counts[b])
    ]
    assert expected
    baskets = Baskets.of(
        items_df.union(items_df.filter("sku < 3")), ["basket"], "sku", block
    )
    baskets = replace(baskets, dense_share=dense_share)
    assert_same_rows(
        baskets.frequent_pairs(
            min_support, Decimal(min_share), Decimal(min_confidence)
        ),
        expected,
    )
    assert_same_rows(baskets.item_counts(), item_counts.items())
    assert spark.range(1).select(baskets.total()).first()[0] == len(transactions)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    large = spark.range(400_000).select(
        (col("id") % 2).alias("basket"), expr("id div 2").alias("sku")
    )
    small = spark.createDataFrame(
        [(2, 10), (2, 11), (3, 11), (3, -1)], "basket long, sku long"
    )
    assert_same_rows(
        Baskets.of(large.union(small), ["basket"], "sku").frequent_pairs(3),
        [(10, 11, 3, 3, 4)],
    )


def test_connected_components(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(2100, n) for n in range(2000, 2100)],
        (5, 6),
        (6, 5),
        (5, 6),
        (9, 9),
    ]
    expected = [
        (node, min(group), len(group))
        for group in [chain, range(2000, 2101), [5, 6]]
        for node in group
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
