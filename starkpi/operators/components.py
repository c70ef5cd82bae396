"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader, the node with the lowest hash among itself and its neighbours,
and contracts the edges accordingly. This removes a constant fraction of the nodes, so even a long chain needs
only a logarithmic number of iterations, each smaller than the last. Adjacency lists are never collected.

Each node ordering is used for two iterations, which is enough to contract a star graph of any size. The first
ordering is by node ID, since edges often point to a component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starkpi.operators.joins import broadcast_if_small, join_dimensions
from starkpi.operators.materialize import checkpoint_eagerly, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its `component` (smallest node ID) and component `size`."""
    edges_df = checkpoint_eagerly(
        edges_df.select("a", "b").filter(col("a") != col("b"))
    )
    iterations: list[tuple[DataFrame, int]] = []
    while (max_nodes := 2 * edges_df.count()) or not iterations:
        leaders_df = checkpoint_eagerly(_moves(edges_df, salt=len(iterations) // 2))
        edges_df = checkpoint_eagerly(
            _contract_edges(edges_df, broadcast_if_small(leaders_df, max_nodes))
        )
        iterations.append((leaders_df, max_nodes))

    # Later iterations are smaller, so compose the leader mappings in reverse order.
    roots_df, max_roots = iterations.pop()
    for leaders_df, max_nodes in reversed(iterations):
        joined_df = leaders_df.join(
            broadcast_if_small(roots_df.toDF("leader", "root"), max_roots),
            "leader",
            "left",
        )
        roots_df = joined_df.select("node", coalesce("root", "leader").alias("leader"))
        max_roots = max_nodes
    roots_df = checkpoint_eagerly(roots_df)
    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_dimensions(roots_df, {"leader": stage(components_df)}).drop("leader")


def _moves(edges_df: DataFrame, salt: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(salt), endpoint) if salt else lit(0)
        return struct(node_hash.alias("hash"), col(endpoint).alias("node"))

    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df.join(leaders_df.toDF("a", "left"), "a").join(
        leaders_df.toDF("b", "right"), "b"
    )
    non_loop_edges_df = relabelled_df.filter(col("left") != col("right"))
    return non_loop_edges_df.select(
        least("left", "right").alias("a"), greatest("left", "right").alias("b")
    ).distinct()
