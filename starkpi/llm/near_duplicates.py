"""Cluster near-duplicate documents using Order MinHash, verified by banded alignment.

No step generates all pairs within a group, and group sizes are not capped:

1. Texts with identical words are deduplicated to one representative.
2. Representatives that share a sketch key are each compared with the lowest `doc_id` in that bucket. This
   resolves a bucket of duplicates in linear time, regardless of its size.
3. Buckets that still span several clusters, e.g. when many texts quote one passage, are resolved exactly with
   prefix filtering. Texts are regrouped by their rarest shingles, one of which any two near-duplicates must
   share. Each group is compared against its shortest members (pivots) until overlap bounds prune the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from starkpi.llm.order_minhash import EPSILON, OrderMinHash
from starkpi.llm.storage import StoredTable, store
from starkpi.llm.text import spread, select_texts
from starkpi.llm.workers import map_batches
from starkpi.operators.components import connected_components
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage, stage_with_cleanup

# Initial and maximum number of pivots per group in each round. Spark applies a per-group top-k limit in each
# task before the shuffle for k up to 1,000.
_FIRST_PIVOTS, _MOST_PIVOTS = 8, 512


def cluster_near_duplicates(
    documents: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for each input row.

    A cluster is a connected component of near-duplicates, as defined by `sketch`. Its `class_id` is its lowest
    `doc_id`, and all other members are duplicates. Null, empty and blank texts form one cluster. Texts are
    never truncated, and duplicate input rows produce identical output rows.
    """

    def build() -> DataFrame:
        corpus = select_texts(documents)
        sketches = stage(_compute_sketches(spread(corpus), sketch))
        digest_stats = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
        duplicate_digests = store(
            digest_stats.filter(col("copies") > 1).select("digest", "first")
        )
        doc_nodes = duplicate_digests.attach_to(
            sketches.select("doc_id", "digest"), "digest", "left"
        )
        doc_nodes = stage(
            doc_nodes.select("doc_id", coalesce("first", "doc_id").alias("node"))
        )
        exact_duplicates = store(
            doc_nodes.filter(col("doc_id") != col("node")).select("doc_id")
        )

        components = _cluster_sketches(
            corpus, exact_duplicates.exclude_from(sketches, "doc_id"), sketch
        )
        class_id = coalesce("component", "node")
        return components.attach_to(doc_nodes, "node", "left").select(
            "doc_id",
            class_id.alias("class_id"),
            (class_id != col("doc_id")).alias("is_duplicate"),
        )

    return stage_with_cleanup(build)


def drop_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each cluster, preserving all columns."""
    return store(clusters.filter(col("is_duplicate")).select("doc_id")).exclude_from(
        documents, "doc_id"
    )


def _compute_sketches(corpus: DataFrame, sketch: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        digests, sizes, keys = [], [], []
        for text in batch["text"]:
            words = sketch.words(text.as_py())
            digests.append(xxhash.xxh3_128_digest(words))
            sizes.append(len(shingles := sketch.shingles(words)))
            keys.append(sketch.keys(shingles))
        return [batch["doc_id"], digests, sizes, keys]

    return map_batches(
        corpus, sketch_batch, "doc_id long, digest binary, size int, keys array<long>"
    )


def _cluster_sketches(
    corpus: DataFrame, sketches: DataFrame, sketch: OrderMinHash
) -> StoredTable:
    """Return the `component` of each `node` that has a near-duplicate among the distinct texts in `sketches`."""
    entries = sketches.select(
        col("doc_id").alias("node"), "size", explode("keys").alias("key")
    )
    buckets = (
        entries.groupBy("key")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    entries = stage(store(buckets).attach_to(entries, "key"))
    candidates = stage(
        _filter_by_nodes(corpus.withColumnRenamed("doc_id", "node"), entries)
    )

    edges = _verified(
        _pair_with_bucket_representatives(entries, sketch), candidates, sketch
    ).frame
    components = _compute_components(edges)

    labelled = _with_component(entries.filter(col("members") > 2), components)
    unresolved = store(_find_multi_component_groups(labelled, "key")).attach_to(
        entries, "key"
    )
    prefix_index = _build_prefix_index(_filter_by_nodes(candidates, unresolved), sketch)
    num_pivots = _FIRST_PIVOTS
    while prefix_index.rows:
        pairs, prefix_index = _generate_pivot_pairs(
            _with_component(prefix_index.frame, components), num_pivots
        )
        if (
            pairs.rows
            and (new_edges := _verified(pairs.frame, candidates, sketch)).rows
        ):
            edges = edges.unionByName(new_edges.frame)
            components = _compute_components(edges)
        num_pivots = min(_FIRST_PIVOTS * num_pivots, _MOST_PIVOTS)
    return components


def _pair_with_bucket_representatives(
    entries: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Pair each bucket's lowest node with every other member that passes the Jaccard size filter."""
    representatives = store(
        entries.groupBy("key").agg(
            F.min("node").alias("a"), min_by("size", "node").alias("size_of_a")
        )
    )
    size_filter = least("size", "size_of_a") >= (
        sketch.min_jaccard - EPSILON
    ) * greatest("size", "size_of_a")
    pairs = representatives.attach_to(entries, "key").filter(
        (col("node") != col("a")) & size_filter
    )
    return stage(pairs.select("a", col("node").alias("b")).distinct())


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return store(nodes.select("node").distinct()).select_from(df, "node")


def _compute_components(edges: DataFrame) -> StoredTable:
    return store(connected_components(edges).select("node", "component"))


def _with_component(rows: DataFrame, components: StoredTable) -> DataFrame:
    return rows.join(components.side, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_multi_component_groups(labelled: DataFrame, group_col: str) -> DataFrame:
    bounds = labelled.groupBy(group_col).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    return bounds.filter(col("least") != col("greatest")).select(group_col)


def _verified(
    pairs: DataFrame, candidates: DataFrame, sketch: OrderMinHash
) -> StoredTable:
    """Return the pairs (`a`, `b`) that are near-duplicates. Join key `a` may be heavily skewed; `b` is not."""
    left_texts, right_texts = (
        _filter_by_nodes(candidates, pairs.select(col(name).alias("node")))
        for name in "ab"
    )
    text_pairs = join_dimensions(
        pairs.join(right_texts.toDF("b", "right"), "b"),
        {"a": left_texts.toDF("a", "left")},
        "inner",
        like=pairs,
    )

    def verify_batch(batch: pa.RecordBatch) -> list:
        words_by_side = [
            (sketch.words(text.as_py()) for text in batch[side])
            for side in ("left", "right")
        ]
        return (
            batch.select(["a", "b"])
            .filter(list(map(sketch.are_near_copies, *words_by_side)))
            .columns
        )

    return store(map_batches(text_pairs, verify_batch, "a long, b long"))


def _build_prefix_index(candidates: DataFrame, sketch: OrderMinHash) -> StoredTable:
    """Index each text by its rarest shingles that also occur in another text.

    If `shingle` is the rarest one two texts share, their overlap is limited to the shingles from that one on.
    They can therefore be near-duplicates only if each text's `size` is at most the other's `reach`.
    """

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["node"],
            [
                sketch.shingles(sketch.words(text.as_py())).view(np.int64)
                for text in batch["text"]
            ],
        ]

    shingle_sets = stage(
        map_batches(
            candidates.dropDuplicates(["node"]),
            shingle_batch,
            "node long, shingles array<long>",
        )
    )
    shingles = shingle_sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    counts = stage(shingles.groupBy("shingle").count().filter(col("count") > 1))
    shared_shingles = join_dimensions(shingles, {"shingle": counts}, "inner")
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    max_match_size = floor(max_overlap * (1 + 1 / sketch.min_jaccard + EPSILON)) - col(
        "size"
    )
    in_prefix = col("reach") >= (sketch.min_jaccard - EPSILON) * col("size")
    return store(
        shared_shingles.select(
            "shingle", "node", "size", max_match_size.alias("reach")
        ).filter(in_prefix)
    )


def _generate_pivot_pairs(
    members: DataFrame, num_pivots: int
) -> tuple[StoredTable, StoredTable]:
    """Pair each group's `num_pivots` shortest members with longer, size-compatible members of other clusters.

    Also returns the members left for the next round. A member whose `reach` is below the size of the next pivot
    cannot match any later pivot either, so it is pruned.
    """
    members = store(_find_multi_component_groups(members, "shingle")).attach_to(
        members, "shingle"
    )
    member = struct("size", "node", "reach", "component")
    size_rank = row_number().over(Window.partitionBy("shingle").orderBy("size", "node"))
    ranked = members.filter(col("reach") >= col("size")).withColumn("place", size_rank)
    pivot_groups = ranked.filter(col("place") <= num_pivots + 1).groupBy("shingle")
    members = store(
        pivot_groups.agg(sort_array(collect_list(member)).alias("heads"))
    ).attach_to(members, "shingle")

    def is_within_size_bound(shorter: Column) -> Column:
        return (shorter <= member) & (shorter["size"] <= col("reach"))

    pivot = col("pivot")
    is_candidate = (
        is_within_size_bound(pivot)
        & (col("size") <= pivot.reach)
        & (pivot.component != col("component"))
    )
    pairs = members.withColumn(
        "pivot", explode(F.slice("heads", 1, num_pivots))
    ).filter(is_candidate)
    remaining = members.filter(is_within_size_bound(get("heads", num_pivots))).select(
        "shingle", "node", "size", "reach"
    )
    return store(
        pairs.select(pivot.node.alias("a"), col("node").alias("b")).distinct()
    ), store(remaining)
