"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    struct,
)

from starkpi.functions.numbers import as_money
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.star import Star

_NUM_RESTARTS = 8


def cluster_customers_by_value(star: Star, k: int = 6, seed: int = 42) -> DataFrame:
    """Group customers with positive revenue into `k` clusters by k-means, with cluster 1 the most valuable.

    The features are recency in days, log frequency and log monetary value, each standardised. Fewer than
    `k` clusters are returned only if there are fewer than `k` distinct feature vectors.
    """
    customer_totals = checkpoint_eagerly(
        star.completed("fecha", "id_cliente")
        .groupBy("id_cliente")
        .agg(
            F.max("fecha").alias("latest"),
            count("*").alias("frecuencia"),
            as_money(F.sum("monto_total")).alias("valor_total"),
        )
    )
    reference_date = lit(customer_totals.agg(F.max("latest")).first()[0]).cast("date")
    customers = customer_totals.filter(col("valor_total") > 0).select(
        "id_cliente",
        datediff(reference_date, "latest").alias("dias_sin_comprar"),
        "frecuencia",
        "valor_total",
    )
    features = _standardise_features(customers)
    if not features:
        return customers.withColumn("grupo", lit(1))

    features_df = customers.withColumns(features)
    feature_names = list(features)
    # K-means can leave a cluster empty. Retry with a new initialization as long as another cluster could be split.
    for attempt in range(_NUM_RESTARTS):
        assigned = features_df.withColumn(
            "cluster",
            _nearest_centroid(
                feature_names,
                _fit_centroids(features_df.select(*feature_names), k, seed, attempt),
            ),
        )
        has_distinct_points = (
            sum(F.max(name) - F.min(name) for name in feature_names) > 0
        )
        mean_value = avg(col("valor_total").cast("double"))
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(mean_value.alias("value"), has_distinct_points.alias("mixed"))
            .collect()
        )
        if len(cluster_stats) == k or not any(row.mixed for row in cluster_stats):
            ranked_clusters = [
                row.cluster
                for row in sorted(cluster_stats, key=lambda c: (-c.value, c.cluster))
            ]
            cluster_rank = array_position(lit(ranked_clusters), col("cluster")).cast(
                "int"
            )
            return assigned.select(*customers.columns, cluster_rank.alias("grupo"))
    raise RuntimeError(f"k-means left clusters empty in {_NUM_RESTARTS} attempts")


def _standardise_features(customers: DataFrame) -> dict[str, Column]:
    """Return the non-constant features, each scaled to mean 0 and standard deviation 1."""
    raw_features = {
        "recency": col("dias_sin_comprar"),
        "frequency": log("frecuencia"),
        "value": log("valor_total"),
    }
    aggregations = [
        struct(avg(v), stddev_pop(v), F.min(v) < F.max(v))
        for v in raw_features.values()
    ]
    stats = dict(zip(raw_features, customers.agg(*aggregations).first()))
    return {
        name: (raw_features[name] - mean) / stddev
        for name, (mean, stddev, has_variance) in stats.items()
        if has_variance
    }


def _fit_centroids(
    features_df: DataFrame, k: int, seed: int, attempt: int
) -> list[list[float]]:
    vectors = features_df.select(
        array_to_vector(array(*features_df.columns)).alias("features")
    )
    model = KMeans(
        k=k, seed=seed + attempt, initSteps=2 + 2 * attempt, maxIter=100, tol=2e-3
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(
    feature_names: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = [
        sum((col(name) - coord) ** 2 for name, coord in zip(feature_names, centroid))
        for centroid in centroids
    ]
    return array_position(
        array(*squared_distances), array_min(array(*squared_distances))
    ).cast("int")
