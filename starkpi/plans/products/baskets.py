"""Market basket analysis: products that are bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from starkpi.functions.numbers import ratio, zero_if_null
from starkpi.operators.components import connected_components
from starkpi.operators.cooccurrence import Baskets
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.star import Star

# A basket is what one customer buys from one agent on one day.
BASKET_KEYS = ["id_cliente", "id_agente", "fecha"]


def build_baskets(star: Star) -> Baskets:
    """Build baskets of distinct products from completed sales, ignoring quantities."""
    return Baskets.of(
        star.completed(*BASKET_KEYS, "id_producto"), BASKET_KEYS, "id_producto"
    )


def count_product_pairs(
    baskets: Baskets, min_baskets: int, min_confidence: Decimal = Decimal(0)
) -> DataFrame:
    """Return joint and per-product basket counts for pairs meeting `min_baskets`, and `min_confidence` either way."""
    pairs = baskets.frequent_pairs(min_baskets, min_confidence=min_confidence)
    return pairs.toDF(
        "producto_a", "producto_b", "canastas", "canastas_a", "canastas_b"
    )


def find_frequent_pairs(star: Star, min_baskets: int = 3) -> DataFrame:
    """Find frequent product pairs, with their lift and the confidence in each direction."""
    baskets = build_baskets(star)
    confidence_ab = ratio("canastas", "canastas_a")
    return count_product_pairs(baskets, min_baskets).withColumns(
        {
            "confianza_ab": confidence_ab,
            "confianza_ba": ratio("canastas", "canastas_b"),
            "lift": confidence_ab * ratio(baskets.total(), "canastas_b"),
        }
    )


def find_bundle_groups(
    star: Star, min_baskets: int = 3, min_share: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return each sold product's bundle group (`grupo`, its smallest id), the group size and the product's degree.

    Two products have an edge if they co-occur in at least `min_baskets` baskets and `min_share` of each one's baskets.
    A group is a connected component of that graph.
    """
    baskets = build_baskets(star)
    edges = checkpoint_eagerly(
        baskets.frequent_pairs(min_baskets, min_share).select("a", "b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    components = (
        connected_components(edges)
        .join(degrees, "node")
        .withColumnRenamed("node", "item")
    )
    return (
        baskets.item_counts()
        .join(components, "item", "left")
        .select(
            col("item").alias("id_producto"),
            coalesce("component", "id_producto").alias("grupo"),
            coalesce("size", lit(1)).alias("tamano"),
            zero_if_null("count").alias("enlaces"),
        )
    )
