"""Transform order lines into sales fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
)

from starkpi.functions.pricing import VOLUME_TIERS, Tiers, line_prices
from starkpi.operators.joins import join_dimensions
from starkpi.operators.ordering import with_row_number
from starkpi.schema import SALES


def price_lines(
    lines: DataFrame,
    products: DataFrame,
    agents: DataFrame,
    tiers: Tiers = VOLUME_TIERS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the agent's zone, the discount, the price and the amount. Unmatched join keys produce nulls.

    `like` is forwarded to `join_dimensions`.
    """
    dimensions = {
        "id_producto": products.select("id_producto", "precio_lista"),
        "id_agente": agents.select("id_agente", "zona"),
    }
    price_cols = line_prices(
        col("precio_lista"), col("cantidad"), col("factor_precio"), tiers
    )
    return (
        join_dimensions(lines, dimensions, like=like)
        .withColumns(price_cols)
        .drop("precio_lista")
    )


def build_sales(
    lines: DataFrame,
    products: DataFrame,
    agents: DataFrame,
    tiers: Tiers = VOLUME_TIERS,
) -> DataFrame:
    """Build sales fact rows from order lines, dropping exact duplicate lines."""
    return price_lines(lines.distinct(), products, agents, tiers, like=lines).select(
        *SALES.columns
    )


def assign_sale_keys(
    lines: DataFrame, prefix: str = "VT", digits: int = 6
) -> DataFrame:
    """Number the sales by date, nulls last, and assign each a key such as 'VT000042'.

    Numbers longer than `digits` are not truncated, so the keys stay unique.
    """
    sales = lines.select("id_venta", "fecha").distinct()
    numbered = with_row_number(sales, [asc_nulls_last("fecha"), "id_venta"], "nro")
    number = col("nro").cast("string")
    padded = lpad(number, greatest(length(number), lit(digits)), "0")
    return numbered.withColumn("clave", concat(lit(prefix), padded))
