"""Audit stored sales for pricing rule violations and duplicates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when, xxhash64

from starkpi.functions.numbers import as_money
from starkpi.functions.pricing import VOLUME_TIERS, Tiers, volume_discount
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.schema import COMPLETED, SALES
from starkpi.star import Star

# Maximum relative deviation of the agreed unit price from the discounted list price.
PRICE_TOLERANCE = Decimal("0.05")
_HALF_CENT = Decimal("0.005")


def audit_pricing(
    star: Star, tiers: Tiers = VOLUME_TIERS, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Return one row per sale and violated rule (`regla`). A rule is skipped if any of its inputs is null.

    The rules: the discount matches the quantity tier, the price is within `tolerance` of the discounted list
    price, the amount equals price times quantity up to rounding, and the zone matches the agent's zone.
    """
    sales = join_dimensions(
        star.sales.drop("fecha", "id_cliente", "tipo_pago", "estado"),
        {
            "id_producto": star.products.select("id_producto", "precio_lista"),
            "id_agente": star.agents.select(
                "id_agente", col("zona").alias("zona_agente")
            ),
        },
    )
    quantity = col("cantidad").cast("int")
    price = col("precio_unitario")
    discount = col("descuento_pct")
    net_price = col("precio_lista") * (1 - discount)
    violations = {
        "descuento": quantity.isNotNull()
        & (discount != volume_discount(quantity, tiers)),
        "precio": F.abs(price - net_price) > F.abs(net_price) * tolerance + _HALF_CENT,
        "monto": F.abs(col("monto_total") - quantity * price)
        > (F.abs(quantity) + 1) * _HALF_CENT,
        "zona": col("zona") != col("zona_agente"),
    }
    violated_rule = explode(
        array(*[when(condition, rule) for rule, condition in violations.items()])
    )
    return sales.select("id_venta", violated_rule.alias("regla"), "monto_total").filter(
        col("regla").isNotNull()
    )


def find_duplicate_sales(star: Star) -> DataFrame:
    """Return one row per group of sales that match on all non-key columns, using null-safe equality.

    Each row has the group's min and max key, its size, and the revenue overstated by the duplicates (`exceso`).
    Only completed sales count as revenue, so `exceso` is 0 for all other groups.
    """
    non_key_cols = [column for column in SALES.columns if column != SALES.key]
    revenue = when(col("estado") == COMPLETED, col("monto_total")).otherwise(0)
    # Nearly all sales are unique, so find duplicate hashes first to avoid shuffling their full rows.
    hashed = star.sales.withColumn("hash", xxhash64(*non_key_cols))
    duplicate_hashes = stage(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return (
        join_dimensions(hashed, {"hash": duplicate_hashes}, "inner")
        .groupBy(*non_key_cols)
        .agg(
            F.min(SALES.key).alias("primera"),
            F.max(SALES.key).alias("ultima"),
            count("*").alias("copias"),
        )
        .filter(col("copias") > 1)
        .select("primera", "ultima", "copias", *non_key_cols)
        .withColumn("exceso", as_money((col("copias") - 1) * revenue))
    )
