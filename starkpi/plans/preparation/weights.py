"""Expected distributions of customers, products, days and payment types, and weighted sampling from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starkpi.operators.sampling import (
    assign_category,
    lookup_factor,
    weighted_sample,
    with_weights,
)
from starkpi.schema import CUSTOMERS, PRODUCTS, Table
from starkpi.star import Star

# Relative sales frequency by customer segment and by product category.
SEGMENT_FACTORS = {"Premium": 4.5, "B2B": 2.0, "B2C": 1.0}
CATEGORY_FACTORS = {
    "Consumibles": 4.0,
    "Papelería": 3.5,
    "Tecnología": 2.0,
    "Equipamiento": 1.5,
    "Mobiliario": 1.0,
}

# Relative sales volume on a business day, by month number and by year. Unlisted years default to 1.
MONTH_FACTORS = {
    1: 0.70,
    2: 0.70,
    3: 0.80,
    4: 0.85,
    5: 0.88,
    6: 0.90,
    7: 0.80,
    8: 0.82,
    9: 0.88,
    10: 1.05,
    11: 1.25,
    12: 1.40,
}
YEAR_FACTORS = {2024: 1.15}

# Segment distribution within each region and overall payment type distribution, in percent.
SEGMENT_MIX = {
    "AMBA": {"Premium": 20, "B2B": 55, "B2C": 25},
    "Centro": {"Premium": 12, "B2B": 58, "B2C": 30},
    "NOA": {"Premium": 5, "B2B": 55, "B2C": 40},
    "NEA": {"Premium": 3, "B2B": 52, "B2C": 45},
    "Patagonia": {"Premium": 8, "B2B": 57, "B2C": 35},
    "Cuyo": {"Premium": 7, "B2B": 58, "B2C": 35},
}
PAYMENT_MIX = {
    "Transferencia": 42,
    "Tarjeta de crédito": 30,
    "Cheque": 20,
    "Efectivo": 8,
}


def compute_category_weights(
    star: Star,
    segment_factors: Mapping[str, float] = SEGMENT_FACTORS,
    category_factors: Mapping[str, float] = CATEGORY_FACTORS,
) -> DataFrame:
    """Compute the factor and sampling weight of every customer and product. Unlisted labels get zero weight."""

    def compute_weights(df: DataFrame, table: Table, factor: Column) -> DataFrame:
        id_cols = [lit(table.name).alias("tabla"), col(table.key).alias("clave")]
        return with_weights(df, factor).select(*id_cols, "factor", "peso")

    customer_weights = compute_weights(
        star.customers, CUSTOMERS, lookup_factor(col("segmento"), segment_factors)
    )
    return customer_weights.unionByName(
        compute_weights(
            star.products, PRODUCTS, lookup_factor(col("categoria"), category_factors)
        )
    )


def day_factor(
    by_month: Mapping[int, float] = MONTH_FACTORS,
    by_year: Mapping[int, float] = YEAR_FACTORS,
) -> Column:
    """Return a calendar day's relative sales volume: month factor times year factor, or 0 on weekends."""
    weekday_flag = 1 - col("es_fin_semana")
    return (
        lookup_factor(col("mes"), by_month, 1.0)
        * lookup_factor(col("anio"), by_year, 1.0)
        * weekday_flag
    )


def compute_seasonal_weights(
    calendar: DataFrame,
    by_month: Mapping[int, float] = MONTH_FACTORS,
    by_year: Mapping[int, float] = YEAR_FACTORS,
) -> DataFrame:
    """Compute each day's factor and its share of expected sales across the whole calendar."""
    return with_weights(calendar, day_factor(by_month, by_year)).select(
        "fecha", "factor", "peso"
    )


def sample_customers(
    customers: DataFrame,
    n: int,
    seed: int,
    segment_factors: Mapping[str, float] = SEGMENT_FACTORS,
) -> DataFrame:
    """Draw a deterministic sample of `n` customers with replacement, weighted by segment purchase frequency."""
    weight = lookup_factor(col("segmento"), segment_factors)
    return weighted_sample(
        customers.select("id_cliente", "segmento"), "id_cliente", weight, n, seed
    )


def assign_segments(customers: DataFrame, seed: int) -> DataFrame:
    """Sample each customer's segment from their region's distribution and, independently, a payment type."""
    assignments = customers.select("id_cliente", "region")
    assignments = assign_category(
        assignments,
        "id_cliente",
        "segmento_asignado",
        SEGMENT_MIX,
        seed,
        given="region",
    )
    return assign_category(
        assignments, "id_cliente", "tipo_pago_asignado", PAYMENT_MIX, seed
    )
