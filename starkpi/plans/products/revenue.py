"""Revenue analysis by category: price-volume bridge and sale amount percentiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from starkpi.functions.numbers import as_money, rounded_ratio, zero_if_null
from starkpi.operators.joins import join_dimensions
from starkpi.plans import defaults
from starkpi.schema import SALES
from starkpi.star import Star

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_price_volume_bridge(
    star: Star, year: int = defaults.YEAR, base_year: int = defaults.BASE_YEAR
) -> DataFrame:
    """Decompose each category's revenue change into volume, price and assortment effects.

    For products sold in both years, the volume effect is the change in units at the base year's mean price, and the
    price effect is the remainder. All other change is the assortment effect. The three sum exactly to the total.
    """
    if year == base_year:
        raise ValueError("the two years must differ")
    in_base_year, in_year = (
        col("fecha").between(date(y, 1, 1), date(y, 12, 31)) for y in (base_year, year)
    )
    period_aggs = [
        zero_if_null(F.sum(when(in_period, col(column)))).alias(f"{period}_{metric}")
        for period, in_period in {"old": in_base_year, "new": in_year}.items()
        for metric, column in {"units": "cantidad", "revenue": "monto_total"}.items()
    ]
    sales = star.completed("cantidad", "monto_total", "id_producto").filter(
        in_base_year | in_year
    )
    products = (
        sales.groupBy("id_producto")
        .agg(*period_aggs)
        .join(star.products, "id_producto")
    )

    sold_in_both_years = (col("old_units") > 0) & (col("new_units") > 0)
    units_delta = col("new_units") - col("old_units")
    volume_effect = when(
        sold_in_both_years,
        rounded_ratio(units_delta * col("old_revenue"), "old_units", 2),
    )
    revenue_delta = col("new_revenue") - col("old_revenue")
    effects = {
        f"ventas_{base_year}": col("old_revenue"),
        f"ventas_{year}": col("new_revenue"),
        "efecto_volumen": col("volume"),
        "efecto_precio": revenue_delta - col("volume"),
        "efecto_surtido": when(~sold_in_both_years, revenue_delta),
    }
    totals = [
        as_money(zero_if_null(F.sum(effect))).alias(name)
        for name, effect in effects.items()
    ]
    return (
        products.withColumn("volume", volume_effect).groupBy("categoria").agg(*totals)
    )


def estimate_ticket_percentiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of sale amounts by category and customer segment.

    Each percentile is an observed amount, with a relative rank error of at most 1 / `accuracy`.
    """
    sales = join_dimensions(
        star.completed("monto_total").select(
            "id_producto", "id_cliente", "monto_total"
        ),
        {
            "id_producto": star.products.select("id_producto", "categoria"),
            "id_cliente": star.customers.select("id_cliente", "segmento"),
        },
    )
    # The quantile sketch stores doubles, so convert to integer cents, which doubles represent exactly.
    cents = (col("monto_total") * 100).cast("bigint")
    stats = sales.groupBy("categoria", "segmento").agg(
        count("*").alias("transacciones"),
        F.min("monto_total").alias("minimo"),
        percentile_approx(cents, list(PERCENTILES.values()), accuracy).alias("cents"),
        F.max("monto_total").alias("maximo"),
    )
    percentile_cols = [
        (col("cents")[i].cast("decimal(14,0)") / 100)
        .cast(SALES.types["monto_total"])
        .alias(name)
        for i, name in enumerate(PERCENTILES)
    ]
    return stats.select(
        "categoria", "segmento", "transacciones", "minimo", *percentile_cols, "maximo"
    )
