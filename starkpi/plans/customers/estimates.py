"""Approximate customer metrics that use bounded-size sketches to reduce cost at high cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    substring_index,
    unix_date,
    when,
    xxhash64,
)

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.star import Star

# 2^14 registers per sketch: at most 16 KB, and a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

_GROUPING_LEVELS = {
    "mes_zona": ["anio_mes", "zona"],
    "mes": ["anio_mes"],
    "anio": ["anio"],
    "zona": ["zona"],
    "total": [],
}


def build_customer_sketches(star: Star) -> DataFrame:
    """Count completed sales and build a HyperLogLog sketch of their customers for each month and zone."""
    return (
        star.completed("fecha", "id_cliente")
        .groupBy(month_start("fecha").alias("anio_mes"), "zona")
        .agg(
            count("*").alias("transacciones"),
            hll_sketch_agg(xxhash64("id_cliente"), SKETCH_BITS).alias("clientes"),
        )
        .withColumn("anio_mes", month_label("anio_mes"))
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge `build_customer_sketches` output into estimates by month and zone, month, year, zone and overall."""
    columns = ["anio_mes", "anio", "zona"]
    level_labels = [
        when(
            grouping_id()
            == sum(
                4 >> i for i, column in enumerate(columns) if column not in group_cols
            ),
            name,
        )
        for name, group_cols in _GROUPING_LEVELS.items()
    ]
    return (
        sketches.withColumn("anio", substring_index("anio_mes", "-", 1))
        .groupingSets(
            [
                [col(column) for column in group_cols]
                for group_cols in _GROUPING_LEVELS.values()
            ],
            *columns,
        )
        .agg(
            coalesce(*level_labels).alias("nivel"),
            F.sum("transacciones").alias("transacciones"),
            hll_sketch_estimate(hll_union_agg("clientes")).alias("clientes_aprox"),
        )
        .select(
            "nivel",
            coalesce("anio_mes", "anio").alias("periodo"),
            "zona",
            "transacciones",
            "clientes_aprox",
        )
    )


def compute_approx_rfm_scores(star: Star) -> DataFrame:
    """Compute exact RFM metrics per known customer and score them from 1 to 4 using approximate quartiles.

    Unlike exact ntiles, this requires no sort, and equal values always get equal scores.
    """
    customer_rfm = (
        star.completed("fecha", "monto_total", "id_cliente")
        .groupBy("id_cliente")
        .agg(
            F.max("fecha").alias("ultima_compra"),
            count("*").alias("frecuencia"),
            as_money(F.sum("monto_total")).alias("valor_total"),
        )
    )
    customer_rfm = checkpoint_eagerly(
        customer_rfm.join(star.customers, "id_cliente", "left_semi")
    )
    metrics = {
        "q_recencia": unix_date("ultima_compra"),
        "q_frecuencia": col("frecuencia"),
        "q_valor": col("valor_total").cast("double"),
    }
    quartiles = [
        percentile_approx(v, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias(n)
        for n, v in metrics.items()
    ]

    def quartile_score(name: str) -> Column:
        return sum(
            ((metrics[name] < col("cuts")[name][i]).cast("int") for i in range(3)),
            lit(1),
        )

    with_quartiles = customer_rfm.withColumn(
        "cuts", customer_rfm.agg(struct(*quartiles)).scalar()
    )
    return with_quartiles.select(
        *customer_rfm.columns, *[quartile_score(name).alias(name) for name in metrics]
    )
