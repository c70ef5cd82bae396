"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    unix_date,
    when,
)

from starkpi.functions.numbers import percent, rounded_ratio, whole
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.operators.ordering import with_ntiles
from starkpi.star import Star

# Lower than any real total, so customers with a null monetary value rank last.
_NULL_VALUE_SENTINEL = Decimal(-(10**27))


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map the three RFM quartiles (1 is best) to a segment. The first matching rule applies."""
    return (
        when((recency == 1) & (frequency == 1) & (monetary == 1), "Champions")
        .when((monetary <= 2) & (recency <= 2), "Leales de Alto Valor")
        .when((recency == 1) & (frequency >= 3), "Nuevos Prometedores")
        .when((frequency >= 3) & (recency >= 3), "En Riesgo")
        .when(recency == 4, "Perdidos")
        .when(recency.isNotNull(), "Potenciales")
    )


def value_score(value: Column) -> Column:
    """Return a customer's monetary value as a sort key for quartiles, with nulls scoring lowest."""
    return coalesce(value, lit(_NULL_VALUE_SENTINEL))


def compute_rfm_scores(star: Star, as_of: date | None = None) -> DataFrame:
    """Compute exact RFM quartiles and a segment for each customer in the dimension with a completed sale.

    Recency is measured at `as_of`, and later sales are excluded. The default is the date of the latest completed
    sale, even if its customer is not in the dimension. Ties are broken by id, so quartiles are deterministic.
    """
    sales_df = (
        star.completed()
        if as_of is None
        else star.completed().filter(col("fecha") <= as_of)
    )
    metrics_df = sales_df.groupBy("id_cliente").agg(
        count("*").alias("frecuencia"),
        whole(F.sum("monto_total")).alias("valor_total"),
        rounded_ratio(F.sum("monto_total"), count("monto_total"), 0).alias(
            "ticket_promedio"
        ),
        F.max("fecha").alias("ultima_compra"),
    )
    customers_df = star.customers.select(
        "id_cliente", "nombre", "segmento", "region", lit(True).alias("known")
    )
    metrics_df = checkpoint_eagerly(metrics_df.join(customers_df, "id_cliente", "left"))
    reference_date = (
        metrics_df.agg(F.max("ultima_compra")).scalar() if as_of is None else lit(as_of)
    )

    # Null recency sorts first, so a customer whose sales all have null dates ranks as most recent.
    scores = {
        "q_recencia": unix_date(coalesce("ultima_compra", lit(date.max))),
        "q_frecuencia": col("frecuencia"),
        "q_valor": value_score(col("valor_total")),
    }
    return with_ntiles(metrics_df.filter("known"), "id_cliente", scores).select(
        "id_cliente",
        "nombre",
        "segmento",
        "region",
        "frecuencia",
        "valor_total",
        "ticket_promedio",
        "ultima_compra",
        datediff(reference_date, "ultima_compra").alias("dias_sin_comprar"),
        *scores,
        rfm_segment(*map(col, scores)).alias("segmento_rfm"),
    )


def rfm_segments(star: Star, as_of: date | None = None) -> DataFrame:
    """Return the customer count, averages and revenue share of each segment, ordered by descending revenue."""

    def rounded_mean(column: str, scale: int) -> Column:
        return rounded_ratio(F.sum(column), count(column), scale)

    segments_df = (
        compute_rfm_scores(star, as_of)
        .groupBy("segmento_rfm")
        .agg(
            count("*").alias("cantidad_clientes"),
            rounded_mean("valor_total", 0).alias("valor_prom"),
            rounded_mean("frecuencia", 1).alias("frecuencia_prom"),
            rounded_mean("dias_sin_comprar", 0).alias("dias_inactividad_prom"),
            whole(F.sum("valor_total")).alias("valor_total_segmento"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    segments_df = segments_df.withColumn(
        "overall", F.sum("valor_total_segmento").over(Window.partitionBy())
    )
    return (
        segments_df.withColumn(
            "share_revenue_pct", percent("valor_total_segmento", "overall", 2)
        )
        .drop("overall")
        .orderBy(desc("valor_total_segmento"), "segmento_rfm")
    )
