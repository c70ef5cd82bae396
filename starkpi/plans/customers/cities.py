"""Sales by city, using collation to merge spelling variants of a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starkpi.functions.numbers import as_money
from starkpi.functions.text import collate_lenient
from starkpi.schema import COMPLETED
from starkpi.star import Star


def aggregate_sales_by_city(star: Star) -> DataFrame:
    """Aggregate known customers' completed sales by city and payment type, ignoring case and accents.

    Each group is labelled with its first spelling in code-point order.
    """
    # Collated comparison is slow, so pre-aggregate on the exact strings first.
    per_customer = (
        star.sales.groupBy("id_cliente", "tipo_pago", "estado")
        .agg(count("*").alias("rows"), F.sum("monto_total").alias("revenue"))
        .filter((col("estado") == COMPLETED) | (collate_lenient("estado") == COMPLETED))
        .groupBy("id_cliente", collate_lenient("tipo_pago").alias("payment"))
        .agg(
            F.min("tipo_pago").alias("tipo_pago"),
            F.sum("rows").alias("rows"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Each customer has one city, so customer counts are additive across a city's spelling variants.
    per_spelling = (
        per_customer.join(star.customers.select("id_cliente", "ciudad"), "id_cliente")
        .groupBy("ciudad", "tipo_pago")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        per_spelling.groupBy(
            collate_lenient("ciudad").alias("city"),
            collate_lenient("tipo_pago").alias("payment"),
        )
        .agg(
            F.min("ciudad").alias("ciudad"),
            F.min("tipo_pago").alias("tipo_pago"),
            F.sum("rows").alias("transacciones"),
            F.sum("customers").alias("clientes_unicos"),
            as_money(F.sum("revenue")).alias("total_ventas"),
        )
        .drop("city", "payment")
    )
