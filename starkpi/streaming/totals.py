"""Streaming sales aggregations by day and zone, and by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, size, when
from pyspark.sql.streaming import StreamingQuery

from starkpi.functions.dates import month_index
from starkpi.functions.numbers import as_money
from starkpi.schema import CANCELLED, COMPLETED, SALES
from starkpi.sources.versioned import VersionedTable
from starkpi.star import completed
from starkpi.streaming.sinks import AVAILABLE_NOW_TRIGGER, KeyedTable, Trigger, start

# Sales columns read by each stream.
DAILY_ZONE_INPUT = SALES.only("fecha", "zona", "cantidad", "monto_total", "estado")
CUSTOMER_ACTIVITY_INPUT = SALES.only("fecha", "id_cliente", "monto_total", "estado")


def daily_zone_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        VersionedTable(spark, f"{location}/ventas_diarias"), ["fecha", "zona"]
    )


def track_daily_zone_sales(
    sales: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert completed revenue, units and transactions, plus cancelled and total counts, into `daily_zone_table`."""
    is_completed = col("estado") == COMPLETED
    daily_totals = sales.groupBy("fecha", "zona").agg(
        as_money(F.sum(when(is_completed, col("monto_total")))).alias("total_ventas"),
        F.sum(when(is_completed, col("cantidad"))).alias("unidades"),
        count_if(is_completed).alias("transacciones"),
        count_if(col("estado") == CANCELLED).alias("anuladas"),
        count("*").alias("filas"),
    )
    table = daily_zone_table(sales.sparkSession, location).declare(daily_totals)
    return start(daily_totals, location, table.upsert, trigger, small_state=True)


def customer_activity_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        VersionedTable(spark, f"{location}/actividad_clientes"), ["id_cliente"]
    )


def track_customer_activity(
    sales: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert frequency, total value, first and last purchase dates and active months into `customer_activity_table`."""
    customer_activity = (
        completed(sales, "id_cliente")
        .groupBy("id_cliente")
        .agg(
            count("*").alias("frecuencia"),
            as_money(F.sum("monto_total")).alias("valor_total"),
            F.min("fecha").alias("primera_compra"),
            F.max("fecha").alias("ultima_compra"),
            size(collect_set(month_index("fecha"))).alias("meses_activos"),
        )
    )
    table = customer_activity_table(sales.sparkSession, location).declare(
        customer_activity
    )
    return start(customer_activity, location, table.upsert, trigger)
