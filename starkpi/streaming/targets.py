"""Track the date each agent reaches their monthly target, updating it as late sales and returns arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    date_add,
    dayofmonth,
    element_at,
    get,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money
from starkpi.schema import SALES
from starkpi.sources.versioned import VersionedTable
from starkpi.star import completed
from starkpi.streaming.sinks import AVAILABLE_NOW_TRIGGER, KeyedTable, Trigger, start

# Sales columns read by the stream.
TARGETS_INPUT = SALES.only("fecha", "id_agente", "monto_total", "estado")

_DAYS_OF_MONTH = range(1, 32)


def _targets_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        VersionedTable(spark, f"{location}/targets_logrados"), ["id_agente", "anio_mes"]
    )


def read_reached_targets(spark: SparkSession, location: str) -> DataFrame:
    """Return the agent-months whose target has been reached, based on the data processed so far."""
    return _targets_table(spark, location).read().filter(col("fecha_logro").isNotNull())


def track_targets(
    sales: DataFrame,
    agents: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that updates the table behind `read_reached_targets` for agents with a positive target.

    State per agent-month has a fixed size: month-to-date sales, in cents, for each of 31 days. Every
    changed month is upserted, which can revise or retract a previously reported attainment date.
    """
    dated_sales = completed(sales, "fecha", "monto_total", "id_agente").select(
        "id_agente",
        month_start("fecha").alias("month"),
        dayofmonth("fecha").alias("day"),
        (col("monto_total") * 100).cast("bigint").alias("cents"),
    )
    mtd_sums = [
        F.sum(when(col("day") <= day, col("cents")).otherwise(0))
        for day in _DAYS_OF_MONTH
    ]
    mtd_sales = dated_sales.groupBy("id_agente", "month").agg(
        array(*mtd_sums).alias("to_date")
    )
    targets = agents.filter(col("target_mensual") > 0).select(
        "id_agente", "target_mensual"
    )
    table = _targets_table(sales.sparkSession, location).declare(
        _evaluate_targets(mtd_sales, targets)
    )
    return start(
        mtd_sales,
        location,
        lambda df, batch: table.upsert(_evaluate_targets(df, targets), batch),
        trigger,
    )


def _evaluate_targets(mtd_sales: DataFrame, targets: DataFrame) -> DataFrame:
    def cents_to_money(cents: Column) -> Column:
        return as_money(cents.cast("decimal(19,0)") / 100)

    target_cents = (col("target_mensual") * 100).cast("bigint")
    first_day = array_position(
        transform("to_date", lambda cents: cents >= col("goal")), True
    ).cast("int")
    joined_df = mtd_sales.join(
        targets.withColumn("goal", target_cents), "id_agente"
    ).withColumn("first_day", first_day)
    day_offset = when(col("first_day") > 0, col("first_day") - 1)
    return joined_df.select(
        "id_agente",
        month_label("month").alias("anio_mes"),
        "target_mensual",
        date_add("month", day_offset).alias("fecha_logro"),
        cents_to_money(get("to_date", day_offset)).alias("ventas_al_logro"),
        cents_to_money(element_at("to_date", -1)).alias("ventas_mes"),
    )
