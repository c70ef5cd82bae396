"""Agent zone history, derived from sales because the agent dimension stores only the current zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, row_number

from starkpi.functions.dates import month_label, month_start
from starkpi.star import Star


def build_zone_history(star: Star) -> DataFrame:
    """Return one row per known agent and period of successive active months with the same primary zone.

    A month's primary zone is the one with the most sales of any status, with ties broken by zone name. A
    few sales in another zone therefore do not start a period, and months without sales do not end one.
    `ventas` counts the period's sales in its zone. `desactualizado` flags a latest period whose zone differs
    from the agent dimension: reports by agent zone and role filters then assign those sales to different zones.
    """
    zone_rank_window = Window.partitionBy("id_agente", "month").orderBy(
        desc("sales"), "zona"
    )
    primary_zones = (
        star.sales.dropna(subset=["id_agente", "fecha", "zona"])
        .groupBy("id_agente", month_start("fecha").alias("month"), "zona")
        .agg(count("*").alias("sales"))
        .withColumn("place", row_number().over(zone_rank_window))
        .filter(col("place") == 1)
    )
    # Each window partition holds at most one row per month, regardless of the agent's sales volume.
    agent_window = Window.partitionBy("id_agente").orderBy("month")
    flags = {
        "moved": lag("zona").over(agent_window) != col("zona"),
        "is_last": lead("month").over(agent_window).isNull(),
    }
    periods = (
        primary_zones.withColumns(flags)
        .withColumn("etapa", (count_if("moved").over(agent_window) + 1).cast("int"))
        .groupBy("id_agente", "etapa", "zona")
        .agg(
            month_label(F.min("month")).alias("desde"),
            month_label(F.max("month")).alias("hasta"),
            F.sum("sales").alias("ventas"),
            F.max("is_last").alias("vigente"),
        )
    )
    current_zones = star.agents.select("id_agente", col("zona").alias("present"))
    is_stale = col("vigente") & ~col("zona").eqNullSafe(col("present"))
    return periods.join(current_zones, "id_agente").select(
        *periods.columns, is_stale.alias("desactualizado")
    )
