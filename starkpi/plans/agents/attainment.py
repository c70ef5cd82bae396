"""Monthly target attainment."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from starkpi.functions.dates import month_label
from starkpi.functions.numbers import as_money, ratio, zero_if_null
from starkpi.operators.joins import join_null_safe
from starkpi.plans.preparation.weights import MONTH_FACTORS, day_factor
from starkpi.star import Star


def _monthly_agent_revenue(star: Star) -> DataFrame:
    """Aggregate `revenue` from completed sales by agent and calendar month, omitting months without sales."""
    sales = star.completed("id_agente").join(
        broadcast(star.calendar.select("fecha", "anio_mes")), "fecha"
    )
    return sales.groupBy("id_agente", "anio_mes").agg(
        F.sum("monto_total").alias("revenue")
    )


def find_shortfall_streaks(
    star: Star, threshold: Decimal = Decimal("0.8"), min_months: int = 3
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months with an agent's attainment below `threshold`.

    Months are counted from the agent's hire month, and months without sales count as zero revenue.
    `faltante` is the streak's shortfall against the full target, and `vigente` flags ongoing streaks.
    """
    month_labels = star.calendar.agg(sort_array(collect_set("anio_mes"))).scalar()
    agent_months = (
        star.agents.filter(col("target_mensual") > 0)
        .withColumn("labels", month_labels)
        .select("*", posexplode("labels").alias("position", "anio_mes"))
        .filter(
            col("fecha_ingreso").isNull()
            | (col("anio_mes") >= month_label("fecha_ingreso"))
        )
        .withColumn("is_last", col("position") == size("labels") - 1)
        .select("id_agente", "anio_mes", "target_mensual", "position", "is_last")
    )
    monthly_revenue = agent_months.join(
        _monthly_agent_revenue(star), ["id_agente", "anio_mes"], "left"
    )
    shortfall_months = monthly_revenue.filter(
        zero_if_null("revenue") < col("target_mensual") * threshold
    )

    # Gaps and islands: calendar position minus row number is constant across consecutive shortfall months.
    streak_id = col("position") - row_number().over(
        Window.partitionBy("id_agente").orderBy("position")
    )
    return (
        shortfall_months.withColumn("run", streak_id)
        .groupBy("id_agente", "run")
        .agg(
            F.min("anio_mes").alias("desde"),
            F.max("anio_mes").alias("hasta"),
            count("*").cast("int").alias("meses"),
            as_money(F.sum(col("target_mensual") - zero_if_null("revenue"))).alias(
                "faltante"
            ),
            F.max("is_last").alias("vigente"),
        )
        .filter(col("meses") >= min_months)
        .drop("run")
    )


def compute_seasonal_attainment(
    star: Star, month_factors: Mapping[int, float] = MONTH_FACTORS
) -> DataFrame:
    """Compare each manager's monthly revenue with the month's seasonal share of the team's annual target."""
    weights = star.calendar.groupBy("anio", "anio_mes").agg(
        F.sum(day_factor(month_factors, {})).alias("weight")
    )
    shares = weights.withColumn(
        "share", ratio("weight", F.sum("weight").over(Window.partitionBy("anio")))
    )
    teams = star.agents.groupBy("gerente").agg(
        count("*").alias("agentes"), F.sum("target_mensual").alias("target")
    )
    targets = (
        teams.withColumn(
            "months", shares.agg(collect_list(struct("anio_mes", "share"))).scalar()
        )
        .select("gerente", "agentes", "target", inline("months"))
        .withColumn("target_estacional", 12 * col("target") * col("share"))
    )
    team_sales = (
        _monthly_agent_revenue(star)
        .join(star.agents, "id_agente")
        .groupBy("gerente", "anio_mes")
    )
    team_sales = team_sales.agg(as_money(F.sum("revenue")).alias("total_ventas"))
    return join_null_safe(targets, team_sales, ["gerente", "anio_mes"], "left").select(
        "gerente",
        "anio_mes",
        "agentes",
        "target_estacional",
        "total_ventas",
        ratio("total_ventas", "target_estacional").alias("cumplimiento"),
    )
