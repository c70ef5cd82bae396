"""Detection of daily sales volume anomalies, which may indicate a missing or duplicated batch, or a holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    size,
    sort_array,
    weekday,
    when,
)

from starkpi.functions.numbers import zero_if_null
from starkpi.operators.joins import join_null_safe
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.star import Star


def detect_volume_anomalies(
    star: Star, weeks: int = 7, num_stddevs: int = 5, min_change: float = 0.5
) -> DataFrame:
    """Return the zones and calendar days with an anomalous sales count, including sales of any status.

    The baseline (`habitual`) is the median for the same weekday over the previous `weeks` weeks, so one outlier
    does not skew later days. A day is flagged if it deviates by more than the fraction `min_change` of the
    baseline and by more than `num_stddevs` Poisson standard deviations, estimated as sqrt(baseline + 1).
    Days without a full lookback window are skipped. Sales with a null zone are treated as a separate zone.
    """
    if weeks < 1:
        raise ValueError("at least one week of history is needed")
    daily_counts_df = checkpoint_eagerly(
        star.sales.groupBy("zona", "fecha").agg(count("*").alias("filas"))
    )
    all_days = star.calendar.agg(collect_list("fecha")).scalar()
    date_spine_df = (
        daily_counts_df.select("zona")
        .distinct()
        .withColumn("days", all_days)
        .select("zona", explode("days").alias("fecha"))
    )

    lookback_window = (
        Window.partitionBy("zona", weekday("fecha"))
        .orderBy("fecha")
        .rowsBetween(-weeks, -1)
    )
    median = (get("history", (weeks - 1) // 2) + get("history", weeks // 2)) / 2
    baseline = col("habitual")
    delta = col("filas") - col("habitual")
    return (
        join_null_safe(date_spine_df, daily_counts_df, ["zona", "fecha"], "left")
        .withColumn("filas", zero_if_null("filas"))
        .withColumn("history", sort_array(collect_list("filas").over(lookback_window)))
        .filter(size("history") == weeks)
        .withColumn("habitual", median)
        .filter(
            (F.abs(delta) > baseline * min_change)
            & (delta * delta > (baseline + 1) * num_stddevs**2)
        )
        .select(
            "zona",
            "fecha",
            "filas",
            "habitual",
            when(delta > 0, "exceso").otherwise("falta").alias("desvio"),
        )
    )
