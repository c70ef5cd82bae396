"""Active customer counts, retention, churn and segment migration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    lit,
    unix_date,
    when,
)

from starkpi.functions.dates import month_index
from starkpi.functions.numbers import as_money, ratio, whole, zero_if_null
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.operators.ordering import with_ntiles
from starkpi.plans import defaults
from starkpi.plans.reports.rfm import rfm_segment, value_score
from starkpi.star import Star


def compute_monthly_flows(star: Star) -> DataFrame:
    """Count active customers (split into new, retained and reactivated) and churned customers per calendar month."""
    month = col("month")
    active = (
        star.completed("fecha", "id_cliente")
        .select("id_cliente", month_index("fecha").alias("month"))
        .distinct()
    )
    month_gap = month - F.lag(month).over(
        Window.partitionBy("id_cliente").orderBy(month)
    )
    counts = (
        active.withColumn("away", month_gap)
        .groupBy(month)
        .agg(
            count("*").alias("activos"),
            count_if(col("away").isNull()).alias("nuevos"),
            count_if(col("away") == 1).alias("retenidos"),
            count_if(col("away") > 1).alias("reactivados"),
        )
    )
    # Emit each month's counts for both that month and the next, which needs them to compute churn.
    lagged_counts = counts.withColumn("later", explode(lit([0, 1]))).withColumn(
        "month", month + col("later")
    )
    months = star.calendar.select(
        "anio_mes", month_index("fecha").alias("month")
    ).distinct()

    def sum_counts(column: str, lag: int = 0) -> Column:
        return zero_if_null(F.sum(when(col("later") == lag, col(column))))

    return (
        months.join(lagged_counts, "month", "left")
        .groupBy("anio_mes")
        .agg(
            *[
                sum_counts(column).alias(column)
                for column in ["activos", "nuevos", "retenidos", "reactivados"]
            ],
            (sum_counts("activos", lag=1) - sum_counts("retenidos")).alias("perdidos"),
        )
    )


def compute_rolling_active_customers(star: Star, days: int = 90) -> DataFrame:
    """Compute active customers and revenue over the trailing `days` for each calendar day and segment.

    To avoid exploding each sale across its window, the count is a running sum of entries minus exits. A
    customer enters on a purchase that follows a full window of inactivity, and exits once another full
    window passes without a purchase.
    """
    day = col("day")
    customer_window = Window.partitionBy("id_cliente").orderBy("day")
    customer_days = (
        star.completed("fecha", "id_cliente")
        .groupBy("id_cliente", unix_date("fecha").alias("day"))
        .agg(F.sum("monto_total").alias("revenue"))
        .join(star.customers.select("id_cliente", "segmento"), "id_cliente")
        .withColumns(
            {
                "enters": coalesce(
                    day - F.lag(day).over(customer_window) > days, lit(True)
                ),
                "will_leave": coalesce(
                    lead(day).over(customer_window) - day > days, lit(True)
                ),
            }
        )
    )
    all_days = star.calendar.agg(collect_list(unix_date("fecha"))).scalar()
    date_spine = (
        star.customers.select("segmento").distinct().withColumn("days", all_days)
    )
    date_spine = date_spine.select(
        "segmento", explode("days").alias("day"), lit(True).alias("shown")
    )
    daily = (
        customer_days.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("segmento", day)
        .agg(
            count_if("enters").alias("entered"),
            count_if("will_leave").alias("leaving"),
            F.sum("revenue").alias("revenue"),
            F.max("shown").alias("shown"),
        )
    )
    segment_window = Window.partitionBy("segmento").orderBy(day)
    cumulative_exits = zero_if_null(
        F.sum("leaving").over(
            segment_window.rangeBetween(Window.unboundedPreceding, -days)
        )
    )
    return (
        daily.select(
            date_from_unix_date(day).alias("fecha"),
            "segmento",
            (F.sum("entered").over(segment_window) - cumulative_exits).alias(
                "clientes_activos"
            ),
            as_money(
                F.sum("revenue").over(segment_window.rangeBetween(1 - days, 0))
            ).alias(f"ventas_{days}d"),
            "shown",
        )
        .filter("shown")
        .drop("shown")
    )


def compute_segment_migration(
    star: Star, from_year: int = defaults.BASE_YEAR, to_year: int = defaults.YEAR
) -> DataFrame:
    """Count customer transitions between RFM segments from the end of `from_year` to the end of `to_year`.

    Customers with no purchases by the end of `from_year` have a null source segment.
    """
    if from_year >= to_year:
        raise ValueError("from_year must come before to_year")
    years = (from_year, to_year)
    scores = {}
    for year in years:
        within_cutoff = col("fecha") <= date(year, 12, 31)
        value = value_score(whole(F.sum(when(within_cutoff, col("monto_total")))))
        scores[f"recency_{year}"] = unix_date(F.max(when(within_cutoff, col("fecha"))))
        scores[f"frequency_{year}"] = F.sum(when(within_cutoff, 1))
        scores[f"value_{year}"] = when(F.max(within_cutoff), value)

    sales = star.completed("id_cliente").filter(col("fecha") <= date(to_year, 12, 31))
    customer_rfm = sales.groupBy("id_cliente").agg(
        *[score.alias(name) for name, score in scores.items()]
    )
    customer_rfm = checkpoint_eagerly(
        customer_rfm.join(star.customers, "id_cliente", "left_semi")
    )
    rfm_ntiles = with_ntiles(
        customer_rfm, "id_cliente", {name: col(name) for name in scores}
    )

    segments = [
        rfm_segment(
            col(f"recency_{y}"), col(f"frequency_{y}"), col(f"value_{y}")
        ).alias(f"segmento_{y}")
        for y in years
    ]
    transitions = rfm_ntiles.groupBy(*segments).agg(count("*").alias("clientes"))
    source_segment_total = F.sum("clientes").over(
        Window.partitionBy(f"segmento_{from_year}")
    )
    return transitions.withColumn("proporcion", ratio("clientes", source_segment_total))
