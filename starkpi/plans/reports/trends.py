"""Revenue trend reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lag,
    month,
    when,
)

from starkpi.functions.numbers import percent_change, rounded_ratio, whole
from starkpi.plans import defaults
from starkpi.star import Star


def monthly_sales(star: Star) -> DataFrame:
    """Return revenue, transactions, distinct customers and average sale for each calendar month with sales.

    MoM and YoY changes use lags of one and twelve rows, so months without sales are skipped.
    """
    calendar_df = star.calendar.select(
        "fecha", "anio_mes", "nombre_mes", col("anio").cast("int")
    )
    monthly_df = (
        star.completed()
        .join(broadcast(calendar_df), "fecha")
        .groupBy("anio_mes", "nombre_mes", "anio")
        .agg(
            F.sum("monto_total").alias("revenue"),
            count("monto_total").alias("amounts"),
            count("*").alias("transacciones"),
            count_distinct("id_cliente").alias("clientes_unicos"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("anio_mes")
    monthly_df = monthly_df.withColumns(
        {
            "previous": lag("revenue", 1).over(month_window),
            "year_ago": lag("revenue", 12).over(month_window),
        }
    )
    return monthly_df.select(
        "anio_mes",
        "nombre_mes",
        "anio",
        whole("revenue").alias("ventas_total"),
        "transacciones",
        "clientes_unicos",
        rounded_ratio("revenue", "amounts", 0).alias("ticket_promedio"),
        whole("previous").alias("mes_anterior"),
        percent_change("revenue", "previous", 2).alias("variacion_mom_pct"),
        percent_change("revenue", "year_ago", 2).alias("variacion_yoy_pct"),
    ).orderBy("anio_mes")


def ytd_comparison(
    star: Star, year: int = defaults.YEAR, base_year: int = defaults.BASE_YEAR
) -> DataFrame:
    """Compare monthly and year-to-date revenue of `year` with `base_year`, for the months with sales in `year`.

    If a month has no sales in the base year, all base-year columns are null, including the year-to-date total.
    """
    if year == base_year:
        raise ValueError("the two years must differ")
    in_year, in_base_year = (
        col("fecha").between(date(y, 1, 1), date(y, 12, 31)) for y in (year, base_year)
    )
    monthly_df = (
        star.completed()
        .filter(in_year | in_base_year)
        .groupBy(month("fecha").alias("mes"))
        .agg(
            F.sum(when(in_year, col("monto_total"))).alias("current"),
            F.sum(when(in_base_year, col("monto_total"))).alias("base"),
            F.max(in_year).alias("traded"),
            F.max(in_base_year).alias("base_traded"),
        )
    )
    # An unpartitioned window is safe here: there are at most twelve rows.
    ytd_window = Window.orderBy("mes")
    monthly_df = monthly_df.withColumns(
        {
            "current_ytd": F.sum("current").over(ytd_window),
            "base_ytd": when(col("base_traded"), F.sum("base").over(ytd_window)),
        }
    )
    return (
        monthly_df.filter("traded")
        .select(
            "mes",
            whole("current").alias(f"ventas_{year}"),
            whole("base").alias(f"ventas_{base_year}"),
            percent_change("current", "base", 2).alias("crecimiento_mes_pct"),
            whole("current_ytd").alias(f"ytd_{year}"),
            whole("base_ytd").alias(f"ytd_{base_year}"),
            percent_change("current_ytd", "base_ytd", 2).alias("crecimiento_ytd_pct"),
        )
        .orderBy("mes")
    )


def summarise_sales(star: Star, split_date: date = defaults.YEAR_START) -> DataFrame:
    """Return one row of control totals: revenue, transactions, average sale, and revenue before and from `split_date`."""
    amount = col("monto_total")
    return star.completed().agg(
        whole(F.sum(amount)).alias("ventas_total"),
        count("*").alias("transacciones"),
        rounded_ratio(F.sum(amount), count(amount), 0).alias("ticket_promedio"),
        whole(F.sum(when(col("fecha") < split_date, amount))).alias("ventas_antes"),
        whole(F.sum(when(col("fecha") >= split_date, amount))).alias("ventas_desde"),
    )
