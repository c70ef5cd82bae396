"""Customer lifetime value and revenue concentration."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starkpi.functions.dates import month_label, month_start, whole_months_between
from starkpi.functions.numbers import as_money, ratio, zero_if_null
from starkpi.operators.concentration import A_SHARE, B_SHARE, with_abc_class
from starkpi.operators.joins import join_dimensions
from starkpi.star import Star


def compute_cohort_lifetime_value(star: Star) -> DataFrame:
    """Compute revenue, margin and cumulative margin per customer by first-purchase cohort and month offset.

    Null amounts and costs are treated as zero.
    """
    grain_cols = ["id_cliente", "fecha"]
    sales = star.completed(*grain_cols).select(
        *grain_cols, "id_producto", "cantidad", "monto_total"
    )
    # Pre-aggregate by customer and day so that window partitions are bounded by the number of days, even under skew.
    customer_days = (
        join_dimensions(
            sales, {"id_producto": star.products.select("id_producto", "costo")}
        )
        .groupBy(*grain_cols)
        .agg(
            F.sum("monto_total").alias("revenue"),
            F.sum(col("cantidad") * col("costo")).alias("cost"),
        )
        .withColumn("joined", F.min("fecha").over(Window.partitionBy("id_cliente")))
    )
    revenue = as_money(zero_if_null(F.sum("revenue")))
    cost = as_money(zero_if_null(F.sum("cost")))
    month_offset = whole_months_between("joined", "fecha")
    cohort_months = customer_days.groupBy(
        month_start("joined").alias("cohort"), month_offset.alias("mes")
    ).agg(
        count_if(col("fecha") == col("joined")).alias("newcomers"),
        revenue.alias("ventas"),
        as_money(revenue - cost).alias("margen"),
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("mes")
    return cohort_months.select(
        month_label("cohort").alias("cohorte"),
        "mes",
        F.sum("newcomers").over(cumulative_window).alias("clientes_iniciales"),
        "ventas",
        "margen",
        as_money(F.sum("margen").over(cumulative_window)).alias("margen_acumulado"),
    ).withColumn("valor_por_cliente", ratio("margen_acumulado", "clientes_iniciales"))


def compute_revenue_concentration(
    star: Star, a_share: Decimal = A_SHARE, b_share: Decimal = B_SHARE
) -> DataFrame:
    """Rank known customers with positive revenue in descending order and assign ABC classes.

    A customer is in class A if the cumulative revenue share of higher-ranked customers is below `a_share`,
    in class B if it is below `b_share`, and in class C otherwise.
    """
    customer_revenue = (
        star.completed("id_cliente")
        .groupBy("id_cliente")
        .agg(as_money(F.sum("monto_total")).alias("total_ventas"))
    )
    known_customers = customer_revenue.join(star.customers, "id_cliente", "left_semi")
    classified = with_abc_class(
        known_customers, "id_cliente", "total_ventas", a_share, b_share
    )
    return classified.withColumnRenamed("acumulado", "ventas_acumuladas")
