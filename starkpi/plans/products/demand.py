"""ABC-XYZ classification of products by revenue and demand variability."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, sqrt, when

from starkpi.functions.numbers import as_money, ratio, zero_if_null
from starkpi.operators.concentration import with_abc_class
from starkpi.star import Star


def classify_demand(
    star: Star, x_threshold: Decimal = Decimal("0.5"), y_threshold: Decimal = Decimal(1)
) -> DataFrame:
    """Assign ABC and XYZ classes to each known product with positive revenue within the calendar.

    `clase` is A, B or C by cumulative share of revenue. `regularidad` is X if the coefficient of variation
    of monthly units (`variacion`) is below `x_threshold`, Y if below `y_threshold`, and Z otherwise. Calendar
    months without sales count as 0. AX products are worth stocking; CZ products are not.
    """
    days = broadcast(star.calendar.select("fecha", "anio_mes"))
    monthly_sales = (
        star.completed("id_producto")
        .join(days, "fecha")
        .groupBy("id_producto", "anio_mes")
        .agg(
            F.sum("monto_total").alias("revenue"),
            zero_if_null(F.sum("cantidad")).alias("units"),
        )
    )
    product_totals = monthly_sales.groupBy("id_producto").agg(
        as_money(F.sum("revenue")).alias("total_ventas"),
        F.sum("units").alias("unidades"),
        F.sum(_squared("units")).alias("squares"),
    )
    products = product_totals.join(
        star.products.select("id_producto", "categoria"), "id_producto"
    )
    classified = with_abc_class(products, "id_producto", "total_ventas")

    # Compare squared integers so that rounding cannot misclassify a product that is exactly on a threshold.
    month_count = star.calendar.agg(count_distinct("anio_mes")).scalar()
    scaled_variance = when(
        col("unidades") > 0, month_count * col("squares") - _squared("unidades")
    )

    def is_cv_below(threshold: Decimal) -> Column:
        numerator, denominator = threshold.as_integer_ratio()
        return col("spread") * denominator**2 < _squared("unidades") * numerator**2

    return classified.withColumn("spread", scaled_variance).select(
        "id_producto",
        "categoria",
        "total_ventas",
        "unidades",
        "clase",
        ratio(sqrt("spread"), "unidades").alias("variacion"),
        when(is_cv_below(x_threshold), "X")
        .when(is_cv_below(y_threshold), "Y")
        .otherwise("Z")
        .alias("regularidad"),
    )


def _squared(col_name: str) -> Column:
    decimal_col = col(col_name).cast("decimal(18,0)")
    return decimal_col * decimal_col
