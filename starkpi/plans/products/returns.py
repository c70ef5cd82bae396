"""Match returns to purchases. Returns are stored as negative-quantity sales with no key to the original sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when, xxhash64

from starkpi.functions.numbers import as_money
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.star import Star

_CUSTOMER_PRODUCT_KEYS = ["id_cliente", "id_producto"]
_CUSTOMER_PRODUCT_DAY_KEYS = [*_CUSTOMER_PRODUCT_KEYS, "fecha"]


def match_returns(star: Star) -> DataFrame:
    """Match each completed return to the customer's purchases of that product on or before the return date.

    `ultima_compra` is the latest purchase date, and `saldo` is the end-of-day balance of units bought minus units
    returned. `sin_respaldo` flags returns not covered by purchases, and `motivo` gives the reason: a null
    customer, product or date ('sin_cliente', 'sin_producto', 'sin_fecha'), no prior purchase ('sin_compra'),
    or more units returned than bought ('excede_compras').
    """
    returns = star.completed().filter(col("cantidad") < 0)
    returns = stage(
        returns.select(
            "id_venta",
            *_CUSTOMER_PRODUCT_DAY_KEYS,
            "cantidad",
            "monto_total",
            struct(*_CUSTOMER_PRODUCT_DAY_KEYS).alias("day"),
        )
    )
    reason = (
        when(col("id_cliente").isNull(), "sin_cliente")
        .when(col("id_producto").isNull(), "sin_producto")
        .when(col("fecha").isNull(), "sin_fecha")
        .when(col("ultima_compra").isNull(), "sin_compra")
        .when(col("saldo") < 0, "excede_compras")
    )
    return join_dimensions(
        returns, {"day": stage(_compute_daily_balances(star, returns))}
    ).select(
        "id_venta",
        *_CUSTOMER_PRODUCT_DAY_KEYS,
        (-col("cantidad").cast("bigint")).alias("unidades_devueltas"),
        as_money(-col("monto_total")).alias("monto_devuelto"),
        "ultima_compra",
        "saldo",
        datediff("fecha", "ultima_compra").alias("dias_desde_compra"),
        reason.isNotNull().alias("sin_respaldo"),
        reason.alias("motivo"),
    )


def _compute_daily_balances(star: Star, returns: DataFrame) -> DataFrame:
    """Compute the last purchase date and end-of-day balance for each customer, product and date with a return."""
    quantity = col("cantidad")
    key_hash = xxhash64(*_CUSTOMER_PRODUCT_KEYS).alias("hash")
    # Returns are rare, so prefilter to the customer-product pairs that have one before aggregating.
    sales = star.completed(*_CUSTOMER_PRODUCT_DAY_KEYS, "cantidad").select(
        *_CUSTOMER_PRODUCT_DAY_KEYS, "cantidad", key_hash
    )
    daily = join_dimensions(
        sales, {"hash": stage(returns.select(key_hash).distinct())}, "inner"
    ).groupBy(*_CUSTOMER_PRODUCT_DAY_KEYS)
    daily = daily.agg(
        F.sum(quantity).alias("net"),
        F.max(quantity).alias("most"),
        F.min(quantity).alias("least"),
    )
    # Each window partition has at most one row per day, regardless of the number of transactions.
    running_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS).orderBy("fecha")
    running_cols = {
        "ultima_compra": F.max(when(col("most") > 0, col("fecha"))).over(
            running_window
        ),
        "saldo": F.sum("net").over(running_window),
    }
    return (
        daily.withColumns(running_cols)
        .filter(col("least") < 0)
        .select(struct(*_CUSTOMER_PRODUCT_DAY_KEYS).alias("day"), *running_cols)
    )
