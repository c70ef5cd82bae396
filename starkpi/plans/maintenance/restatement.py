"""Reconcile reported and restated monthly revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money, zero_if_null
from starkpi.operators.materialize import stage
from starkpi.operators.membership import rows_with_keys
from starkpi.plans.maintenance.changes import (
    MESSAGE_ORDER,
    get_latest_changes,
    is_deletion,
)
from starkpi.schema import SALES
from starkpi.star import completed

_OPENING_REVENUE_COLUMN = "ventas_antes"
_TRACKED_COLUMNS = ["fecha", "estado", "monto_total"]


def _cause_conditions() -> dict[str, Column]:
    """Return each cause's condition on a sale's `old` and `new` versions. The first match gets the full impact."""
    return {
        "bajas": col("new").isNull(),
        "altas": col("old").isNull(),
        "cambios_de_mes": ~month_start("old.fecha").eqNullSafe(
            month_start("new.fecha")
        ),
        "cambios_de_estado": ~col("old.estado").eqNullSafe(col("new.estado")),
        "cambios_de_monto": lit(True),
    }


def compute_revenue_restatement(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return monthly completed revenue before and after `changes`, with the difference broken down by cause.

    The causes are deletes, inserts, and updates to the month, status or amount. They sum exactly to
    the difference. Sales with a null date form a separate group.
    """
    latest_changes = stage(
        get_latest_changes(
            changes.select(SALES.key, *MESSAGE_ORDER, "operacion", *_TRACKED_COLUMNS)
        )
    )
    tracked_values = struct(*_TRACKED_COLUMNS)
    old_rows = rows_with_keys(sales, latest_changes, SALES.key).select(
        SALES.key, tracked_values.alias("old")
    )
    changed = latest_changes.select(
        SALES.key, when(~is_deletion(), tracked_values).alias("new")
    ).join(old_rows, SALES.key, "left")

    causes = _cause_conditions()
    cause = coalesce(*[when(condition, name) for name, condition in causes.items()])
    signed_entries = array(
        col("old").withField("monto_total", -col("old.monto_total")), "new"
    )
    entries = changed.select(cause.alias("cause"), inline(signed_entries))
    entries = entries.unionByName(
        sales.select(lit(_OPENING_REVENUE_COLUMN).alias("cause"), *_TRACKED_COLUMNS)
    )

    def sum_for_cause(name: str) -> Column:
        return as_money(
            zero_if_null(F.sum(when(col("cause") == name, col("amount"))))
        ).alias(name)

    return (
        completed(entries, "monto_total")
        .groupBy(month_start("fecha").alias("month"), "cause")
        .agg(F.sum("monto_total").alias("amount"))
        .groupBy(month_label("month").alias("anio_mes"))
        .agg(
            *map(sum_for_cause, [_OPENING_REVENUE_COLUMN, *causes]),
            as_money(F.sum("amount")).alias("ventas_despues"),
        )
        .orderBy("anio_mes")
    )
