"""Helpers for change data capture (CDC) events that insert, update and delete sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starkpi.functions.dates import month_label
from starkpi.operators.ordering import latest_by_key
from starkpi.schema import SALES

# Operation code for a delete. Events with any other operation carry the full row after the change.
DELETE_OPERATION = "baja"
# The last event in this sort order determines a sale's state, regardless of arrival order.
MESSAGE_ORDER = ["emitida", "id_novedad"]
# Month partition value for sales with a null date.
UNDATED_MONTH = "sin_fecha"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change event for each sale."""
    return latest_by_key(changes, [SALES.key], MESSAGE_ORDER)


def is_deletion(operation_column: str = "operacion") -> Column:
    return col(operation_column).eqNullSafe(DELETE_OPERATION)


def storage_month() -> Column:
    """Return the month partition value for a sale."""
    return coalesce(month_label("fecha"), lit(UNDATED_MONTH))
