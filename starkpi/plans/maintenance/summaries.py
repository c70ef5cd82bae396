"""A materialized month-by-zone summary, refreshed incrementally by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, count_distinct, lit

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money
from starkpi.plans.maintenance.changes import UNDATED_MONTH
from starkpi.plans.maintenance.sales_store import (
    CUTOFF_MONTH_COLUMN,
    SalesStore,
    partition_month,
)
from starkpi.sources.versioned import VersionedTable
from starkpi.star import completed


def build_monthly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, transactions and distinct customers of completed sales by month and the sale's zone."""
    return (
        completed(sales)
        .groupBy(month_start("fecha").alias("anio_mes"), "zona")
        .agg(
            as_money(F.sum("monto_total")).alias("total_ventas"),
            count("*").alias("transacciones"),
            count_distinct("id_cliente").alias("clientes_unicos"),
        )
        .withColumn("anio_mes", month_label("anio_mes"))
    )


def _summary_month() -> Column:
    return coalesce("anio_mes", lit(UNDATED_MONTH))


def refresh_summary(summary: VersionedTable, store: SalesStore) -> list[str]:
    """Recompute and return the months that have changed in `store` since `summary` was last refreshed.

    Only those months' partitions are read. Distinct customer counts are not additive, so each month is fully
    recomputed, and rows with no remaining sales are dropped. The summary records the store version it
    reflects, so a failure between a merge and its refresh loses no updates.
    """
    metadata = summary.current().notes
    months = store.layout.groups_changed_since(metadata.get("sales_version", 0))
    if months or not summary.exists():
        affected_by_month = {
            month: affected
            for month, affected in metadata.get("reach", {}).items()
            if month not in months
        }
        metadata = {
            "sales_version": store.table.current().number,
            "reach": affected_by_month | _find_affected_months(store, months),
        }
        summary.replace(
            build_monthly_summary(store.sales(months)),
            _summary_month(),
            replacing=months,
            **metadata,
        )
    return months


def read_summary(summary: VersionedTable) -> DataFrame:
    """Read the summary, with `recalculado` flagging the current and as-of-cutoff months of sales changed since then."""
    affected_months = {
        month
        for affected in summary.current().notes["reach"].values()
        for month in affected
    }
    return summary.read().withColumn(
        "recalculado", _summary_month().isin(sorted(affected_months))
    )


def _find_affected_months(store: SalesStore, months: list[str]) -> dict[str, list[str]]:
    """Map each of `months` with sales changed since the cutoff to itself and those sales' months as of the cutoff."""
    if store.cutoff is None or store.is_as_opened():
        return {}
    recent_changes = store.layout.read(months).filter(store.is_after_cutoff())
    transitions = (
        recent_changes.groupBy(partition_month())
        .agg(collect_set(f"{CUTOFF_MONTH_COLUMN}.month"))
        .collect()
    )
    return {
        month: sorted({month, *cutoff_months}) for month, cutoff_months in transitions
    }
