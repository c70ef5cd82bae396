"""Merge numbered batches of change events and record each batch in an audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starkpi.functions.numbers import as_money
from starkpi.plans.maintenance.changes import is_deletion
from starkpi.plans.maintenance.sales_store import (
    MERGE_OUTCOMES,
    MergeResult,
    SalesStore,
)
from starkpi.schema import COMPLETED
from starkpi.sources.versioned import VersionedTable


def merge_delivery(
    store: SalesStore, audit_log: VersionedTable, batch_id: int, changes: DataFrame
) -> None:
    """Merge `changes` and write the outcome counts and post-merge row count and revenue to `audit_log`.

    A replayed batch keeps its original counts, even after a failure between the merge and the audit write.
    """
    last_metadata = store.table.current().notes
    is_logged = str(batch_id) in audit_log.current().parts
    was_interrupted = last_metadata.get("delivery") == batch_id
    if is_logged or was_interrupted:
        store.merge(changes)
    if is_logged:
        return
    amount = when(col("estado") == COMPLETED, col("monto_total"))
    is_active = ~is_deletion()
    totals = [
        count(when(is_active, 1)).alias("rows"),
        F.sum(when(is_active, amount)).alias("revenue"),
    ]
    result = (
        MergeResult(last_metadata["counts"])
        if was_interrupted
        else store.merge(changes, measures=totals, delivery=batch_id)
    )
    # The rewritten partitions were aggregated during the write, so only the remaining ones are scanned.
    row_count = result.measured.get("rows", 0)
    revenue = as_money(lit(result.measured.get("revenue")))
    audit_entry = store.sales(skipped=result.parts).agg(
        lit(batch_id).alias("entrega"),
        *[
            lit(result.counts[outcome]).cast("bigint").alias(outcome)
            for outcome in MERGE_OUTCOMES
        ],
        (count("*") + row_count).alias("filas"),
        as_money(coalesce(F.sum(amount) + revenue, F.sum(amount), revenue)).alias(
            "total_ventas"
        ),
    )
    audit_log.replace(audit_entry, str(batch_id), replacing=[])
