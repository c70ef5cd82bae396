"""Entry points for the incremental update jobs.

Each job reads the tables in `data_dir` without modifying them and writes its own table under
`output`, which defaults to a new directory in the session's shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from starkpi.operators.materialize import scratch_tables
from starkpi.plans import defaults
from starkpi.plans.maintenance import (
    deliveries,
    history,
    incremental_load,
    restatement,
    summaries,
    upserts,
)
from starkpi.plans.maintenance.sales_store import SalesStore
from starkpi.schema import CSV_LINES, CUSTOMERS, ORDER_LINES, SALE_CHANGES, SALES
from starkpi.sources.files import fingerprint_files
from starkpi.sources.parquet import read_star, read_table, read_new_files
from starkpi.sources.versioned import VersionedTable
from starkpi.workspace import resolve_output_folder


def _merge_new_change_files(store: SalesStore, data_dir: str) -> None:
    """Merge the change event files that `store` has not processed yet."""
    processed_files = store.table.current().notes.get("files", [])
    changes, files = read_new_files(
        store.table.spark, data_dir, SALE_CHANGES, processed_files
    )
    if files != processed_files:
        initial_files = store.table.current().notes.get("opened_with")
        store.merge(changes, recent_only=files == initial_files, files=files)


def sales_change_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge change events into the sales store, which is initialized from `data_dir` on the first run."""
    store = SalesStore(
        VersionedTable(
            spark, f"{resolve_output_folder(spark, data_dir, output)}/{SALES.name}"
        )
    )
    store.open(read_table(spark, data_dir, SALES))
    _merge_new_change_files(store, data_dir)
    return store.sales()


def sales_change_merge_in_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 4
) -> DataFrame:
    """Merge change events in several out-of-order batches and return the audit log.

    Events are assigned to batches by `id_novedad` modulo `runs`, and the highest remainder is merged first.
    """
    output = resolve_output_folder(spark, data_dir, output)
    changes = read_table(spark, data_dir, SALE_CHANGES)
    store = SalesStore(VersionedTable(spark, f"{output}/{SALES.name}"))
    audit_log = VersionedTable(spark, f"{output}/entregas")
    store.open(read_table(spark, data_dir, SALES))
    for batch_id in range(1, runs + 1):
        deliveries.merge_delivery(
            store,
            audit_log,
            batch_id,
            changes.filter(pmod("id_novedad", lit(runs)) == runs - batch_id),
        )
    return audit_log.read()


def sale_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each sale with its validity interval (SCD Type 2)."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, data_dir, output)}/historial_ventas"
    )
    sales = read_table(spark, data_dir, SALES)
    changes = read_table(spark, data_dir, SALE_CHANGES)
    with scratch_tables():
        table.replace(history.build_version_history(sales, changes))
    return table.read()


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Update the star schema from CSV lines, order lines and change events, and return its control totals.

    The three feeds are read from the `feeds` directory, which defaults to `data_dir`.
    """
    target = incremental_load.PublishedStar(
        spark, resolve_output_folder(spark, data_dir, output)
    )
    inputs = [
        read_table(spark, feeds or data_dir, table)
        for table in (CSV_LINES, ORDER_LINES, SALE_CHANGES)
    ]
    return incremental_load.aggregate_by_origin(
        incremental_load.update_star(target, read_star(spark, data_dir), *inputs)
    )


def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert customers from the CSV lines and flag each as new, modified or unchanged."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    lines = read_table(spark, data_dir, CSV_LINES)
    updated = upserts.upsert_deliveries(
        customers, lines, CUSTOMERS, resolve_output_folder(spark, data_dir, output)
    )
    return upserts.with_change_status(updated, customers, CUSTOMERS)


def monthly_summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = defaults.RECENT_CHANGES_FROM,
) -> DataFrame:
    """Refresh the month-by-zone summary for changes made on or after `since`.

    The first run initializes the summary as of just before that date. The merged sales are stored alongside it,
    so later runs read only new change files, including late-arriving ones, and only the affected months.
    """
    output = resolve_output_folder(spark, data_dir, output)
    store = SalesStore(
        VersionedTable(spark, f"{output}/ventas_del_resumen"), cutoff=since
    )
    summary = VersionedTable(spark, f"{output}/resumen_mensual")
    pre_cutoff_changes = read_table(spark, data_dir, SALE_CHANGES).filter(
        ~store.is_after_cutoff()
    )
    store.open(
        read_table(spark, data_dir, SALES),
        pre_cutoff_changes,
        opened_with=sorted(fingerprint_files(pre_cutoff_changes)),
    )
    summaries.refresh_summary(summary, store)
    _merge_new_change_files(store, data_dir)
    summaries.refresh_summary(summary, store)
    return summaries.read_summary(summary)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of pending change events on monthly revenue, by cause. No output is written."""
    sales = read_table(spark, data_dir, SALES)
    changes = read_table(spark, data_dir, SALE_CHANGES)
    return restatement.compute_revenue_restatement(sales, changes)
