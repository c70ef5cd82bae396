"""Maintain monthly totals from CDC events that update, reassign or delete previously aggregated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money
from starkpi.plans.maintenance.changes import (
    MESSAGE_ORDER,
    get_latest_changes,
    is_deletion,
)
from starkpi.schema import SALE_CHANGES, SALES
from starkpi.sources.bucketed import BucketedTable, estimate_bucket_count
from starkpi.sources.versioned import VersionedTable
from starkpi.star import completed
from starkpi.streaming.sinks import AVAILABLE_NOW_TRIGGER, KeyedTable, Trigger, start

# Columns needed to add a version of a sale to the totals and retract it later.
_SALE_VERSION_COLUMNS = [
    SALES.key,
    "fecha",
    "zona",
    "cantidad",
    "monto_total",
    "estado",
]
# Change event columns read by the stream.
CORRECTIONS_INPUT = SALE_CHANGES.only(
    *MESSAGE_ORDER, "operacion", *_SALE_VERSION_COLUMNS
)

_BUCKET_BYTES, _FEWEST_BUCKETS = 64 << 20, 16


def _totals_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, f"{location}/ventas_mensuales")


def read_corrected_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read the current revenue, units and transaction count of completed sales, by month and zone."""
    return (
        _totals_table(spark, location)
        .read()
        .select(
            month_label("month").alias("anio_mes"),
            "zona",
            when(col("amounts") > 0, col("revenue")).alias("total_ventas"),
            when(col("quantities") > 0, col("units")).alias("unidades"),
            col("sales").alias("transacciones"),
        )
    )


def track_corrections(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start the stream that maintains the totals returned by `read_corrected_totals`.

    The totals are initialized from the sales in `snapshot_df`, which is read only on the first run.
    The streaming state holds the latest change event per sale. For each sale in a micro-batch, the previous
    version is retracted from the totals and the latest is added; for a stale or duplicate event the two cancel
    out. Applied versions are hash-bucketed by key, so each batch reads only the buckets containing its sales.
    """
    spark = changes_df.sparkSession
    totals_table = _totals_table(spark, location)
    versions_table = KeyedTable(
        VersionedTable(spark, f"{location}/versiones"), [SALES.key]
    )
    snapshot_table = BucketedTable(
        VersionedTable(spark, f"{location}/apertura"), (SALES.key,)
    )
    if not totals_table.exists():
        completed_df = completed(snapshot_df).select(*_SALE_VERSION_COLUMNS)
        num_buckets = estimate_bucket_count(
            completed_df, _BUCKET_BYTES, _FEWEST_BUCKETS
        )
        snapshot_table.fill(completed_df, lit("apertura"), num_buckets)
        versions_table.declare(completed_df, num_buckets)
        totals_table.replace(
            _aggregate_deltas(_to_signed_deltas(snapshot_table.table.read(), 1))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = versions_table.append(batch_df, batch_id)
        # A batch replayed after a restart may already have been applied to the totals.
        if totals_table.current().batch < batch_id:
            old_df = _get_previous_versions(
                versions_table.before(batch_id, new_df), snapshot_table.find(new_df)
            )
            totals_table.replace(
                _aggregate_deltas(
                    totals_table.read()
                    .union(_to_signed_deltas(new_df, 1))
                    .union(_to_signed_deltas(old_df, -1))
                ),
                batch=batch_id,
            )
        versions_table.merge_if_due()

    latest_changes_df = get_latest_changes(
        changes_df.select(*CORRECTIONS_INPUT.columns)
    )
    # Deletes are stored as tombstones with a null status, which excludes them from the totals.
    versions_df = latest_changes_df.withColumn(
        "estado", when(~is_deletion(), col("estado"))
    ).select(*_SALE_VERSION_COLUMNS)
    return start(versions_df, location, write_batch, trigger)


def _get_previous_versions(
    prior_changes_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Return the last applied version of each sale, falling back to the initial snapshot if it never changed."""
    return prior_changes_df.unionByName(
        snapshot_df.join(prior_changes_df, SALES.key, "left_anti").select(
            *_SALE_VERSION_COLUMNS
        )
    )


def _to_signed_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    """Convert completed sales to signed deltas. Non-null counts are included to distinguish a null sum from zero."""
    return completed(sales_df).select(
        month_start("fecha").alias("month"),
        "zona",
        (col("monto_total") * sign).alias("revenue"),
        (col("cantidad") * sign).alias("units"),
        when(col("monto_total").isNotNull(), sign).alias("amounts"),
        when(col("cantidad").isNotNull(), sign).alias("quantities"),
        lit(sign).alias("sales"),
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    count_aggs = [
        F.sum(column).alias(column)
        for column in ["units", "amounts", "quantities", "sales"]
    ]
    totals_df = deltas_df.groupBy("month", "zona").agg(
        as_money(F.sum("revenue")).alias("revenue"), *count_aggs
    )
    return totals_df.filter(col("sales") > 0)
