"""SCD Type 2 history of sales, for reproducing figures at any point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from starkpi.operators.materialize import stage
from starkpi.operators.membership import rows_with_keys, rows_without_keys
from starkpi.operators.ordering import latest_by_key, with_lag, with_row_number
from starkpi.plans.maintenance.changes import MESSAGE_ORDER, is_deletion
from starkpi.schema import SALES


def build_version_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per `version` of each sale, valid from `desde` (inclusive) to `hasta` (exclusive).

    The original row has a null `desde` and `id_novedad`, and the current version has a null `hasta`. No-op events
    create no version, and events with the same timestamp are deduplicated to the last one. A delete leaves a gap.
    Sales without events are not shuffled, and heavily skewed keys are sorted across multiple tasks.
    """
    deduplicated = stage(latest_by_key(changes, [SALES.key, "emitida"], ["id_novedad"]))
    key_columns = [SALES.key]
    events = deduplicated.unionByName(
        rows_with_keys(sales, deduplicated, SALES.key), allowMissingColumns=True
    )
    events = events.select(
        *key_columns,
        *MESSAGE_ORDER,
        when(~is_deletion(), struct(*SALES.columns)).alias("state"),
    )

    events = with_lag(
        stage(events), "state", "earlier", key_columns, [asc_nulls_first("emitida")]
    )
    transitions = events.filter(~col("state").eqNullSafe(col("earlier"))).drop(
        "earlier"
    )
    transitions = with_lag(
        stage(transitions),
        "emitida",
        "hasta",
        key_columns,
        [desc_nulls_last("emitida")],
    )
    versions = with_row_number(
        stage(transitions.dropna(subset="state")),
        [asc_nulls_first("emitida")],
        "version",
        key_columns,
    )

    start_columns = ["id_novedad", col("emitida").alias("desde")]
    changed = versions.select(
        "state.*", col("version").cast("int"), *start_columns, "hasta"
    )
    unchanged = rows_without_keys(sales, deduplicated, SALES.key).withColumn(
        "version", lit(1)
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


def sales_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the sales at `timestamp`."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = col("desde").isNull() | (col("desde") <= as_of)
    has_expired = (col("hasta") <= as_of).eqNullSafe(True)
    return history.filter(has_started & ~has_expired).select(*SALES.columns)
