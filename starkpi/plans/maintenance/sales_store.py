"""A sales fact table maintained by merging change data capture (CDC) events.

Sales are partitioned by month and hash bucket of their key, and each row stores the event that last changed it.
A batch reads only the buckets of its keys and rewrites only the old and new partitions of changed rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from starkpi.operators.materialize import scratch_tables, stage, stage_with_metrics
from starkpi.operators.membership import rows_without_keys
from starkpi.plans.maintenance.changes import MESSAGE_ORDER, is_deletion, storage_month
from starkpi.schema import SALE_CHANGES, SALES
from starkpi.sources.bucketed import BucketedTable, estimate_bucket_count, group_of
from starkpi.sources.versioned import VersionedTable

# Tombstones are stored under this month value, so that a late-arriving older event cannot restore a deleted sale.
DELETED_PARTITION = "bajas"
# Merge outcomes for a sale: inserted, updated, deleted, or skipped because its event is stale.
MERGE_OUTCOMES = ["altas", "cambios", "bajas", "obsoletas"]
# Only in stores with a cutoff: the sale's last event before the cutoff and the resulting partition `month`.
CUTOFF_MONTH_COLUMN = "al_corte"


def estimate_sales_bucket_count(sales: DataFrame) -> int:
    """Estimate the bucket count for partitions of about 1 GiB, assuming `sales` spans two years."""
    return estimate_bucket_count(sales, 24 << 30, fewest=4)


def partition_month() -> Column:
    return when(is_deletion(), DELETED_PARTITION).otherwise(storage_month())


@dataclass(frozen=True)
class MergeResult:
    """The row count for each of `MERGE_OUTCOMES`, the rewritten partitions, and the metrics computed over them."""

    counts: dict[str, int]
    parts: Sequence[str] = ()
    measured: dict[str, Any] = field(default_factory=dict)

    @property
    def months(self) -> list[str]:
        return sorted(set(map(group_of, self.parts)) - {DELETED_PARTITION})


@dataclass(frozen=True)
class SalesStore:
    """Sales stored in `table`. With a `cutoff`, each row also tracks its month as of just before that date."""

    table: VersionedTable
    cutoff: date | None = None

    @property
    def layout(self) -> BucketedTable:
        return BucketedTable(self.table, (SALES.key,))

    def open(
        self,
        sales: DataFrame,
        initial_changes: DataFrame | None = None,
        buckets: int | None = None,
        **notes: Any,
    ) -> None:
        """Create the table from `sales` and `notes` if it does not exist. `initial_changes` must precede any cutoff."""
        if self.table.exists():
            if (cutoff := self.table.current().notes["cutoff"]) != str(self.cutoff):
                raise ValueError(
                    f"{self.table.location} was begun with the cutoff {cutoff}"
                )
            return
        null_cdc_columns = {
            c: lit(None).cast(dtype)
            for c, dtype in SALE_CHANGES.types.items()
            if c not in SALES.columns
        }
        df = self._marked(sales.withColumns(null_cdc_columns))
        with scratch_tables():
            if initial_changes is not None:
                latest_changes = stage(self._deciding(self._marked(initial_changes)))
                df = rows_without_keys(df, latest_changes, SALES.key).unionByName(
                    latest_changes
                )
            self.layout.fill(
                df,
                partition_month(),
                buckets or estimate_sales_bucket_count(sales),
                cutoff=str(self.cutoff),
                **notes,
            )

    def is_as_opened(self) -> bool:
        """Return whether the table is still at its initial version, with no changes merged since the cutoff."""
        return self.table.current().number == 1

    def sales(
        self, months: Collection[str] | None = None, skipped: Collection[str] = ()
    ) -> DataFrame:
        """Read the current sales for `months` (all by default), excluding the `skipped` partitions."""
        months = map(group_of, self.table.current().parts) if months is None else months
        return self.layout.read(set(months) - {DELETED_PARTITION}, skipped).select(
            *SALES.columns
        )

    def merge(
        self,
        changes: DataFrame,
        measures: Sequence[Column] = (),
        recent_only: bool = False,
        **notes: Any,
    ) -> MergeResult:
        """Atomically apply the change events that are newer than the stored rows.

        Batches may overlap, repeat or arrive out of order. Any `notes` are saved with the counts in the same commit.
        The named aggregates in `measures` are computed over all rows of the rewritten partitions, including tombstones.
        Set `recent_only` when the events from before the cutoff have already been applied.
        """
        if recent_only:
            # An event with a null key matches no stored sale, so it is never stale.
            changes = changes.filter(self.is_after_cutoff() | col(SALES.key).isNull())
        with scratch_tables():
            latest_changes = self._deciding(self._marked(changes))
            # Keep the compact filter: dropping pre-cutoff events must not trigger a switch to a hash table of keys.
            incoming, target_partitions, key_filter = self.layout.receive(
                latest_changes, partition_month(), compact=recent_only
            )
            row_struct = struct(*incoming.columns)
            existing = self.layout.find(incoming, target_partitions, key_filter).select(
                SALES.key, row_struct.alias("old")
            )
            # The full join keeps the key filter's false positives, so that they need no second lookup.
            joined = incoming.select(SALES.key, row_struct.alias("new")).join(
                existing, SALES.key, "full"
            )
            classified, counts = stage_with_metrics(
                joined.select(
                    "old",
                    _merge_outcome().alias("outcome"),
                    self._successor().alias("new"),
                ),
                **{
                    outcome: count(when(col("outcome") == outcome, 1))
                    for outcome in MERGE_OUTCOMES
                },
            )

            changed = classified.filter(~col("new").eqNullSafe(col("old")))
            versions = (
                changed.select(explode(array("old", "new")).alias("sale"))
                .dropna()
                .select("sale.*")
            )
            affected_partitions = self.layout.parts_of(versions, partition_month())
            # An approximate filter removes every row it matches, so unchanged matches must be written back too.
            to_rewrite = changed if key_filter.is_exact else classified
            old_rows = to_rewrite.dropna(subset="old").select("old.*")
            new_rows = to_rewrite.select("new.*")
            notes = {**notes, "counts": counts} if notes else {}
            metrics = self.layout.exchange(
                old_rows,
                new_rows,
                partition_month(),
                affected_partitions,
                key_filter,
                measures,
                **notes,
            )
        return MergeResult(counts, affected_partitions, metrics)

    def is_after_cutoff(self) -> Column:
        return coalesce(
            col("emitida") >= lit(self.cutoff).cast("timestamp_ntz"), lit(False)
        )

    def _marked(self, changes: DataFrame) -> DataFrame:
        df = changes.select(*SALE_CHANGES.columns)
        if self.cutoff is None:
            return df
        cutoff_state = struct(*MESSAGE_ORDER, partition_month().alias("month"))
        return df.withColumn(
            CUTOFF_MONTH_COLUMN, when(~self.is_after_cutoff(), cutoff_state)
        )

    def _deciding(self, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.columns), struct(*MESSAGE_ORDER))
        latest = (
            latest.withField(CUTOFF_MONTH_COLUMN, F.max(CUTOFF_MONTH_COLUMN))
            if self.cutoff
            else latest
        )
        return df.groupBy(SALES.key).agg(latest.alias("latest")).select("latest.*")

    def _successor(self) -> Column:
        """Return the merged row for a sale. Even a stale event can update the sale's state as of the cutoff."""
        latest = when(col("new").isNull() | _is_stale(), col("old")).otherwise(
            col("new")
        )
        cutoff_state = greatest(
            f"old.{CUTOFF_MONTH_COLUMN}", f"new.{CUTOFF_MONTH_COLUMN}"
        )
        return (
            latest.withField(CUTOFF_MONTH_COLUMN, cutoff_state)
            if self.cutoff
            else latest
        )


def _is_stale() -> Column:
    new, old = (
        struct(*[f"{side}.{column}" for column in MESSAGE_ORDER])
        for side in ("new", "old")
    )
    return new <= old


def _merge_outcome() -> Column:
    inserted, updated, deleted, stale = MERGE_OUTCOMES
    is_existing = col("old").isNotNull() & ~is_deletion("old.operacion")
    outcome = when(_is_stale(), stale).when(is_deletion("new.operacion"), deleted)
    return when(
        col("new").isNotNull(), outcome.when(is_existing, updated).otherwise(inserted)
    )
