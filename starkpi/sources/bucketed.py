"""A hash-bucketed versioned table, where looking up or updating a few keys touches only a fraction of the files."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat, count, lit, pmod, xxhash64

from starkpi.operators.joins import estimate_size_bytes
from starkpi.operators.materialize import stage_with_metrics
from starkpi.operators.membership import KeyFilter, rows_with_keys, split_anti_join
from starkpi.session import default_settings
from starkpi.sources.files import COMPRESSION_SETTINGS
from starkpi.sources.versioned import VersionedTable

# Each update may add a file to a partition. After this many updates, the next one compacts the partition.
MAX_ADDITIONS = 8

_MAX_BUCKETS = 1 << 16
# Each task sorts the rows it copies, so keep input splits small enough to fit in memory once decompressed.
_COPY_SETTINGS = {
    **COMPRESSION_SETTINGS,
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def estimate_bucket_count(rows: DataFrame, bucket_bytes: int, fewest: int) -> int:
    """Estimate how many buckets of about `bucket_bytes` the file-backed `rows` needs, with `fewest` as the minimum."""
    num_buckets = (
        math.ceil(estimate_size_bytes(rows) / bucket_bytes) if rows.inputFiles() else 0
    )
    return min(max(num_buckets, fewest), _MAX_BUCKETS)


def bucket_of(part: str) -> int:
    return int(part.rpartition(".")[2])


def group_of(part: str) -> str:
    return part.rpartition(".")[0]


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by group (such as a month) and hash bucket of `keys`, with partitions named `<group>.<bucket>`.

    Each file in a partition is sorted by the keys. The bucket count is fixed when `fill` loads the table.
    """

    table: VersionedTable
    keys: tuple[str, ...]

    def fill(self, rows: DataFrame, group: Column, buckets: int, **notes: Any) -> None:
        """Overwrite the whole table with `rows`."""
        notes = {**notes, "buckets": buckets, "additions": {}}
        with default_settings(self.table.spark, COMPRESSION_SETTINGS):
            self.table.replace(
                rows, self._part(group, buckets), order=self.keys, **notes
            )

    def part(self, group: Column) -> Column:
        """Return the expression that computes a row's partition name."""
        return self._part(group, self.table.current().notes["buckets"])

    def read(self, groups: Collection[str], skipped: Collection[str] = ()) -> DataFrame:
        """Read the rows in `groups`, excluding the `skipped` partitions."""
        partitions = self.table.current().parts.keys() - set(skipped)
        return self.table.read(
            [partition for partition in partitions if group_of(partition) in groups]
        )

    def receive(
        self, rows: DataFrame, group: Column, compact: bool = False
    ) -> tuple[DataFrame, list[str], KeyFilter]:
        """Stage incoming `rows`, and return them with their target partitions and a `KeyFilter` over their keys."""
        (key,) = self.keys
        staged_df, metrics = stage_with_metrics(
            rows,
            parts=collect_set(self.part(group)),
            keys=count(key),
            lowest=F.min(key),
            highest=F.max(key),
        )
        key_filter = KeyFilter.of(
            staged_df,
            key,
            metrics["keys"],
            (metrics["lowest"], metrics["highest"]),
            compact,
        )
        return staged_df, metrics["parts"], key_filter

    def find(
        self,
        keys: DataFrame,
        target_partitions: Collection[str] | None = None,
        sieve: KeyFilter | None = None,
    ) -> DataFrame:
        """Return the rows matching `keys`, reading only their buckets. Requires a single key column.

        `keys` should be materialized. `target_partitions` and the key filter `sieve` are the values that `receive`
        returned for those keys. With a key filter, the result may include a few false positives.
        """
        target_buckets = set(
            map(
                bucket_of,
                (
                    self.parts_of(keys, lit(""))
                    if target_partitions is None
                    else target_partitions
                ),
            )
        )
        partitions = [
            partition
            for partition in self.table.current().parts
            if bucket_of(partition) in target_buckets
        ]
        return rows_with_keys(
            self.table.read(partitions), keys, *self.keys, sieve=sieve
        )

    def parts_of(self, rows: DataFrame, group: Column) -> list[str]:
        return sorted(
            row[0] for row in rows.select(self.part(group)).distinct().collect()
        )

    def exchange(
        self,
        old: DataFrame,
        new: DataFrame,
        group: Column,
        affected_partitions: Sequence[str],
        sieve: KeyFilter | None = None,
        measures: Sequence[Column] = (),
        **notes: Any,
    ) -> dict[str, Any]:
        """Delete the `old` rows returned by `find` and insert the `new` rows in `affected_partitions`, in one commit.

        If the key filter `sieve` is approximate, `old` must hold every row that passed it, including false positives.
        The remaining rows are already co-located, so they are copied without a shuffle. Returns the named aggregates
        in `measures`, computed over the partitions as they are written, or an empty dict if no partition is affected.
        """
        if not affected_partitions:
            self.table.note(**notes)
            return {}
        update_counts = self.table.current().notes.get("additions", {})
        to_compact = {
            partition
            for partition in affected_partitions
            if update_counts.get(partition, 0) >= MAX_ADDITIONS
        }
        update_counts |= {
            partition: (
                0 if partition in to_compact else update_counts.get(partition, 0) + 1
            )
            for partition in affected_partitions
        }
        copied_df, shuffled_df = split_anti_join(
            self.table.read(affected_partitions), old, *self.keys, sieve=sieve
        )
        partition_col = self.part(group)
        write_df = shuffled_df.unionByName(
            new.filter(partition_col.isin(*affected_partitions))
        )
        if to_compact:
            write_df = write_df.unionByName(
                copied_df.filter(partition_col.isin(to_compact))
            )
            copied_df = copied_df.filter(~partition_col.isin(to_compact))
        with default_settings(self.table.spark, _COPY_SETTINGS):
            return self.table.replace(
                write_df,
                partition_col,
                affected_partitions,
                order=self.keys,
                copied=copied_df,
                measures=measures,
                additions=update_counts,
                **notes,
            )

    def groups_changed_since(self, number: int) -> list[str]:
        """Return the groups with a partition written or removed since version `number`."""
        changed_partitions = (
            self.table.version(number).parts.items()
            ^ self.table.current().parts.items()
        )
        return sorted({group_of(partition) for partition, _ in changed_partitions})

    def _part(self, group: Column, buckets: int) -> Column:
        return concat(
            group, lit("."), pmod(xxhash64(*self.keys), lit(buckets)).cast("string")
        )
