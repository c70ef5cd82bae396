"""Versioned Parquet tables with partition-level overwrites and atomic commits.

Spark's built-in overwrite deletes the old files before the new ones are complete. Here each update is
written to a new directory and committed by creating a small manifest that lists the table's partitions.
Nothing is deleted, so readers of earlier versions are unaffected. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from starkpi.session import default_settings
from starkpi.sources.files import create_text_file, exists, list_names, read_text

_PART_COLUMN = "part"
# Listing up to this many directories on the driver is faster than launching a Spark job to do it.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's directory, the last committed micro-batch ID and writer metadata (`notes`)."""

    number: int = 0
    schema: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    batch: int = -1
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table stored at `location` as named partitions that can be overwritten independently."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        return not self._lacks(1)

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        # Version numbers are contiguous, so use exponential search instead of listing a long history.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return self.version(bisect_left(range(1, upper_bound), True, key=self._lacks))

    def version(self, number: int) -> Version:
        return (
            Version(**json.loads(read_text(self.spark, self._version_file(number))))
            if number
            else Version()
        )

    def read(
        self, parts: Collection[str] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read the partitions in `parts` (default: all) as of version `number` (default: current)."""
        version = self.current() if number is None else self.version(number)
        if not version.number:
            raise FileNotFoundError(f"nothing has been stored in {self.location}")
        selected_parts = (
            version.parts
            if parts is None
            else sorted(version.parts.keys() & set(parts))
        )
        if not selected_parts:
            return self.spark.createDataFrame([], version.schema).limit(0)
        with default_settings(self.spark, _DRIVER_LISTING_CONF):
            paths = [
                f"{self.location}/{version.parts[name]}" for name in selected_parts
            ]
            return self.spark.read.schema(version.schema).parquet(*paths)

    def declare(self, template_df: DataFrame, **notes: Any) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        if not self.exists():
            self._follow(Version(), schema=_schema_ddl(template_df), notes=notes)

    def replace(
        self,
        rows: DataFrame,
        partition: Column | str = "all",
        replacing: Collection[str] | None = None,
        batch: int | None = None,
        order: Sequence[str] = (),
        copied: DataFrame | None = None,
        measures: Sequence[Column] = (),
        **notes: Any,
    ) -> dict[str, Any]:
        """Overwrite the partitions in `replacing` (default: the whole table) with `rows`, and update `notes`.

        `partition` gives each row's partition name. A partition that receives rows is always overwritten, and
        one in `replacing` that receives none is dropped. With `order`, rows are rebalanced by partition and
        sorted, with large partitions split across tasks. `copied` holds additional rows that are already
        grouped by partition; they skip the shuffle and are written to separate files.

        Returns the named aggregates in `measures`, observed over all rows written.
        """
        previous = self.current()
        data_dir = f"data/{uuid.uuid4().hex}"
        output_df = rows.withColumn(_PART_COLUMN, lit(partition))
        if order:
            output_df = output_df.hint("rebalance", _PART_COLUMN)
        if copied is not None:
            output_df = output_df.unionByName(
                copied.withColumn(_PART_COLUMN, lit(partition))
            )
        if order:
            output_df = output_df.sortWithinPartitions(_PART_COLUMN, *order)
        observation = Observation()
        if measures:
            output_df = output_df.observe(observation, *measures)

        partition_dirs = self._write(
            output_df, partition, f"{self.location}/{data_dir}"
        )
        written_parts = {
            name.removeprefix(f"{_PART_COLUMN}="): f"{data_dir}/{name}"
            for name in partition_dirs
        }
        removed_parts = set(previous.parts if replacing is None else replacing)
        self._follow(
            previous,
            schema=_schema_ddl(rows),
            parts={
                name: path
                for name, path in previous.parts.items()
                if name not in removed_parts
            }
            | written_parts,
            batch=previous.batch if batch is None else batch,
            notes=previous.notes | notes,
        )
        log.info(
            "%s is at version %d, with %d parts rewritten",
            self.location,
            previous.number + 1,
            len(written_parts),
        )
        return observation.get if measures else {}

    def note(self, **notes: Any) -> None:
        """Merge `notes` into the table metadata without rewriting any data."""
        previous = self.current()
        if previous.notes | notes != previous.notes:
            self._follow(previous, notes=previous.notes | notes)

    def restore(self, number: int) -> None:
        """Roll back to an earlier version by committing its state as a new version."""
        if (latest := self.current().number) != number:
            self._follow(replace(self.version(number), number=latest))

    def superseded_folders(self) -> list[str]:
        """List the data directories not referenced by the current version, for the owner's retention policy."""
        referenced_dirs = {path.split("/")[1] for path in self.current().parts.values()}
        data_root = f"{self.location}/data"
        return [
            f"{data_root}/{name}"
            for name in list_names(self.spark, data_root)
            if name not in referenced_dirs
        ]

    def _write(
        self, df: DataFrame, partition: Column | str, output_dir: str
    ) -> list[str]:
        """Write each partition under `output_dir` and return the names of the non-empty partition directories."""
        if isinstance(partition, str) and re.fullmatch(r"[\w.-]+", partition):
            # partitionBy would make every task sort its rows, even though they all go to the same partition.
            name = f"{_PART_COLUMN}={partition}"
            data_df = df.drop(_PART_COLUMN)
            data_df.write.parquet(f"{output_dir}/{name}")
            return (
                []
                if self.spark.read.schema(data_df.schema)
                .parquet(f"{output_dir}/{name}")
                .isEmpty()
                else [name]
            )
        df.write.partitionBy(_PART_COLUMN).parquet(output_dir)
        return [
            name
            for name in list_names(self.spark, output_dir)
            if name.startswith(_PART_COLUMN)
        ]

    def _follow(self, previous: Version, **changes: Any) -> None:
        next_version = replace(previous, number=previous.number + 1, **changes)
        create_text_file(
            self.spark,
            self._version_file(next_version.number),
            json.dumps(asdict(next_version)),
        )

    def _version_file(self, number: int) -> str:
        return f"{self.location}/versions/{number:010d}.json"

    def _lacks(self, number: int) -> bool:
        return not exists(self.spark, self._version_file(number))


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {sql_type}" for column, sql_type in rows.dtypes)
