"""Streaming query startup and idempotent sinks for exactly-once micro-batch writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starkpi.operators.ordering import latest_by_key
from starkpi.session import default_settings, get_parallelism
from starkpi.sources.bucketed import BucketedTable, bucket_of
from starkpi.sources.files import exists, create_overwrite_writer
from starkpi.sources.versioned import VersionedTable

# Keyword arguments for `DataStreamWriter.trigger`. The default processes all available data and then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Per-customer or per-sale state outgrows the heap, so store it in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_COLUMN = "_batch"


def start(
    stream_df: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    small_state: bool = False,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to `write_batch` and checkpoints under `location`."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{location}/progress"
    )
    # The number of state partitions is fixed on the first run, and AQE does not adjust it later.
    partition_conf = {
        "spark.sql.shuffle.partitions": str(get_parallelism(stream_df.sparkSession))
    }
    conf = partition_conf if small_state else partition_conf | _ROCKSDB_STATE_CONF
    with default_settings(stream_df.sparkSession, conf):
        return writer.foreachBatch(write_batch).trigger(**trigger).start()


@dataclass(frozen=True)
class AppendOnlyTable:
    """A plain Parquet table with one `lote=<batch>` partition per batch. Replaying a batch overwrites its partition."""

    spark: SparkSession
    location: str
    schema: str

    def append(self, df: DataFrame, batch: int) -> None:
        partition_path = f"{self.location}/lote={batch}"
        create_overwrite_writer(df, partition_path).parquet(partition_path)

    def read(self) -> DataFrame:
        """Return the rows of all batches, or an empty DataFrame if none have been written."""
        if not exists(self.spark, self.location):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.location).drop("lote")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only its changed rows.

    Reads deduplicate by key, keeping the row from the latest batch. Keys are hashed into `buckets`, and a bucket
    with more than `merge_every` parts is compacted to bound read amplification. Replaying a batch is a no-op.
    """

    table: VersionedTable
    keys: Sequence[str]
    merge_every: int = 16

    def declare(self, template_df: DataFrame, buckets: int = 1) -> KeyedTable:
        """Create the table if needed, with the schema of `template_df`, so it is readable before the first batch."""
        self.table.declare(_with_batch_id(template_df, 0), buckets=buckets)
        return self

    def upsert(self, df: DataFrame, batch: int) -> None:
        self.append(df, batch)
        self.merge_if_due()

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch and return its rows as read back from storage."""
        self.declare(df)._store(
            _with_batch_id(df, batch), str(batch), replacing=[], batch=batch
        )
        return self._layout.read([str(batch)]).drop(_BATCH_COLUMN)

    def merge_if_due(self) -> None:
        parts = self.table.current().parts
        parts_per_bucket = Counter(map(bucket_of, parts))
        if parts_to_compact := [
            part
            for part in parts
            if parts_per_bucket[bucket_of(part)] > self.merge_every
        ]:
            self._store(
                self._latest(self.table.read(parts_to_compact)),
                "merged",
                replacing=parts_to_compact,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.table.read()).drop(_BATCH_COLUMN)

    def before(self, batch: int, keys_df: DataFrame) -> DataFrame:
        """Look up the given keys' latest rows before a batch that is not yet compacted. Reads only their buckets."""
        return self._latest(
            self._layout.find(keys_df).filter(col(_BATCH_COLUMN) < batch)
        ).drop(_BATCH_COLUMN)

    @property
    def _layout(self) -> BucketedTable:
        return BucketedTable(self.table, tuple(self.keys))

    def _store(
        self, df: DataFrame, group: str, replacing: list[str], batch: int | None = None
    ) -> None:
        sort_columns = self.keys if self.table.current().notes["buckets"] > 1 else ()
        self.table.replace(
            df,
            self._layout.part(lit(group)),
            replacing,
            batch=batch,
            order=sort_columns,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.keys, [_BATCH_COLUMN])


def _with_batch_id(df: DataFrame, batch: int) -> DataFrame:
    return df.withColumn(_BATCH_COLUMN, lit(batch).cast("bigint"))
