"""File sources for the streaming jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from starkpi.schema import Table
from starkpi.sources.files import is_file
from starkpi.sources.parquet import read_table, table_path


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, with exactly the columns declared by `table`.

    Each file is read only once, so it must not be modified after it arrives.
    """
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark can stream a single file only if its path is given as a glob pattern.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return reader.parquet(source_path).select(*table.columns)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    location: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, for the job at `location`.

    Micro-batches consist of whole files, and the table may have only one. Each call therefore first ingests any
    new files exactly once, staging the columns declared by `table` in sufficiently small files.
    """
    staging_dir = f"{location}/feed"
    records_per_file = math.ceil(
        read_table(spark, data_dir, table).count() / num_batches
    )
    writer = read_feed(
        spark, table_path(data_dir, table.name), table
    ).writeStream.trigger(availableNow=True)
    options = {
        "checkpointLocation": f"{staging_dir}/progress",
        "maxRecordsPerFile": records_per_file,
    }
    writer.start(
        table_path(staging_dir, table.name), "parquet", **options
    ).awaitTermination()
    num_files = len(read_table(spark, staging_dir, table).inputFiles())
    return read_feed(
        spark,
        table_path(staging_dir, table.name),
        table,
        max(1, num_files // num_batches),
    )
