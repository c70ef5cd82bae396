"""Read and write Parquet tables. Each table is stored at `<location>/<name>.parquet`, as a file or a directory."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from starkpi.schema import DIMENSIONS, SALES, STAR_TABLES, Table
from starkpi.session import run_in_parallel
from starkpi.sources.files import fingerprint_files, list_names, create_overwrite_writer
from starkpi.star import ROLE, Star

log = logging.getLogger(__name__)


def table_path(location: str, name: str) -> str:
    return f"{location}/{name}.parquet"


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table with exactly its declared columns, regardless of its partition layout."""
    return (
        spark.read.schema(table.ddl)
        .parquet(table_path(location, table.name))
        .select(*table.columns)
    )


def read_new_files(
    spark: SparkSession, location: str, table: Table, seen_fingerprints: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows from new or modified files, and the fingerprints to pass as `seen_fingerprints` next time."""
    full_df = read_table(spark, location, table)
    files = fingerprint_files(full_df)
    new_files = [
        files[fingerprint]
        for fingerprint in sorted(files.keys() - set(seen_fingerprints))
    ]
    if len(new_files) in (0, len(files)):
        return full_df if new_files else full_df.limit(0), sorted(files)
    reader = spark.read.schema(table.ddl).option(
        "basePath", table_path(location, table.name)
    )
    return reader.parquet(*new_files).select(*table.columns), sorted(files)


def read_star(spark: SparkSession, location: str) -> Star:
    """Read the star schema stored at `location`."""
    return Star(lambda name: read_table(spark, location, STAR_TABLES[name]))


def publish(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite the table `name` with `df` and return a DataFrame backed by the written files."""
    path = table_path(location, name)
    create_overwrite_writer(df, path).parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_by_role(
    df: DataFrame, location: str, name: str, roles: Sequence[str]
) -> DataFrame:
    """Like `publish`, but write a `rol=<role>` partition for each of `roles`, even if it is empty."""
    if invalid_roles := [role for role in roles if not re.fullmatch(r"[\w.-]+", role)]:
        raise ValueError(
            f"roles {invalid_roles} cannot name a folder; use letters, digits, '_', '.' and '-'"
        )
    spark = df.sparkSession
    path = table_path(location, name)
    create_overwrite_writer(df, path).partitionBy(ROLE).parquet(path)
    for partition_dir in {f"{ROLE}={role}" for role in roles} - set(
        list_names(spark, path)
    ):
        df.drop(ROLE).limit(0).write.parquet(f"{path}/{partition_dir}")
    log.info("wrote %s for %d roles", path, len(roles))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def cluster_by_date(sales_df: DataFrame) -> DataFrame:
    """Range-partition and sort sales by date so date filters can skip files. Adding the key splits skewed dates."""
    return sales_df.repartitionByRange("fecha", SALES.key).sortWithinPartitions(
        "fecha", SALES.key
    )


def write_star(star: Star, location: str, cluster: bool = True) -> Star:
    """Overwrite the five tables at `location`, dimensions first, and return a `Star` backed by the written files.

    `cluster` clusters sales by date, which costs a second scan and a shuffle. Disable it if already clustered.
    """
    tables = star.tables()
    spark = star.sales.sparkSession
    run_in_parallel(
        spark,
        lambda name: publish(tables[name], location, DIMENSIONS[name].name),
        DIMENSIONS,
    )
    publish(
        cluster_by_date(star.sales) if cluster else star.sales, location, SALES.name
    )
    return read_star(spark, location)
