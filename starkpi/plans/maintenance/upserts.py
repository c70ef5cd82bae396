"""Upsert incoming records into an SCD Type 1 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starkpi.schema import Table
from starkpi.sources.csv_lines import conform_records, get_latest_records
from starkpi.sources.files import exists
from starkpi.sources.parquet import table_path
from starkpi.sources.versioned import VersionedTable


def upsert(dimension: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Return `dimension` with `updates` upserted. `updates` must have one row per key.

    Both inputs carry their source `id_linea`, which may be null. An update only replaces a row from an
    earlier line or with no line, so batches may repeat or arrive out of order.
    """
    row_struct = struct(*table.columns, "id_linea")
    old_rows = dimension.select(table.key, row_struct.alias("old"))
    new_rows = updates.select(table.key, row_struct.alias("new"))
    keep_existing = col("new").isNull() | (col("old.id_linea") >= col("new.id_linea"))
    joined = old_rows.join(new_rows, table.key, "full")
    return joined.select(
        when(keep_existing, col("old")).otherwise(col("new")).alias("member")
    ).select("member.*")


def upsert_deliveries(
    initial: DataFrame, lines: DataFrame, table: Table, output: str
) -> DataFrame:
    """Upsert the latest valid line per key into the dimension at `output` and return the dimension.

    The first run starts from `initial`; later runs start from the stored table. The dimension is
    replaced atomically. Invalid lines are appended to the quarantine under `<output>/cuarentena`.
    """
    valid, rejects = conform_records(lines, table)
    quarantine_rejects(rejects, output, table)
    target = VersionedTable(initial.sparkSession, f"{output}/{table.name}")
    dimension = (
        target.read()
        if target.exists()
        else initial.withColumn("id_linea", lit(None).cast("bigint"))
    )
    target.replace(upsert(dimension, get_latest_records(valid, table), table))
    return target.read().drop("id_linea")


def quarantine_rejects(rejects: DataFrame, output: str, table: Table) -> None:
    """Append `rejects` to the table's quarantine under `output`, skipping any `id_linea` already present."""
    spark = rejects.sparkSession
    path = table_path(f"{output}/cuarentena", table.name)
    if exists(spark, path):
        rejects = rejects.join(
            spark.read.schema(rejects.schema).parquet(path), "id_linea", "left_anti"
        )
    rejects.write.parquet(path, mode="append")


def with_change_status(
    dimension: DataFrame, initial: DataFrame, table: Table
) -> DataFrame:
    """Flag each row as new ('nuevo'), modified ('modificado') or unchanged ('igual') relative to `initial`."""
    row_struct = struct(*table.columns)
    action = (
        when(col("old").isNull(), "nuevo")
        .when(row_struct != col("old"), "modificado")
        .otherwise("igual")
    )
    joined = dimension.join(
        initial.select(table.key, row_struct.alias("old")), table.key, "left"
    )
    return joined.select(*table.columns, action.alias("accion"))
