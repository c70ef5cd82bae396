"""Ingest delivered CSV files so that every line is either loaded or quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.plans.loading.constrained_load import LOADED
from starkpi.schema import CSV_LINES, Table
from starkpi.session import run_in_parallel
from starkpi.sources.csv_lines import DELIVERED_TABLES, conform_records, parse_records
from starkpi.sources.parquet import publish

# Outcome of a valid line that is superseded by a later valid line with the same key.
SUPERSEDED = "repetida"


def conform_delivery(lines: DataFrame, table: Table, output_dir: str) -> DataFrame:
    """Write one table's valid records to `output_dir` and its rejects to `<output_dir>/cuarentena`.

    Returns each line's validation result from the written data: its reject reason, or its typed values if valid.
    """
    writes = zip(
        conform_records(lines, table), [output_dir, f"{output_dir}/cuarentena"]
    )
    valid, rejects = run_in_parallel(
        lines.sparkSession, lambda df_and_dir: publish(*df_and_dir, table.name), writes
    )
    results = valid.unionByName(rejects, allowMissingColumns=True)
    return results.select("id_linea", "motivo", "columna", *table.columns)


def import_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the four delivered tables in `output_dir` and return line counts by file and outcome.

    Records are deduplicated by key, keeping the last valid line. All other lines are written to
    `<output_dir>/cuarentena` with their file, line number, raw text and outcome.
    """
    outcomes = run_in_parallel(
        lines.sparkSession,
        lambda table: _import_table(lines, table, output_dir),
        DELIVERED_TABLES,
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("archivo", "tabla", "resultado")
        .agg(count("*").alias("filas"))
    )


def classify_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines of `table` with their typed values and outcome (`resultado`)."""
    parsed = stage(parse_records(lines, table))
    # Only keys and line numbers are shuffled. Duplicate keys are usually few enough for a broadcast join.
    valid_by_key = parsed.filter(col("motivo").isNull()).groupBy(table.key)
    last_lines = valid_by_key.agg(
        F.max("id_linea").alias("last_line"), count("*").alias("lines")
    )
    duplicate_keys = stage(last_lines.filter(col("lines") > 1).drop("lines"))

    superseded = when(col("id_linea") < col("last_line"), SUPERSEDED)
    outcome = coalesce("motivo", superseded, lit(LOADED))
    return join_dimensions(parsed, {table.key: duplicate_keys}).withColumn(
        "resultado", outcome
    )


def split_records_and_rejects(
    classified_lines: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into typed records to load and rejects to quarantine."""
    is_loaded = col("resultado") == LOADED
    rejects = classified_lines.filter(~is_loaded).select(
        *CSV_LINES.columns, "resultado", "columna"
    )
    return classified_lines.filter(is_loaded).select(*table.columns), rejects


def _import_table(lines: DataFrame, table: Table, output_dir: str) -> DataFrame:
    classified_lines = classify_lines(lines, table)
    records, rejects = split_records_and_rejects(classified_lines, table)
    publish(records, output_dir, table.name)
    publish(rejects, f"{output_dir}/cuarentena", table.name)
    return classified_lines.select("archivo", "tabla", "resultado")
