"""Build typed dimension tables from raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkpi.operators.conformance import ConformResult, conform
from starkpi.schema import Table
from starkpi.sources.csv_lines import get_latest_records, parse_records


def build_dimension(records: DataFrame, table: Table) -> ConformResult:
    """Rename columns by position and cast them to `table`'s schema, separating out invalid records."""
    return conform(records.toDF(*table.columns), table)


def build_dimension_from_deliveries(lines: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid delivered record for each key. Invalid lines never overwrite earlier records."""
    return get_latest_records(
        parse_records(lines, table).filter(col("motivo").isNull()), table
    )
