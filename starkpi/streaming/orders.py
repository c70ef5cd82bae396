"""Price a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starkpi.plans.preparation.sales import price_lines
from starkpi.schema import ORDER_LINES, SALES, Table
from starkpi.sources.parquet import table_path
from starkpi.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendOnlyTable,
    Trigger,
    start,
)

_QUARANTINE_TABLE = Table("cuarentena", {**ORDER_LINES.declared, **SALES.declared})


def priced_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    """Return the table of priced sales, which has the twelve fact table columns."""
    return AppendOnlyTable(spark, table_path(location, SALES.name), SALES.ddl)


def quarantine_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    """Return the table of order lines that could not be priced, with the columns needed to reprocess them."""
    return AppendOnlyTable(
        spark, table_path(location, _QUARANTINE_TABLE.name), _QUARANTINE_TABLE.ddl
    )


def price_orders(
    lines_df: DataFrame,
    products_df: DataFrame,
    agents_df: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Deduplicate and price order lines, appending each to `priced_table` or, if unpriced, `quarantine_table`.

    Lines with the same sale key are assumed to be exact duplicates.
    """
    spark = lines_df.sparkSession
    has_amount = col("monto_total").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            priced_df = price_lines(batch_df.persist(), products_df, agents_df)
            priced_table(spark, location).append(
                priced_df.filter(has_amount).select(*SALES.columns), batch=batch_id
            )
            quarantine_table(spark, location).append(
                priced_df.filter(~has_amount), batch=batch_id
            )
        finally:
            batch_df.unpersist()

    return start(lines_df.dropDuplicates([SALES.key]), location, write_batch, trigger)
