"""Read the current state of the star schema after merges and upserts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starkpi.plans.maintenance.sales_store import SalesStore
from starkpi.schema import STAR_TABLES
from starkpi.sources.parquet import read_star
from starkpi.sources.versioned import VersionedTable
from starkpi.star import Star


def read_maintained_star(spark: SparkSession, data_dir: str, output_dir: str) -> Star:
    """Read the star schema in `data_dir`, replacing each table that has a maintained version in `output_dir`."""
    maintained_tables = {}
    for name, table in STAR_TABLES.items():
        versioned = VersionedTable(spark, f"{output_dir}/{table.name}")
        if versioned.exists():
            maintained_tables[name] = (
                SalesStore(versioned).sales()
                if name == "sales"
                else versioned.read().select(*table.columns)
            )
    return read_star(spark, data_dir).replace(**maintained_tables)
