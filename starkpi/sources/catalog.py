"""Register the star schema as tables in a Spark catalog namespace so it can be queried with SQL."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starkpi.schema import DIMENSIONS, SALES, STAR_TABLES, Table
from starkpi.session import run_in_parallel
from starkpi.sources.files import qualify_path
from starkpi.sources.parquet import table_path
from starkpi.star import Star

log = logging.getLogger(__name__)


def derive_namespace(location: str) -> str:
    """Derive a deterministic, location-specific namespace name from a hash of `location`."""
    return f"starkpi_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(location: str) -> str:
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_star(
    spark: SparkSession,
    namespace: str,
    location: str,
    replace: bool = False,
    enforce_widths: bool = True,
) -> None:
    """Create the namespace and the five typed tables if they do not exist.

    With `replace`, existing tables are dropped and recreated. Data files are stored at `location` in the
    layout that `read_star` expects. With `enforce_widths`, inserting a string longer than its column fails.
    """
    location = qualify_path(spark, location)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)} {_location_clause(location)}"
    )
    for table in STAR_TABLES.values():
        qualified_name = _quote_identifier(namespace, table.name)
        column_types = table.declared if enforce_widths else table.types
        columns_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in column_types.items()
        )
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        location_clause = _location_clause(table_path(location, table.name))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet {location_clause}"
        )


def load_table(df: DataFrame, namespace: str, table: Table) -> None:
    """Overwrite a star schema table with `df`, without repartitioning or sorting it."""
    df.select(*table.columns).write.insertInto(
        _quote_identifier(namespace, table.name), overwrite=True
    )
    log.info("loaded %s.%s", namespace, table.name)


def load_star(star: Star, namespace: str) -> Star:
    """Overwrite all five tables, dimensions first, and return a `Star` backed by the catalog tables."""
    tables = star.tables()
    spark = star.sales.sparkSession
    run_in_parallel(
        spark,
        lambda name: load_table(tables[name], namespace, DIMENSIONS[name]),
        DIMENSIONS,
    )
    load_table(star.sales, namespace, SALES)
    return read_namespace(spark, namespace)


def read_namespace(spark: SparkSession, namespace: str) -> Star:
    """Read the star schema from the catalog tables in `namespace`."""
    return Star(
        lambda name: spark.table(_quote_identifier(namespace, STAR_TABLES[name].name))
    )


def create_views(star: Star, view_names: Mapping[str, str] | None = None) -> None:
    """Register the five tables as temp views. `view_names` overrides the names for 'sales', 'calendar', etc."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(
            _quote_identifier((view_names or {}).get(name, STAR_TABLES[name].name))
        )
