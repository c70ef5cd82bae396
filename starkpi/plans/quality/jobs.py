"""Entry points for the data quality jobs. Each job reads the tables stored in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans.quality import (
    audit,
    customers,
    keys,
    links,
    profile,
    totals,
    volumes,
)
from starkpi.schema import CSV_LINES, CUSTOMERS, ORDER_LINES
from starkpi.sources.parquet import read_star, read_table


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate primary keys that would break a load of the deliveries and order lines."""
    csv_lines = read_table(spark, data_dir, CSV_LINES)
    order_lines = read_table(spark, data_dir, ORDER_LINES)
    return keys.find_incoming_key_violations(csv_lines, order_lines)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose date, customer, product or agent foreign key has no matching dimension row."""
    return links.orphans(read_star(spark, data_dir))


def sale_pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose discount, price, amount or zone is inconsistent with the rules applied at load time."""
    return audit.audit_pricing(read_star(spark, data_dir))


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated under different keys, which key checks miss, and the revenue they overstate."""
    return audit.find_duplicate_sales(read_star(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers, each with its canonical account."""
    return customers.find_duplicate_customers(read_table(spark, data_dir, CUSTOMERS))


def unusual_trading_days(
    spark: SparkSession, data_dir: str, weeks: int = 7
) -> DataFrame:
    """Detect days with anomalous sales volume in a zone, such as after a duplicate or missing load."""
    return volumes.detect_volume_anomalies(read_star(spark, data_dir), weeks)


def star_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null count, min/max values and string lengths against its declared type."""
    return profile.profile_columns(read_star(spark, data_dir))


def star_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's row count, null count, string length and decimal sum for external reconciliation."""
    return totals.control_totals(read_star(spark, data_dir))
