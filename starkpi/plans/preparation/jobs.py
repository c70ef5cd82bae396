"""Entry points for the table preparation jobs. Each job reads the tables stored in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans.preparation import calendars, dimensions, sales, weights
from starkpi.schema import CALENDAR, CSV_LINES, CUSTOMERS, ORDER_LINES, PRODUCTS
from starkpi.sources.parquet import read_star, read_table


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing calendar days needed to cover every date in the star schema in whole years."""
    return calendars.build_missing_calendar_days(read_star(spark, data_dir))


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales fact rows from the order lines, adding zone, discount and price."""
    star = read_star(spark, data_dir)
    return sales.build_sales(
        read_table(spark, data_dir, ORDER_LINES), star.products, star.agents
    )


def sale_key_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential sale numbers and keys to the order lines, in date order."""
    return sales.assign_sale_keys(read_table(spark, data_dir, ORDER_LINES))


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's latest valid record in the delivered price lists."""
    return dimensions.build_dimension_from_deliveries(
        read_table(spark, data_dir, CSV_LINES), PRODUCTS
    )


def category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each customer and each product being sampled for a sale."""
    return weights.compute_category_weights(read_star(spark, data_dir))


def seasonal_day_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar day's expected share of sales."""
    return weights.compute_seasonal_weights(read_table(spark, data_dir, CALENDAR))


def weighted_customer_sample(
    spark: SparkSession, data_dir: str, draws_per_customer: int = 30, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of customers with replacement, weighted by segment."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return weights.sample_customers(
        customers, draws_per_customer * customers.count(), seed
    )


def segment_assignment_by_region(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Deterministically assign each customer a segment and payment type from the expected distributions."""
    return weights.assign_segments(read_table(spark, data_dir, CUSTOMERS), seed)
