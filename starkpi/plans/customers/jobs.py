"""Entry points for the customer analyses. Each job reads the star schema stored in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans import defaults
from starkpi.plans.customers import activity, cities, estimates, value
from starkpi.sources.parquet import publish, read_star
from starkpi.workspace import resolve_output_folder


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.YEAR,
    base_year: int = defaults.BASE_YEAR,
) -> DataFrame:
    """Count customer transitions between RFM segments from the end of `base_year` to the end of `year`."""
    return activity.compute_segment_migration(
        read_star(spark, data_dir), base_year, year
    )


def customer_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return activity.compute_monthly_flows(read_star(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compute active customers and revenue over the trailing `days` (default 90) for each day and segment."""
    return activity.compute_rolling_active_customers(read_star(spark, data_dir), days)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative margin per customer for each cohort and month."""
    return value.compute_cohort_lifetime_value(read_star(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to ABC classes: the first 80% of revenue, the next 15% and the remainder."""
    return value.compute_revenue_concentration(read_star(spark, data_dir))


def collated_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by city and payment type, merging labels that differ in case, accents or trailing spaces."""
    return cities.aggregate_sales_by_city(read_star(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and zone, then merge them to estimate distinct customers at each level."""
    sketches = estimates.build_customer_sketches(read_star(spark, data_dir))
    return estimates.estimate_unique_customers(
        publish(
            sketches,
            resolve_output_folder(spark, data_dir, output),
            "clientes_mes_zona",
        )
    )


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles, without sorting the customers."""
    return estimates.compute_approx_rfm_scores(read_star(spark, data_dir))
