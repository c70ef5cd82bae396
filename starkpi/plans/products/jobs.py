"""Entry points for the product analytics jobs. Each job reads the star schema stored in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans import defaults
from starkpi.plans.products import baskets, demand, returns, revenue
from starkpi.sources.parquet import read_star


def price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.YEAR,
    base_year: int = defaults.BASE_YEAR,
) -> DataFrame:
    """Decompose each category's revenue change between two years into volume, price and assortment effects."""
    return revenue.compute_price_volume_bridge(
        read_star(spark, data_dir), year, base_year
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount percentiles by category and segment, since bulk orders skew the mean."""
    return revenue.estimate_ticket_percentiles(read_star(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find cross-selling candidates: product pairs that co-occur in baskets, with confidence and lift."""
    return baskets.find_frequent_pairs(read_star(spark, data_dir), min_baskets)


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by frequent co-purchases."""
    return baskets.find_bundle_groups(read_star(spark, data_dir))


def product_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue and demand variability (ABC-XYZ) to guide stocking decisions."""
    return demand.classify_demand(read_star(spark, data_dir))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest preceding purchase, flagging returns not covered by purchases."""
    return returns.match_returns(read_star(spark, data_dir))
