"""Entry points for the model jobs. Each job reads the star schema stored in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans import defaults
from starkpi.plans.models import (
    cancellations,
    churn,
    clusters,
    forecast,
    recommendations,
)
from starkpi.sources.parquet import read_star


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six groups for comparison with the six rule-based segments."""
    return clusters.cluster_customers_by_value(read_star(spark, data_dir))


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.LAST_QUARTER_START,
    last_day: date = defaults.YEAR_END,
) -> DataFrame:
    """Forecast daily transactions per zone from `first_day` to `last_day`."""
    return forecast.forecast_transactions(
        read_star(spark, data_dir), first_day, last_day
    )


def customer_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.THIRD_QUARTER_END
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days after `cutoff`."""
    return churn.churn_risk(read_star(spark, data_dir), cutoff)


def sale_cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.SECOND_HALF_START
) -> DataFrame:
    """Predict the cancellation probability of each sale on or after `cutoff`, training on earlier sales."""
    return cancellations.cancellation_risk(read_star(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.LAST_QUARTER_START
) -> DataFrame:
    """Recommend five new products to each customer, based on purchases before `cutoff`."""
    return recommendations.recommend(read_star(spark, data_dir), cutoff)
