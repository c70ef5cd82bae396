"""Entry points for the agent analyses. Each job reads the star schema stored in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans.agents import allocation, attainment, zones
from starkpi.sources.parquet import read_star


def agent_shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive months in which an agent was below 80% of target."""
    return attainment.find_shortfall_streaks(read_star(spark, data_dir))


def manager_seasonal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's monthly revenue with its seasonally weighted target."""
    return attainment.compute_seasonal_attainment(read_star(spark, data_dir))


def target_allocation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each agent's annual target across product categories."""
    return allocation.allocate_targets(read_star(spark, data_dir))


def agent_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each agent's zone history from their sales and flag stale zones in the agent dimension."""
    return zones.build_zone_history(read_star(spark, data_dir))
