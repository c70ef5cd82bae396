"""Job entry points for the sales reports. Each reads the star schema stored in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starkpi.plans import defaults
from starkpi.plans.reports import cohorts, publication, rankings, rfm, trends
from starkpi.sources.parquet import read_star
from starkpi.workspace import resolve_output_folder


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, transactions, customers and average sale, with MoM and YoY change."""
    return trends.monthly_sales(read_star(spark, data_dir))


def agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents with sales by revenue, overall and within their zone, and by target attainment."""
    return rankings.agent_ranking(read_star(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Report the top products by revenue in each category (three by default), with margin and revenue share."""
    return rankings.top_products(read_star(spark, data_dir), k)


def rfm_customer_scores(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute recency, frequency and monetary quartiles and the RFM segment of each customer with a purchase."""
    return rfm.compute_rfm_scores(read_star(spark, data_dir), as_of)


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report the customer count, average RFM metrics and revenue share of each segment."""
    return rfm.rfm_segments(read_star(spark, data_dir), as_of)


def ytd_comparison(
    spark: SparkSession,
    data_dir: str,
    year: int = defaults.YEAR,
    base_year: int = defaults.BASE_YEAR,
) -> DataFrame:
    """Compare monthly and year-to-date revenue between two years."""
    return trends.ytd_comparison(read_star(spark, data_dir), year, base_year)


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first: str = defaults.FIRST_COHORT,
    last: str = defaults.LAST_COHORT,
) -> DataFrame:
    """Report first-year customer retention for a range of monthly acquisition cohorts."""
    return cohorts.cohort_retention(read_star(spark, data_dir), first, last)


def sales_summary(
    spark: SparkSession, data_dir: str, split_date: date = defaults.YEAR_START
) -> DataFrame:
    """Compute control totals for reconciling a sales load."""
    return trends.summarise_sales(read_star(spark, data_dir), split_date)


def analysis_report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Publish the six reports as tables, and return their row counts and control totals."""
    return publication.publish_reports(
        read_star(spark, data_dir), resolve_output_folder(spark, data_dir, output), year
    )
