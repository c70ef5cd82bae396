"""Job entry points for the dashboard tables.

Each job reads the tables stored in `data_dir`. Page dataset jobs also accept slicer filters and an optional
role or user for row-level security.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starkpi.measures import Measure, evaluate
from starkpi.measures.catalog import BUILT_IN_MEASURES
from starkpi.measures.context import Filters
from starkpi.plans import defaults
from starkpi.plans.dashboard import (
    access,
    drilldowns,
    pages,
    refresh,
    saved_views,
    user_pages,
)
from starkpi.roles import for_role, for_user
from starkpi.schema import ROLE_GRANTS, SAVED_VIEWS
from starkpi.sources.parquet import read_star, read_table
from starkpi.star import Star
from starkpi.workspace import resolve_output_folder


def _read_star_with_access_filter(
    spark: SparkSession, data_dir: str, role: str | None, user: str | None
) -> Star:
    star = read_star(spark, data_dir)
    if user is not None:
        star = for_user(star, read_table(spark, data_dir, ROLE_GRANTS), user)
    return star if role is None else for_role(star, role)


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Summary page: revenue, transaction count, average ticket, margin and unique customers."""
    return pages.executive_kpis(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Summary page: monthly revenue compared with the same month of the prior year."""
    return pages.sales_trend(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def sales_by_category(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Summary page: revenue by product category, in descending order."""
    return pages.sales_by_category(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def sales_by_zone(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Summary page: revenue by the agent's current zone."""
    return pages.sales_by_zone(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def yearly_summary(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Summary page: revenue, growth and margin by year."""
    return pages.yearly_summary(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def agent_scorecard(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Agents page: revenue, target, colour band and rank by agent name and zone, with subtotals."""
    return pages.agent_scorecard(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def agent_sales_vs_target(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Agents page: revenue by agent name compared with the average target."""
    return pages.agent_sales_vs_target(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def attainment_gauge(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Agents page: target attainment of the company and of each manager's team."""
    return pages.attainment_gauge(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def product_mix(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Products page: revenue by category and subcategory, with subtotals."""
    return pages.product_mix(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def price_vs_margin(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Products page: list price against margin for every product sold."""
    return pages.price_vs_margin(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def best_sellers(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Products page: the top ten product names by revenue."""
    return pages.best_sellers(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def customer_kpis(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Customers page: unique customers, revenue per customer and cancellation rate."""
    return pages.customer_kpis(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def sales_by_segment(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Customers page: revenue and unique customers by segment."""
    return pages.sales_by_segment(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def sales_by_region(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Customers page: revenue by customer region."""
    return pages.sales_by_region(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def segment_region_detail(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Customers page: revenue, unique customers and average ticket by segment and region."""
    return pages.segment_region_detail(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def ytd_curve(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Trends page: year-to-date revenue by month, compared with the prior year."""
    return pages.ytd_curve(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def mom_trend(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Trends page: month-over-month growth, with declines flagged."""
    return pages.mom_trend(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def trend_kpis(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    role: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Trends page: year-to-date revenue and YTD, MoM and YoY growth by year."""
    return pages.trend_kpis(
        _read_star_with_access_filter(spark, data_dir, role, user), filters
    )


def daily_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by zone, with MTD, QTD and YTD totals and a prior-year comparison."""
    return drilldowns.compute_daily_period_to_date(read_star(spark, data_dir))


def category_month_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue changes by category."""
    return drilldowns.compute_category_month_variations(read_star(spark, data_dir))


def calendar_drilldown_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period measures at each calendar hierarchy level, from grand total down to week."""
    return drilldowns.build_calendar_drilldown(read_star(spark, data_dir))


def customer_month_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly statement for every customer."""
    return drilldowns.build_customer_statements(read_star(spark, data_dir))


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the base measures for every combination of five slicers."""
    return drilldowns.build_slicer_cube(read_star(spark, data_dir))


def status_slicer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards by zone for each status slicer selection."""
    return drilldowns.compute_status_slicer_measures(read_star(spark, data_dir))


def agent_rank_under_filter(
    spark: SparkSession, data_dir: str, hired_from: date = defaults.NEW_HIRES_FROM
) -> DataFrame:
    """Rank recently hired agents against all agents in each quarter."""
    return drilldowns.rank_new_hires(read_star(spark, data_dir), hired_from)


def custom_discount_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of discounts by volume tier and category."""
    return drilldowns.compute_discount_measures(read_star(spark, data_dir))


def formatted_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format monthly KPIs as strings, using Argentine currency and percent formats."""
    return drilldowns.format_monthly_kpis(read_star(spark, data_dir))


def adhoc_measure_evaluation(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[Measure | str] = tuple(BUILT_IN_MEASURES),
    by: Sequence[str] = ("calendar.anio", "calendar.trimestre_label", "agents.nombre"),
    filters: Filters = None,
    role: str | None = None,
    totals: bool | Sequence[Sequence[str]] = True,
    user: str | None = None,
) -> DataFrame:
    """Evaluate measures for any grouping, filters and role. Defaults to all 25 by year, quarter and agent."""
    return evaluate(
        _read_star_with_access_filter(spark, data_dir, role, user),
        measures,
        by,
        filters,
        totals,
    )


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, unique customers and target attainment for each saved view."""
    return saved_views.compute_saved_view_kpis(
        read_star(spark, data_dir), read_table(spark, data_dir, SAVED_VIEWS)
    )


def sliced_period_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-to-date revenue and prior-period comparisons by saved view and month."""
    return saved_views.compute_sliced_period_measures(
        read_star(spark, data_dir), read_table(spark, data_dir, SAVED_VIEWS)
    )


def role_sales_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each role's sales to a separate folder and return the sales in every extract."""
    extracts = access.write_role_extracts(
        read_star(spark, data_dir), resolve_output_folder(spark, data_dir, output)
    )
    return extracts.select("rol", "id_venta", "fecha", "zona", "estado", "monto_total")


def role_agent_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment and rank by agent name from the sales visible to each role."""
    return access.compute_agent_attainment_by_role(read_star(spark, data_dir))


def user_visible_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count, revenue and customer count visible to each user."""
    return access.compute_user_visible_kpis(
        read_star(spark, data_dir), read_table(spark, data_dir, ROLE_GRANTS)
    )


def page_viewed_as_user(
    spark: SparkSession,
    data_dir: str,
    page: str = "customers",
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Build a dashboard page for every user, or only for `users`, using the union of each user's roles."""
    grants = read_table(spark, data_dir, ROLE_GRANTS)
    return user_pages.build_page_for_users(
        read_star(spark, data_dir), grants, page, users
    )


def role_grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report role grants that are unknown, covered by a broader role of the same user, or duplicated."""
    return access.audit_grants(read_table(spark, data_dir, ROLE_GRANTS))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the model, publish all eighteen datasets for every role, and return the headline KPIs."""
    published = refresh.refresh_dashboard(
        read_star(spark, data_dir), resolve_output_folder(spark, data_dir, output)
    )
    return published["executive_kpis"]
