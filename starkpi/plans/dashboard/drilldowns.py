"""Drill-down tables for the dashboard pages: finer grains, all slicer combinations and custom measures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starkpi.functions.formatting import as_currency, as_percent
from starkpi.functions.numbers import ratio, rounded_ratio
from starkpi.functions.pricing import volume_tier
from starkpi.measures import ANY, Formula, Sum, cube, evaluate, format_measures
from starkpi.measures import catalog as m
from starkpi.plans import defaults
from starkpi.star import Star

# Excludes sales whose date is null or outside the calendar.
IN_CALENDAR_FILTER = {"calendar.fecha": ANY}


def compute_daily_period_to_date(star: Star) -> DataFrame:
    """Compute daily revenue by zone, with period-to-date totals and prior-year values."""
    measures = [
        m.TOTAL_SALES,
        m.SALES_MTD,
        m.SALES_QTD,
        m.SALES_YTD,
        m.SALES_LAST_YEAR,
        m.SALES_YTD_LAST_YEAR,
    ]
    return evaluate(
        star, measures, ["calendar.fecha", "sales.zona"], IN_CALENDAR_FILTER
    )


def compute_category_month_variations(star: Star) -> DataFrame:
    """Compute monthly revenue by category, with month-over-month, year-over-year and year-to-date changes."""
    measures = [
        m.TOTAL_SALES,
        m.SALES_PREVIOUS_MONTH,
        m.SALES_LAST_YEAR,
        *m.FOLDERS["variations"],
    ]
    return evaluate(
        star, measures, ["calendar.anio_mes", "products.categoria"], IN_CALENDAR_FILTER
    )


def build_customer_statements(star: Star) -> DataFrame:
    """Compute monthly revenue by customer, with prior-month, prior-year and year-to-date values."""
    measures = [
        m.TOTAL_SALES,
        m.SALES_PREVIOUS_MONTH,
        m.SALES_LAST_YEAR,
        m.SALES_YTD,
        m.SALES_YTD_LAST_YEAR,
    ]
    return evaluate(
        star, measures, ["sales.id_cliente", "calendar.anio_mes"], IN_CALENDAR_FILTER
    )


def build_calendar_drilldown(star: Star) -> DataFrame:
    """Evaluate the period measures for the whole calendar, each year, and each year's quarters, months and weeks."""
    measures = [
        m.TOTAL_SALES,
        m.SALES_MTD,
        m.SALES_QTD,
        m.SALES_YTD,
        m.SALES_PREVIOUS_MONTH,
        m.SALES_LAST_YEAR,
    ]
    date_parts = ["trimestre", "mes", "semana"]
    year, *periods = [f"calendar.{column}" for column in ["anio", *date_parts]]
    grouping_sets = [[], [year], *[[year, period] for period in periods]]
    cells = evaluate(
        star,
        measures,
        [year, *periods],
        IN_CALENDAR_FILTER,
        totals=grouping_sets,
        keep_empty=True,
    )
    grain = coalesce(
        *[when(col(column).isNotNull(), column) for column in [*date_parts, "anio"]],
        lit("total"),
    )
    return cells.select(
        grain.alias("nivel"),
        "anio",
        coalesce(*date_parts).alias("periodo"),
        *[measure.name for measure in measures],
    )


def build_slicer_cube(star: Star) -> DataFrame:
    """Evaluate the base measures for all 32 grouping sets of year, quarter, zone, category and segment."""
    slicers = [
        "calendar.anio",
        "calendar.trimestre_label",
        "agents.zona",
        "products.categoria",
        "customers.segmento",
    ]
    measures = [
        m.TOTAL_SALES,
        m.TRANSACTIONS,
        m.UNITS_SOLD,
        m.UNIQUE_CUSTOMERS,
        m.TOTAL_COST,
        m.GROSS_MARGIN,
        m.CANCELLATION_RATE,
    ]
    # Include the row count to retain every cell that has a sale, even if all its measures are null.
    return evaluate(
        star, [*measures, m.VISIBLE_ROWS], slicers, totals=cube(slicers)
    ).drop(m.VISIBLE_ROWS.name)


def compute_status_slicer_measures(star: Star) -> DataFrame:
    """Evaluate measures by zone and status. Only the visible row count respects the status slicer."""
    measures = [m.VISIBLE_ROWS, m.TOTAL_SALES, m.TRANSACTIONS, m.CANCELLATION_RATE]
    return evaluate(star, measures, ["sales.zona", "sales.estado"])


def rank_new_hires(star: Star, hired_from: date = defaults.NEW_HIRES_FROM) -> DataFrame:
    """Rank all agent names by quarterly revenue, then filter to the names of recent hires."""
    group_cols = ["calendar.anio", "calendar.trimestre", "agents.nombre"]
    ranked_agents = evaluate(
        star, [m.TOTAL_SALES, m.AGENT_RANK], group_cols, IN_CALENDAR_FILTER
    )
    new_hires = star.agents.filter(col("fecha_ingreso") >= hired_from)
    return ranked_agents.join(new_hires, "nombre", "left_semi").select(
        *ranked_agents.columns
    )


def compute_discount_measures(star: Star) -> DataFrame:
    """Compute the discount amount and effective discount rate against list prices, by volume tier and category.

    Uses only the model's public extension points: a calculated column and three custom measures.
    """
    star = star.with_column("sales", "tramo", volume_tier(col("cantidad")))
    list_price_sales = Sum("ventas_lista", "cantidad", times="products.precio_lista")
    discount_amount = Formula(
        "descuento_cedido", [list_price_sales, m.TOTAL_SALES], m.amount_change
    )
    discount_rate = Formula(
        "descuento_efectivo", [discount_amount, list_price_sales], ratio
    )
    measures = [m.TOTAL_SALES, list_price_sales, discount_amount, discount_rate]
    # Include the transaction count to retain cells whose completed sales all have null amounts.
    return evaluate(
        star, [*measures, m.TRANSACTIONS], ["sales.tramo", "products.categoria"]
    ).drop(m.TRANSACTIONS.name)


def format_monthly_kpis(star: Star) -> DataFrame:
    """Format monthly revenue, cost, margin and average ticket as display strings."""
    # Round the ratios from the exact amounts so that the last displayed digit is correct at any magnitude.
    average_ticket = Formula(
        "ticket_promedio",
        m.AVERAGE_TICKET.inputs,
        lambda a, b: rounded_ratio(a, b, 0),
        display=as_currency,
    )
    margin_rate = Formula(
        "margen_pct",
        m.MARGIN_RATE.inputs,
        lambda a, b: rounded_ratio(a, b, 3),
        display=as_percent,
    )
    measures = [
        m.TOTAL_SALES,
        m.TOTAL_COST,
        m.GROSS_MARGIN,
        average_ticket,
        margin_rate,
    ]
    # Include the transaction count to retain months whose sales all have null amounts.
    monthly_kpis = evaluate(
        star, [*measures, m.TRANSACTIONS], ["calendar.anio_mes"], IN_CALENDAR_FILTER
    )
    return format_measures(monthly_kpis.drop(m.TRANSACTIONS.name), measures)
