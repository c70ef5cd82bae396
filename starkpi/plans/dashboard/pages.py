"""The eighteen datasets behind the five dashboard pages.

Each function takes a star schema and the page's slicer filters, in the format accepted by `evaluate`. If the
star is split by role, each result has a leading `rol` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, get, lit, when

from starkpi.measures import catalog as m
from starkpi.measures import evaluate
from starkpi.measures.context import LEVEL_COLUMN, EvaluationContext, Filters
from starkpi.operators.ordering import top_n
from starkpi.star import Star

# Attainment is shown in red below RED_THRESHOLD and in green above GREEN_THRESHOLD.
RED_THRESHOLD = 0.8
GREEN_THRESHOLD = 1.0
GAUGE_SCALE = {"minimo": 0.0, "maximo": 1.5, "meta": 1.0}
HEADLINE_CARDS = [
    m.TOTAL_SALES,
    m.TRANSACTIONS,
    m.AVERAGE_TICKET,
    m.MARGIN_RATE,
    m.UNIQUE_CUSTOMERS,
]


def _with_level_names(star: Star, df: DataFrame, *names: str) -> DataFrame:
    """Replace hierarchy level IDs with `names`, ordered from the finest level to the grand total."""
    level_name = get(lit(list(names)), bit_count(LEVEL_COLUMN)).alias("nivel")
    return df.select(
        *star.scope,
        level_name,
        *[c for c in df.columns if c not in (*star.scope, LEVEL_COLUMN)],
    )


def _attainment_band(attainment: Column) -> Column:
    return (
        when(attainment < RED_THRESHOLD, "rojo")
        .when(attainment > GREEN_THRESHOLD, "verde")
        .when(attainment.isNotNull(), "medio")
    )


def executive_kpis(star: Star, filters: Filters = None) -> DataFrame:
    """Return the five headline KPIs in a single row."""
    return evaluate(star, HEADLINE_CARDS, filters=filters, keep_empty=True)


def sales_trend(star: Star, filters: Filters = None) -> DataFrame:
    """Return monthly revenue and its prior-year value. Sales outside the calendar have a null month."""
    return evaluate(
        star, [m.TOTAL_SALES, m.SALES_LAST_YEAR], ["calendar.anio_mes"], filters
    )


def sales_by_category(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue by product category, in descending order."""
    df = evaluate(star, [m.TOTAL_SALES], ["products.categoria"], filters)
    return df.orderBy(*star.scope, desc(m.TOTAL_SALES.name))


def sales_by_zone(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue by the agent's current zone."""
    return evaluate(star, [m.TOTAL_SALES], ["agents.zona"], filters)


def yearly_summary(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue, growth and margin by year."""
    return evaluate(
        star, [m.TOTAL_SALES, m.YOY_GROWTH, m.MARGIN_RATE], ["calendar.anio"], filters
    )


def agent_scorecard(star: Star, filters: Filters = None) -> DataFrame:
    """Return agent KPIs by name and zone, with subtotals. Agents without sales are included."""
    measures = [
        m.TOTAL_SALES,
        m.AVERAGE_MONTHLY_SALES,
        m.MONTHLY_TARGET,
        m.TARGET_ATTAINMENT,
        m.AGENT_RANK,
    ]
    df = evaluate(
        star,
        measures,
        ["agents.nombre", "agents.zona"],
        filters,
        totals=True,
        keep_empty=True,
    )
    df = _with_level_names(star, df, "zona", "nombre", "total")
    band = _attainment_band(col(m.TARGET_ATTAINMENT.name)).alias("banda")
    return df.select(*df.columns[:-1], band, m.AGENT_RANK.name)


def agent_sales_vs_target(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue by agent name, with the average target of all visible agents as a reference line."""
    visible_agents = EvaluationContext.of(star, filters=filters).visible("agents")
    avg_target = visible_agents.agg(
        F.sum("target_mensual").cast("double") / count("target_mensual")
    ).scalar()
    return evaluate(star, [m.TOTAL_SALES], ["agents.nombre"], filters).withColumn(
        "linea_target", avg_target
    )


def attainment_gauge(star: Star, filters: Filters = None) -> DataFrame:
    """Return target attainment and the gauge scale for the company and for each manager."""
    df = evaluate(
        star,
        [m.TARGET_ATTAINMENT],
        ["agents.gerente"],
        filters,
        totals=True,
        keep_empty=True,
    )
    df = _with_level_names(star, df, "gerente", "total")
    gauge_df = df.filter((col("nivel") == "total") | col("gerente").isNotNull())
    return gauge_df.withColumns(
        {name: lit(value) for name, value in GAUGE_SCALE.items()}
    )


def product_mix(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue by category and subcategory, with subtotals."""
    df = evaluate(
        star,
        [m.TOTAL_SALES],
        ["products.categoria", "products.subcategoria"],
        filters,
        totals=True,
    )
    return _with_level_names(star, df, "subcategoria", "categoria", "total")


def price_vs_margin(star: Star, filters: Filters = None) -> DataFrame:
    """Return the list price, revenue and margin of each product sold."""
    product_columns = [
        "products.id_producto",
        "products.categoria",
        "products.precio_lista",
    ]
    return evaluate(star, [m.TOTAL_SALES, m.MARGIN_RATE], product_columns, filters)


def best_sellers(star: Star, filters: Filters = None, n: int = 10) -> DataFrame:
    """Return the top `n` product names by revenue, including ties."""
    revenue_by_name = evaluate(star, [m.TOTAL_SALES], ["products.nombre"], filters)
    return top_n(revenue_by_name, m.TOTAL_SALES.name, n, "posicion", within=star.scope)


def customer_kpis(star: Star, filters: Filters = None) -> DataFrame:
    """Return the three customer KPIs in a single row."""
    measures = [m.UNIQUE_CUSTOMERS, m.AVERAGE_CUSTOMER_VALUE, m.CANCELLATION_RATE]
    return evaluate(star, measures, filters=filters, keep_empty=True)


def sales_by_segment(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue and unique customers by customer segment."""
    return evaluate(
        star, [m.TOTAL_SALES, m.UNIQUE_CUSTOMERS], ["customers.segmento"], filters
    )


def sales_by_region(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue by customer region."""
    return evaluate(star, [m.TOTAL_SALES], ["customers.region"], filters)


def segment_region_detail(star: Star, filters: Filters = None) -> DataFrame:
    """Return revenue, unique customers and average ticket by segment and region."""
    measures = [m.TOTAL_SALES, m.UNIQUE_CUSTOMERS, m.AVERAGE_TICKET]
    return evaluate(star, measures, ["customers.segmento", "customers.region"], filters)


def ytd_curve(star: Star, filters: Filters = None) -> DataFrame:
    """Return year-to-date revenue by year and month number, plus null-year rows for when no year is selected."""
    year, month = "calendar.anio", "calendar.mes"
    measures = [m.SALES_YTD, m.SALES_YTD_LAST_YEAR]
    return evaluate(
        star, measures, [year, month], filters, totals=[[year, month], [month]]
    ).drop(LEVEL_COLUMN)


def mom_trend(star: Star, filters: Filters = None) -> DataFrame:
    """Return month-over-month growth, flagged when negative."""
    df = evaluate(star, [m.MOM_GROWTH], ["calendar.anio_mes"], filters)
    return df.withColumn("negativo", col(m.MOM_GROWTH.name) < 0)


def trend_kpis(star: Star, filters: Filters = None) -> DataFrame:
    """Return the four trend KPIs by year. MoM growth compares the whole year with the previous December."""
    measures = [m.SALES_YTD, m.YTD_GROWTH, m.MOM_GROWTH, m.YOY_GROWTH]
    return evaluate(star, measures, ["calendar.anio"], filters, keep_empty=True).filter(
        col("anio").isNotNull()
    )


Dataset = Callable[[Star, Filters], DataFrame]

PAGES: dict[str, list[Dataset]] = {
    "summary": [
        executive_kpis,
        sales_trend,
        sales_by_category,
        sales_by_zone,
        yearly_summary,
    ],
    "agents": [agent_scorecard, agent_sales_vs_target, attainment_gauge],
    "products": [product_mix, price_vs_margin, best_sellers],
    "customers": [
        customer_kpis,
        sales_by_segment,
        sales_by_region,
        segment_region_detail,
    ],
    "trends": [ytd_curve, mom_trend, trend_kpis],
}
