"""Full load from order lines to catalog tables and CSV exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starkpi.plans import defaults
from starkpi.plans.preparation.calendars import build_calendar
from starkpi.plans.preparation.sales import build_sales
from starkpi.plans.reports.trends import summarise_sales
from starkpi.sources.catalog import create_star, load_star
from starkpi.sources.csv_files import export_csv
from starkpi.sources.parquet import cluster_by_date
from starkpi.star import Star

_COUNT_COLUMNS = {
    "calendar": "filas_calendario",
    "customers": "filas_cliente",
    "products": "filas_producto",
    "agents": "filas_agente",
    "sales": "filas_ventas",
}


def load_from_orders(
    source: Star,
    order_lines: DataFrame,
    output_dir: str,
    namespace: str,
    start_date: date = defaults.CALENDAR_START,
    end_date: date = defaults.YEAR_END,
) -> Star:
    """Load a star schema from `source`'s customers, products and agents, a new calendar and the priced order lines.

    Overwrites the `namespace` tables in `output_dir` and their CSV exports in `<output_dir>/csv`.
    """
    spark = order_lines.sparkSession
    star = source.replace(
        calendar=build_calendar(spark, start_date, end_date),
        sales=cluster_by_date(build_sales(order_lines, source.products, source.agents)),
    )
    create_star(spark, namespace, output_dir, replace=True, enforce_widths=False)
    loaded_star = load_star(star, namespace)
    export_csv(loaded_star, f"{output_dir}/csv")
    return loaded_star


def build_load_report(star: Star, split_date: date = defaults.YEAR_START) -> DataFrame:
    """Return a single row with each table's row count and the sales control totals."""
    counts = [
        star.table(name).agg(count("*")).scalar().alias(column)
        for name, column in _COUNT_COLUMNS.items()
    ]
    return summarise_sales(star, split_date).select(*counts, "*")
