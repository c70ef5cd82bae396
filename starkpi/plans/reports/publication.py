"""Publish the six sales reports in a single run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starkpi.functions.numbers import whole
from starkpi.plans import defaults
from starkpi.plans.reports import cohorts, rankings, rfm, trends
from starkpi.session import run_in_parallel
from starkpi.sources.parquet import publish
from starkpi.star import Star


def get_report_definitions(
    year: int = defaults.YEAR,
) -> dict[str, tuple[Callable[[Star], DataFrame], str]]:
    """Map each table name to its report function for `year` and the column summed for its control total."""
    cohort_range = {"first": f"{year - 1}-01", "last": f"{year - 1}-09"}
    return {
        "monthly_sales": (trends.monthly_sales, "ventas_total"),
        "agent_ranking": (rankings.agent_ranking, "ventas_total"),
        "top_products_per_category": (rankings.top_products, "ingresos_total"),
        "rfm_segment_summary": (rfm.rfm_segments, "valor_total_segmento"),
        "ytd_comparison": (
            partial(trends.ytd_comparison, year=year, base_year=year - 1),
            f"ventas_{year}",
        ),
        "cohort_retention": (
            partial(cohorts.cohort_retention, **cohort_range),
            "clientes_activos",
        ),
    }


def publish_reports(
    star: Star, output_dir: str, year: int = defaults.YEAR
) -> DataFrame:
    """Overwrite the report tables in `output_dir`, and return each written table's row count and control total."""
    reports = get_report_definitions(year)
    # Open every table up front so that all six reports read the same snapshot of files.
    star = Star.of(**star.tables())

    def publish_report(name: str) -> DataFrame:
        build_report, control_column = reports[name]
        return publish(build_report(star), output_dir, name).agg(
            lit(name).alias("informe"),
            count("*").alias("filas"),
            whole(F.sum(control_column)).alias("control"),
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(star.sales.sparkSession, publish_report, reports),
    )
