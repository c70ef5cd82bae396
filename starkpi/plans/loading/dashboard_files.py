"""Export the star schema as five CSV files, one per table, with the names that existing dashboards expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starkpi.operators.joins import union_by_name
from starkpi.plans.quality.totals import table_totals
from starkpi.schema import STAR_TABLES
from starkpi.session import run_in_parallel
from starkpi.sources.csv_files import (
    BYTE_ORDER_MARK,
    DASHBOARD_FILE_NAMES,
    csv_path,
    export_csv,
    read_csv,
)
from starkpi.sources.files import read_first_line
from starkpi.star import Star


def export_dashboard_files(star: Star, folder: str) -> DataFrame:
    """Overwrite the five files in `folder`, read them back, and return each file's header and control totals."""
    spark = star.sales.sparkSession
    export_csv(star, folder, names=DASHBOARD_FILE_NAMES, single_files=True)
    exported_star = read_csv(spark, folder, DASHBOARD_FILE_NAMES)

    def summarise_file(name: str) -> DataFrame:
        table = STAR_TABLES[name]
        header = read_first_line(spark, csv_path(folder, name, DASHBOARD_FILE_NAMES))
        return table_totals(
            exported_star.table(name), table, f"count(DISTINCT {table.key}) AS claves"
        ).select(
            lit(f"{DASHBOARD_FILE_NAMES[name]}.csv").alias("archivo"),
            lit(header.removeprefix(BYTE_ORDER_MARK)).alias("cabecera"),
            "filas",
            "claves",
            "nulos",
            "importe",
        )

    return union_by_name(run_in_parallel(spark, summarise_file, STAR_TABLES))
