"""Read and write the star schema as CSV: UTF-8 with a BOM, a header row, ISO dates and quotes escaped by doubling."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from starkpi.schema import STAR_TABLES
from starkpi.session import run_in_parallel
from starkpi.sources.files import is_file, create_overwrite_writer
from starkpi.sources.single_file import write_single_file
from starkpi.star import Star

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Multiline CSV is not splittable and each file is read by a single task, so cap the file size.
RECORDS_PER_FILE = 2_000_000

# File names (without extension) that existing dashboards expect for the five tables.
DASHBOARD_FILE_NAMES = {
    "calendar": "DimCalendario",
    "customers": "DimCliente",
    "products": "DimProducto",
    "agents": "DimAgente",
    "sales": "FactVentas",
}

_CSV_OPTIONS = {"escape": '"', "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

log = logging.getLogger(__name__)

# Optional file name overrides (without extension), keyed by 'sales', 'calendar', etc.
FileNames = Mapping[str, str] | None


def csv_path(folder: str, table_name: str, names: FileNames = None) -> str:
    return f"{folder}/{(names or {}).get(table_name, STAR_TABLES[table_name].name)}.csv"


def export_csv(
    star: Star,
    folder: str,
    bom: bool = True,
    names: FileNames = None,
    single_files: bool = False,
) -> None:
    """Overwrite `<folder>/<name>.csv` for each table, as a directory of part files or, with `single_files`, one file.

    Rows are serialized in parallel in both modes. Spreadsheets need the `bom` to detect UTF-8.
    """
    tables = star.tables()

    def export_table(name: str) -> None:
        first_column, *other_columns = tables[name].columns
        # No Spark encoding writes a UTF-8 BOM, so prepend it to the first column name, which starts every file.
        output_df = tables[name].toDF(
            BYTE_ORDER_MARK + first_column if bom else first_column, *other_columns
        )
        path = csv_path(folder, name, names)
        if single_files:
            header = ",".join(output_df.columns) + "\n"
            writer = output_df.write.options(**_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS)
            write_single_file(output_df.sparkSession, path, header.encode(), writer.csv)
        else:
            writer = create_overwrite_writer(output_df, path).option(
                "maxRecordsPerFile", RECORDS_PER_FILE
            )
            writer.csv(path, header=True, **_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS)

    run_in_parallel(star.sales.sparkSession, export_table, tables)
    log.info("exported the star to %s", folder)


def read_csv(spark: SparkSession, folder: str, names: FileNames = None) -> Star:
    """Read the star schema from CSV with its declared types. A header mismatch or malformed record fails the job.

    Files in a directory are read in parallel. A single file is split across tasks unless an initial scan finds
    a newline inside a quoted field, in which case record boundaries can only be found by reading sequentially.
    """

    def read_table(name: str) -> DataFrame:
        path = csv_path(folder, name, names)
        has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
        is_splittable = (
            is_file(spark, path)
            and spark.read.text(path).filter(has_unclosed_quote).isEmpty()
        )
        options = {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            **_CSV_OPTIONS,
        }
        return spark.read.csv(
            path, STAR_TABLES[name].ddl, multiLine=not is_splittable, **options
        )

    return Star(read_table)
