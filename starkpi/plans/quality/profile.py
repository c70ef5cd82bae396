"""Column profiling of the star schema tables against their declared types and widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from starkpi.operators.joins import union_by_name
from starkpi.schema import STAR_TABLES, Table
from starkpi.star import Star


def profile_columns(star: Star) -> DataFrame:
    """Return one row of statistics per table and column, scanning each table once.

    Every column reports its declared type, row count and null count. Numeric and date columns add their min
    and max as strings. String columns add their max length and counts of values that exceed the declared width
    or have leading or trailing spaces. This shows what a constrained load will reject and which columns to widen.
    """
    return union_by_name(
        star.table(name)
        .agg(array(*[_column_stats(table, c) for c in table.columns]).alias("all"))
        .select(inline("all"))
        for name, table in STAR_TABLES.items()
    )


def _column_stats(table: Table, column: str) -> Column:
    min_sql = max_sql = max_length_sql = too_long_count_sql = padded_count_sql = "NULL"
    if column in table.widths:
        max_length_sql = f"max(length({column}))"
        too_long_count_sql = f"count_if(length({column}) > {table.widths[column]})"
        padded_count_sql = (
            f"count_if(startswith({column}, ' ') OR endswith({column}, ' '))"
        )
    else:
        min_sql = f"min({column})"
        max_sql = f"max({column})"
    return expr(f"""struct(
            '{table.name}' AS tabla, '{column}' AS columna, '{table.declared[column]}' AS tipo,
            count(*) AS filas, count(*) - count({column}) AS nulos,
            string({min_sql}) AS minimo, string({max_sql}) AS maximo,
            int({max_length_sql}) AS largo_maximo, bigint({too_long_count_sql}) AS excedidos, bigint({padded_count_sql}) AS con_espacios
        )""")
