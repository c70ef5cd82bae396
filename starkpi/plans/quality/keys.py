"""Primary key and calendar dimension integrity checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    lit,
    month,
    when,
    year,
)

from starkpi.schema import ORDER_LINES
from starkpi.sources.csv_lines import (
    DELIVERED_TABLES,
    first_field,
    is_record_of,
    is_well_formed,
)


class IntegrityError(ValueError):
    """Raised when the tables violate an integrity constraint that the job relies on."""


def find_key_violations(keys_df: DataFrame) -> DataFrame:
    """Return the keys that are null or duplicated within their table, given (`tabla`, `clave`) rows."""
    is_null_key = col("clave").isNull()
    return (
        keys_df.groupBy("tabla", "clave")
        .agg(count("*").alias("filas"))
        .filter(is_null_key | (col("filas") > 1))
        .withColumn("motivo", when(is_null_key, "nula").otherwise("repetida"))
    )


def keys_of(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the first column of each table into (`tabla`, `clave`) rows for `find_key_violations`."""
    key_dfs = [
        df.select(
            lit(name).alias("tabla"), col(df.columns[0]).cast("string").alias("clave")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, key_dfs)


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` unless the first column of each table is non-null and unique."""
    if (
        violations := find_key_violations(keys_of(tables))
        .orderBy(desc("filas"), "tabla", "clave")
        .take(5)
    ):
        details = "; ".join(
            f"{row.tabla} has {row.filas} rows with key {row.clave!r}"
            for row in violations
        )
        raise IntegrityError(f"keys must be filled and unique, but {details}")


def find_incoming_key_violations(
    csv_lines: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return null and duplicate keys in the order lines and the well-formed incoming CSV records."""
    line_text = col("texto")
    records_df = csv_lines.filter(
        reduce(
            or_,
            [is_record_of(t) & is_well_formed(line_text, t) for t in DELIVERED_TABLES],
        )
    )
    csv_keys_df = records_df.select("tabla", first_field(line_text).alias("clave"))
    return find_key_violations(
        csv_keys_df.unionByName(
            keys_of({ORDER_LINES.name: order_lines.select(ORDER_LINES.key)})
        )
    )


def check_calendar(calendar: DataFrame) -> None:
    """Raise `IntegrityError` if the calendar has gaps, or a row's year, month and day do not match its date."""
    date_parts = {"anio": year, "mes": month, "dia": dayofmonth}
    is_mismatch = reduce(
        or_,
        [
            ~col(column).eqNullSafe(extract("fecha"))
            for column, extract in date_parts.items()
        ],
    )
    missing_days, mismatch_count = calendar.agg(
        datediff(F.max("fecha"), F.min("fecha")) + 1 - count_distinct("fecha"),
        count_if(is_mismatch),
    ).first()
    if missing_days:
        raise IntegrityError(f"the calendar lacks {missing_days} days")
    if mismatch_count:
        raise IntegrityError(
            f"in {mismatch_count} calendar rows, anio, mes and dia do not give fecha"
        )
