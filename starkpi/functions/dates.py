"""Calendar attributes and month arithmetic, independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    element_at,
    get,
    lit,
    month,
    quarter,
    substring_index,
    trunc,
    weekday,
    weekofyear,
    year,
)

from starkpi.functions.numbers import as_column
from starkpi.schema import CALENDAR

# Spanish month and weekday names. Weekdays start on Monday.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(as_column(date).cast("string"), "-", 2)


def month_index(date: Column | str) -> Column:
    """Return a sequential month number that is continuous across year boundaries."""
    return year(date) * 12 + month(date)


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the complete months from `start` to a later `end`. For example, 31 January to 28 February is 0."""
    partial_month = (dayofmonth(end) < dayofmonth(start)).cast("int")
    return month_index(end) - month_index(start) - partial_month


def calendar_columns(date: Column | str) -> list[Column]:
    """Return the twelve calendar dimension columns for a date."""
    date = as_column(date)
    expressions = {
        "fecha": date,
        "anio": year(date),
        "trimestre": quarter(date),
        "trimestre_label": concat(lit("Q"), quarter(date).cast("string")),
        "mes": month(date),
        "nombre_mes": element_at(lit(MONTH_NAMES), month(date)),
        "semana": weekofyear(date),
        "dia": dayofmonth(date),
        "dia_semana_num": weekday(date),
        "dia_semana": get(lit(DAY_NAMES), weekday(date)),
        "es_fin_semana": weekday(date) >= DAY_NAMES.index("Sábado"),
        "anio_mes": month_label(date),
    }
    return [
        expressions[column].cast(sql_type).alias(column)
        for column, sql_type in CALENDAR.types.items()
    ]
