"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    make_date,
    sequence,
    unix_date,
    year,
)

from starkpi.functions.dates import calendar_columns
from starkpi.star import Star


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build one calendar row per day from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError("the calendar ends before it starts")
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        *calendar_columns(date_add(lit(start), col("id").cast("int")))
    )


def build_missing_calendar_days(star: Star) -> DataFrame:
    """Build the missing calendar rows needed to cover every sale, sign-up and hire date in whole years."""
    dimension_dates = star.customers.select("fecha_alta").union(
        star.agents.select("fecha_ingreso")
    )
    dates = star.sales.select("fecha").union(dimension_dates)
    year_range = dates.agg(
        year(F.min("fecha")).alias("first"), year(F.max("fecha")).alias("last")
    )
    years = year_range.select(explode(sequence("first", "last")).alias("year"))
    first_day, last_day = (
        make_date("year", lit(month), lit(day)) for month, day in [(1, 1), (12, 31)]
    )
    epoch_days = explode(sequence(unix_date(first_day), unix_date(last_day)))
    required_days = years.select(epoch_days.alias("day")).select(
        *calendar_columns(date_from_unix_date("day"))
    )
    return required_days.join(broadcast(star.calendar), "fecha", "left_anti")
