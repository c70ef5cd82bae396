"""Forecast daily transactions using multiplicative decomposition.

    forecast = zone share x monthly level x weekday factor x holiday factor

All components except the zone share are estimated across all zones, because daily counts for a single zone
are noisy. After the first aggregation, every DataFrame has at most one row per day and zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    inline,
    lit,
    month,
    struct,
    weekday,
    when,
    year,
)

from starkpi.functions.numbers import null_if_zero, ratio, zero_if_null
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.plans import defaults
from starkpi.star import Star

# A date is a holiday if its actual-to-expected sales ratio is below the threshold, given enough expected sales.
_HOLIDAY_THRESHOLD = 0.5
_HOLIDAY_MIN_EXPECTED_SALES = 20
# Zone shares drift over time, so they are estimated from the most recent history.
_SHARE_WINDOW_DAYS = 180


def forecast_transactions(
    star: Star,
    first_day: date = defaults.LAST_QUARTER_START,
    last_day: date = defaults.YEAR_END,
) -> DataFrame:
    """Forecast transactions (`pronostico`) per zone and calendar day in a range, training on earlier days.

    `transacciones` is the actual count, and `base` is the naive baseline: the zone's historical mean for
    that weekday.
    """
    is_past = col("fecha") < first_day
    days = star.calendar.filter(col("fecha") <= last_day).select("fecha")
    zone_sales = star.completed("zona").join(broadcast(days), "fecha")
    zone_sales = checkpoint_eagerly(
        zone_sales.groupBy("zona", "fecha").agg(count("*").alias("transacciones"))
    )

    totals = (
        zone_sales.filter(is_past)
        .groupBy("fecha")
        .agg(F.sum("transacciones").alias("sales"))
    )
    company_sales = days.join(totals, "fecha", "left").withColumn(
        "sales", when(is_past, zero_if_null("sales"))
    )
    company_forecast = (
        _forecast_company_sales(company_sales).agg(collect_list(struct("*"))).scalar()
    )
    daily = (
        zone_sales.filter(is_past)
        .select("zona")
        .distinct()
        .withColumn("days", company_forecast)
        .select("zona", inline("days"))
        .join(zone_sales, ["zona", "fecha"], "left")
        .withColumn("transacciones", zero_if_null("transacciones"))
    )

    def zone_share(in_period: Column) -> Column:
        zone_count = when(in_period, col("transacciones"))
        total_count = when(in_period, col("sales"))
        return _actual_to_expected_ratio(
            zone_count, total_count, Window.partitionBy("zona")
        )

    is_recent = is_past & (
        col("fecha") >= first_day - timedelta(days=_SHARE_WINDOW_DAYS)
    )
    weekday_window = Window.partitionBy("zona", weekday("fecha"))
    return daily.select(
        "zona",
        "fecha",
        "transacciones",
        avg(when(is_past, col("transacciones"))).over(weekday_window).alias("base"),
        (coalesce(zone_share(is_recent), zone_share(is_past)) * col("expected")).alias(
            "pronostico"
        ),
    ).filter(~is_past)


def _actual_to_expected_ratio(
    actual: Column, expected: Column, window: WindowSpec
) -> Column:
    return ratio(F.sum(actual).over(window), F.sum(expected).over(window))


def _forecast_company_sales(days: DataFrame) -> DataFrame:
    """Add `expected` sales to each calendar day. The input `sales` column is null in the forecast period."""
    sales = col("sales")
    seasonal_window = Window.partitionBy(month("fecha")).orderBy(year("fecha"))
    month_window = seasonal_window.rangeBetween(0, 0)
    month_day_window = Window.partitionBy(month("fecha"), dayofmonth("fecha"))

    # Compute mean sales per weekday, then scale them by each month's relative level.
    days = days.withColumn(
        "usual", zero_if_null(avg(sales).over(Window.partitionBy(weekday("fecha"))))
    )
    weekday_mean = when(sales.isNotNull(), col("usual"))
    days = days.withColumn(
        "due",
        weekday_mean * _actual_to_expected_ratio(sales, weekday_mean, month_window),
    )

    # Treat dates far below that estimate as holidays, and adjust for them so they do not bias the monthly level.
    date_factor = _actual_to_expected_ratio(sales, col("due"), month_day_window)
    is_holiday = (
        F.sum("due").over(month_day_window) >= _HOLIDAY_MIN_EXPECTED_SALES
    ) & (date_factor < _HOLIDAY_THRESHOLD)
    days = days.withColumn("open", when(is_holiday, date_factor).otherwise(1.0))
    days = days.withColumn(
        "level",
        null_if_zero(
            _actual_to_expected_ratio(sales, weekday_mean * col("open"), month_window)
        ),
    )

    # Forecast each month's level as its prior-year level times the observed year-over-year growth.
    days = checkpoint_eagerly(
        days.withColumn(
            "year_ago", F.max("level").over(seasonal_window.rangeBetween(-1, -1))
        )
    )
    growth = days.dropna(subset=["sales", "level", "year_ago"]).agg(
        ratio(F.sum("level"), F.sum("year_ago"))
    )
    level = coalesce(col("year_ago") * growth.scalar(), "year_ago", lit(1.0))
    return days.select(
        "fecha", "sales", (col("usual") * col("open") * level).alias("expected")
    )
