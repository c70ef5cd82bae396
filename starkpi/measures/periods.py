"""Time intelligence sums: period-to-date, previous month and previous year.

A bridge table, derived from the calendar alone, maps dates to the cells they contribute to. It has only a
few rows per calendar day and level, so it is broadcast in the join with the daily sales totals. For to-date
periods, the bridge holds only the dates added since the previous cell, and a running sum produces the final
value. The cost therefore scales with the number of output rows, at any grain from a day to the whole calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    dayofmonth,
    equal_null,
    explode,
    explode_outer,
    get,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    trunc,
    when,
    year,
)

from starkpi.functions.dates import month_start
from starkpi.measures.context import EvaluationContext
from starkpi.measures.definitions import Period, PeriodSum, Sum
from starkpi.measures.facts import (
    pre_aggregate,
    measure_input_expr,
    build_sales_rows,
    explode_to_cells,
)
from starkpi.session import get_parallelism

# The calendar unit at which each to-date period resets.
_RESET_UNITS = {
    Period.MONTH_TO_DATE: "month",
    Period.QUARTER_TO_DATE: "quarter",
    Period.YEAR_TO_DATE: "year",
    Period.LAST_YEAR_TO_DATE: "year",
}

# A calendar cell is keyed by the year of its last day and its row number within that year.
_CELL_KEY_COLUMNS = ["_year", "_number"]
_CELL_DETAIL_COLUMNS = ["_last_day", "_cells_in_year"]


def aggregate_periods(
    context: EvaluationContext, measures: Sequence[PeriodSum]
) -> DataFrame:
    """Aggregate the measures for each cell that has sales in at least one of their periods.

    Without a calendar slicer, sales outside the calendar count toward the current period of the cells whose
    calendar columns are null.
    """
    periods = list(dict.fromkeys(measure.period for measure in measures))
    has_to_date_period = any(period in _RESET_UNITS for period in periods)
    cells_df = _build_calendar_cells(context)
    cell_keys = [key.id for key in context.keys_of("calendar")]
    if has_to_date_period:
        cells_df = _with_cell_numbers(context, cells_df)
        cell_keys = [*_CELL_KEY_COLUMNS, *_CELL_DETAIL_COLUMNS]
    bridge_df = _build_date_bridge(context, cells_df, cell_keys, periods)

    series_keys = [*context.level_columns, *context.without("calendar").cell_columns]
    daily_df = _aggregate_daily(
        context.spanning(bridge_df),
        list(dict.fromkeys(measure.base for measure in measures)),
    )
    if series_keys:
        # Partition by time series: each has at most one row per day, and all later steps operate within a series.
        daily_df = daily_df.repartition(
            get_parallelism(daily_df.sparkSession), *series_keys
        )
    include_undated = Period.CURRENT in periods and not context.slices("calendar")
    joined_df = daily_df.join(
        broadcast(bridge_df),
        [*context.level_columns, "fecha"],
        "left" if include_undated else "inner",
    )
    sums_df = joined_df.groupBy(*series_keys, *cell_keys).agg(
        *[
            F.sum(
                when(_period_flag(m.period), measure_input_expr(context, m.base))
            ).alias(m.name)
            for m in measures
        ]
    )
    if has_to_date_period:
        sums_df = _join_calendar_cells(
            context,
            _compute_running_sums(sums_df, series_keys, measures),
            cells_df,
            measures,
        )
    if has_to_date_period and include_undated:
        sums_df = sums_df.groupBy(*context.cell_columns).agg(
            *[F.sum(m.name).alias(m.name) for m in measures]
        )
    return sums_df.withColumns(
        {m.name: col(m.name).cast(m.base.result_type) for m in measures}
    )


def _aggregate_daily(context: EvaluationContext, measures: Sequence[Sum]) -> DataFrame:
    """Sum the sales by `fecha` and the non-calendar cell columns."""
    non_calendar_context = context.without("calendar")
    is_fine_grained = bool(non_calendar_context.keys) or any(
        measure.times for measure in measures
    )
    date_expr = (
        month_start("fecha")
        if is_fine_grained and _can_use_month_grain(context)
        else col("fecha")
    )
    daily_df = explode_to_cells(
        context,
        pre_aggregate(
            build_sales_rows(non_calendar_context, measures, date_expr), measures
        ),
    )
    has_subtotals = any(
        key not in level
        for key in non_calendar_context.keys
        for level in context.levels
    )
    return pre_aggregate(daily_df, measures) if has_subtotals else daily_df


def _can_use_month_grain(context: EvaluationContext) -> bool:
    """Return whether no cell or slicer splits a month, so dates can be truncated to the start of the month."""
    keys = [key.column for key in context.keys_of("calendar")]
    if "fecha" in keys:
        return False
    month_end = last_day("fecha").alias("_month_end")
    day_counts_df = (
        context.visible("calendar")
        .groupBy(month_end, *keys)
        .agg(count("*").alias("_days"))
    )
    if context.slices("calendar"):
        # Prior periods can include months that the slicers filter out.
        all_months_df = context.star.calendar.groupBy(month_end).agg(
            count("*").alias("_days")
        )
        day_counts_df = day_counts_df.drop(*keys).union(all_months_df)
    return day_counts_df.filter(col("_days") != dayofmonth("_month_end")).isEmpty()


def _period_flag(period: Period) -> Column:
    return coalesce(col(period.value), lit(period is Period.CURRENT))


def _cell_window(context: EvaluationContext) -> WindowSpec:
    return Window.partitionBy(*context.level_columns, "_year").orderBy("_last_day")


def _build_calendar_cells(context: EvaluationContext) -> DataFrame:
    """Return one row per level and combination of calendar keys, with its visible dates sorted in `_days`."""
    keys = context.keys_of("calendar")
    dates_df = context.at_each_level(
        context.visible("calendar").select("fecha", *[key.select() for key in keys])
    )
    grouped = dates_df.groupBy(*context.level_columns, *[key.id for key in keys])
    return grouped.agg(sort_array(collect_list("fecha")).alias("_days"))


def _with_cell_numbers(context: EvaluationContext, cells_df: DataFrame) -> DataFrame:
    cells_df = cells_df.withColumns(
        {"_last_day": array_max("_days"), "_year": year(array_max("_days"))}
    )
    full_year_window = _cell_window(context).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return cells_df.withColumns(
        {
            "_number": row_number().over(_cell_window(context)),
            "_cells_in_year": count("*").over(full_year_window),
        }
    )


def _build_date_bridge(
    context: EvaluationContext,
    cells_df: DataFrame,
    cell_keys: Sequence[str],
    periods: Sequence[Period],
) -> DataFrame:
    """Return one row per cell and contributing calendar date (`fecha`), with a flag for each period."""
    key_columns = [*context.level_columns, *cell_keys]
    period_dates_df = (
        cells_df.select(
            *key_columns,
            array(*[_period_dates(context, period) for period in periods]).alias(
                "_lists"
            ),
        )
        .select(*key_columns, posexplode("_lists").alias("_period", "_feeding"))
        .select(*key_columns, "_period", explode("_feeding").alias("fecha"))
        .join(broadcast(context.star.calendar.select("fecha")), "fecha", "left_semi")
    )
    flags = [
        F.max(col("_period") == i).alias(period.value)
        for i, period in enumerate(periods)
    ]
    return period_dates_df.groupBy(*key_columns, "fecha").agg(*flags)


def _period_dates(context: EvaluationContext, period: Period) -> Column:
    days = col("_days")
    if period is Period.CURRENT:
        return days
    if period is Period.LAST_YEAR:
        return _shift_back_one_year(days)
    if period is Period.PREVIOUS_MONTH:
        end = date_sub(month_start(array_min(days)), 1)
        return sequence(month_start(end), end)
    end = array_max(
        _shift_back_one_year(days) if period is Period.LAST_YEAR_TO_DATE else days
    )
    start = greatest(
        trunc(end, _RESET_UNITS[period]),
        date_add(lag(end).over(_cell_window(context)), 1),
    )
    return when(start <= end, sequence(start, end))


def _shift_back_one_year(days: Column) -> Column:
    """Shift a sorted date array back one year. A full month maps to a full month, including any leap day."""

    def is_end_of_full_month(day: Column, index: Column) -> Column:
        first_of_month = get(days, index - dayofmonth(day) + 1)
        return (day == last_day(day)) & (first_of_month == month_start(day))

    month_ends = transform(
        F.filter(days, is_end_of_full_month), lambda day: last_day(add_months(day, -12))
    )
    return array_union(transform(days, lambda day: add_months(day, -12)), month_ends)


def _compute_running_sums(
    sums_df: DataFrame, series_keys: Sequence[str], measures: Sequence[PeriodSum]
) -> DataFrame:
    """Convert to-date increments to running sums, and forward-fill each row into following cells without sales."""
    year_window = Window.partitionBy(*series_keys, "_year").orderBy("_number")
    running_sums = {}
    for measure in measures:
        if unit := _RESET_UNITS.get(measure.period):
            unit_window = Window.partitionBy(
                *series_keys, "_year", trunc("_last_day", unit)
            ).orderBy("_number")
            running_sums[measure.name] = F.sum(measure.name).over(
                year_window if unit == "year" else unit_window
            )
    fill_end = coalesce(lead("_number").over(year_window) - 1, col("_cells_in_year"))
    sums_df = sums_df.withColumns({**running_sums, "_reach": fill_end})
    return sums_df.withColumn("_number", explode_outer(sequence("_number", "_reach")))


def _join_calendar_cells(
    context: EvaluationContext,
    sums_df: DataFrame,
    cells_df: DataFrame,
    measures: Sequence[PeriodSum],
) -> DataFrame:
    """Join calendar columns onto the running sums. Forward-filled cells keep only to-date sums that have not reset."""

    def mask_stale_value(measure: PeriodSum) -> Column:
        days = [col("_last_day"), col("_shown_day")]
        if unit := _RESET_UNITS.get(measure.period):
            days = [trunc(day, unit) for day in days]
        return when(equal_null(*days), col(measure.name)).alias(measure.name)

    labels_df = cells_df.drop("_days", "_cells_in_year").withColumnRenamed(
        "_last_day", "_shown_day"
    )
    joined_df = sums_df.join(
        broadcast(labels_df), [*context.level_columns, *_CELL_KEY_COLUMNS], "left"
    )
    return joined_df.select(*context.cell_columns, *map(mask_stale_value, measures))
