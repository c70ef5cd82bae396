"""Evaluate measures into a single DataFrame with one row per cell."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starkpi.functions.numbers import zero_if_null
from starkpi.measures.catalog import BUILT_IN_MEASURES, resolve
from starkpi.measures.context import (
    LEVEL_COLUMN,
    EvaluationContext,
    Field,
    Filters,
    matches_slicer,
    rollup,
)
from starkpi.measures.definitions import (
    DimensionAggregate,
    DistinctCount,
    Formula,
    Measure,
    Period,
    PeriodSum,
    Rank,
    Sum,
    resolve_dependencies,
)
from starkpi.measures.facts import aggregate_sales
from starkpi.measures.members import build_all_cells, with_dimension_aggregates
from starkpi.measures.periods import aggregate_periods
from starkpi.operators.joins import union_by_name
from starkpi.operators.ordering import with_ranks
from starkpi.star import ROW_COUNT, Star


def evaluate(
    star: Star,
    measures: Sequence[Measure | str],
    by: Sequence[str] = (),
    filters: Filters = None,
    totals: bool | Sequence[Sequence[str]] = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Compute `measures` for each combination of the `by` columns, applying the slicers in `filters`.

    Args:
        star: The star schema. Restrict it with `for_role` or `for_user` first, or use `explode_by_role`.
        measures: `Measure` objects, or names of built-in measures.
        by: Qualified columns such as 'calendar.anio' or 'agents.nombre'. Sales with a null or unmatched
            foreign key are grouped under the null member of that dimension.
        filters: Maps each qualified column to a value, a list of values or a `Between`. Values in a list
            are combined with OR, and slicers with AND. None or an empty list leaves a slicer unset.
        totals: True for a rollup over `by`, or the grouping sets (subsets of `by`) to return. Every measure
            is recomputed at each level. The `agrupacion` column identifies the level.
        keep_empty: Return a row for every combination of members, even if all its measures are null.

    Returns:
        A DataFrame with the role (if exploded by role), the level (if totals are requested), the `by` columns
        and the measures. A `by` column keeps its name, or becomes `<table>_<column>` on a name collision.
    """
    if not measures:
        raise ValueError("name at least one measure")
    measures = list(dict.fromkeys(resolve(measure) for measure in measures))
    levels = rollup(list(by)) if totals is True else None if totals is False else totals
    context = EvaluationContext.of(star, by, filters, levels)
    cells_df = _evaluate_with_rank_slicers(context, measures, keep_empty)

    measure_names = [measure.name for measure in measures]
    if not keep_empty:
        cells_df = cells_df.filter(
            reduce(or_, [col(name).isNotNull() for name in measure_names])
        )
    level_columns = [] if totals is False else [context.level().alias(LEVEL_COLUMN)]
    return cells_df.select(
        *star.scope,
        *level_columns,
        *_output_grouping_columns(context, cells_df, measure_names),
        *measure_names,
    )


def format_measures(df: DataFrame, measures: Sequence[Measure] = ()) -> DataFrame:
    """Replace the columns of built-in measures, and of the given `measures`, with their display text."""
    by_name = {**BUILT_IN_MEASURES, **{measure.name: measure for measure in measures}}
    to_format = [
        by_name[column]
        for column in df.columns
        if column in by_name and by_name[column].display
    ]
    return df.withColumns(
        {measure.name: measure.display(col(measure.name)) for measure in to_format}
    )


def _output_grouping_columns(
    context: EvaluationContext, cells_df: DataFrame, measure_names: Sequence[str]
) -> list[Column]:
    """Return the grouping columns aliased to their output names, casting tinyint and smallint to int."""
    name_counts = Counter(
        [*context.star.scope, *measure_names, *[key.column for key in context.keys]]
    )
    small_int_columns = {
        column
        for column, sql_type in cells_df.dtypes
        if sql_type in ("tinyint", "smallint")
    }
    output_columns = []
    for key in context.keys:
        value = col(key.id).cast("int") if key.id in small_int_columns else col(key.id)
        output_columns.append(
            value.alias(
                key.column
                if name_counts[key.column] == 1
                else f"{key.table}_{key.column}"
            )
        )
    return output_columns


def _evaluate_with_rank_slicers(
    context: EvaluationContext, measures: Sequence[Measure], keep_empty: bool
) -> DataFrame:
    """Evaluate the cells, deferring any slicer on a ranked column until after ranking."""
    ranks = [
        measure
        for measure in resolve_dependencies(measures)
        if isinstance(measure, Rank)
    ]
    ranked_fields = {Field.parse(context.star, rank.over) for rank in ranks}
    deferred_fields = [
        field
        for field in ranked_fields
        if field in context.filters and any(field in level for level in context.levels)
    ]
    if not deferred_fields:
        return _cells(context, measures, keep_empty)
    if len(ranked_fields) > 1:
        raise ValueError(
            "ranks over different columns must be evaluated separately when one is sliced"
        )

    field = deferred_fields[0]
    other_filters = {
        other: slicer for other, slicer in context.filters.items() if other != field
    }
    member_context = replace(
        context,
        levels=[level for level in context.levels if field in level],
        filters=other_filters,
    )
    subtotal_context = replace(
        context, levels=[level for level in context.levels if field not in level]
    )

    def evaluate_cells(subcontext: EvaluationContext) -> DataFrame:
        return _cells(subcontext, measures, keep_empty).withColumn(
            LEVEL_COLUMN, subcontext.level()
        )

    filtered_df = evaluate_cells(member_context).filter(
        matches_slicer(col(field.id), context.filters[field])
    )
    return (
        filtered_df.unionByName(evaluate_cells(subtotal_context))
        if subtotal_context.levels
        else filtered_df
    )


def _cells(
    context: EvaluationContext, measures: Sequence[Measure], keep_empty: bool
) -> DataFrame:
    all_measures = resolve_dependencies(measures)
    include_empty_cells = keep_empty or not all(
        measure.needs_sales() for measure in measures
    )
    include_empty_cells |= any(isinstance(measure, Rank) for measure in all_measures)
    cells_df = _aggregate_base_measures(context, all_measures, include_empty_cells)
    cells_df = with_dimension_aggregates(
        context,
        cells_df,
        [m for m in all_measures if isinstance(m, DimensionAggregate)],
    )
    for measure in all_measures:
        if isinstance(measure, Formula):
            cells_df = cells_df.withColumn(
                measure.name, measure.function(*[col(m.name) for m in measure.inputs])
            )
        elif isinstance(measure, Rank):
            cells_df = _with_rank(context, cells_df, measure)
    return cells_df


def _aggregate_base_measures(
    context: EvaluationContext, measures: Sequence[Measure], include_empty_cells: bool
) -> DataFrame:
    """Return one row per cell with the measures that aggregate the sales table."""
    direct_measures = [
        measure for measure in measures if isinstance(measure, Sum | DistinctCount)
    ]
    period_measures = [
        measure for measure in measures if isinstance(measure, PeriodSum)
    ]
    if period_measures:
        # Compute plain sums in the same pass as the period sums to avoid an extra scan.
        period_measures += [
            PeriodSum(m.name, m, Period.CURRENT)
            for m in direct_measures
            if isinstance(m, Sum)
        ]
        direct_measures = [
            measure for measure in direct_measures if not isinstance(measure, Sum)
        ]

    # A global aggregate returns one row even when there are no sales.
    has_every_cell = bool(direct_measures) and not context.cell_columns
    all_cells_df = (
        build_all_cells(context) if include_empty_cells and not has_every_cell else None
    )
    if not direct_measures and not period_measures and all_cells_df is None:
        direct_measures = [Sum("_rows", ROW_COUNT, status=None)]

    partial_dfs = aggregate_sales(context, direct_measures) if direct_measures else []
    if period_measures:
        partial_dfs.append(aggregate_periods(context, period_measures))
    if len(partial_dfs) == 1 and all_cells_df is None:
        return partial_dfs[0]
    if all_cells_df is not None:
        partial_dfs.append(all_cells_df)
    if not direct_measures and not period_measures:
        return all_cells_df.distinct()
    # Each measure is populated in only one partial result, so max picks that value.
    agg_exprs = [
        F.max(measure.name).alias(measure.name)
        for measure in [*direct_measures, *period_measures]
    ]
    return union_by_name(partial_dfs).groupBy(*context.cell_columns).agg(*agg_exprs)


def _with_rank(
    context: EvaluationContext, cells_df: DataFrame, rank: Rank
) -> DataFrame:
    field = Field.parse(context.star, rank.over)
    if not any(field in level for level in context.levels):
        return cells_df.withColumn(rank.name, lit(None).cast("int"))
    partition_columns = [
        column for column in context.cell_columns if column != field.id
    ]
    ranked_df = with_ranks(cells_df, zero_if_null(rank.base.name), partition_columns)
    return ranked_df.select(
        *cells_df.columns,
        when(context.grouped_by(field), col("dense_rank")).cast("int").alias(rank.name),
    )
