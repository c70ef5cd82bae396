"""Per-cell sums and distinct counts over the sales fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from starkpi.functions.numbers import null_if_zero
from starkpi.measures.context import (
    ANY,
    STATUS_FIELD,
    EvaluationContext,
    Field,
    matches_slicer,
)
from starkpi.measures.definitions import DistinctCount, Sum
from starkpi.operators.distinct import count_first_occurrences
from starkpi.operators.joins import (
    cross_join_within,
    fits_broadcast,
    join_dimensions,
    union_by_name,
)
from starkpi.operators.materialize import stage
from starkpi.schema import DIMENSIONS, STAR_TABLES
from starkpi.star import ROW_COUNT

# Sales columns whose cardinality grows with data volume.
_HIGH_CARDINALITY_KEYS = {
    table.key for name, table in STAR_TABLES.items() if name != "calendar"
}


def aggregate_sales(
    context: EvaluationContext, measures: Sequence[Sum | DistinctCount]
) -> list[DataFrame]:
    """Aggregate the measures for each cell with sales, returning one or more DataFrames keyed by cell.

    A distinct count retains one row per counted value until the final aggregation. Sums are computed in the
    same pass, unless subtotals or a per-row dimension lookup would make that too expensive.
    """
    sum_measures = [measure for measure in measures if isinstance(measure, Sum)]
    count_measures = [
        measure for measure in measures if isinstance(measure, DistinctCount)
    ]
    if context.slices("calendar"):
        context = context.spanning(context.visible("calendar"))
    if not count_measures or (
        len(context.levels) == 1 and not any(measure.times for measure in sum_measures)
    ):
        return [
            _aggregate_by_cell(context, build_sales_rows(context, measures), measures)
        ]

    # Rescanning the sales for each pass is cheap, but repeating shuffle joins with large dimensions is not.
    staged_df = None
    if len(_get_non_broadcastable_dimensions(_prepare_dimensions(context, []))) > 1:
        staged_df = stage(build_sales_rows(context, measures))

    def get_sales_rows(pass_measures: Sequence[Sum | DistinctCount]) -> DataFrame:
        if staged_df is None:
            return build_sales_rows(context, pass_measures)
        required_columns = {STATUS_FIELD.column, *map(_operand_column, pass_measures)}
        return staged_df.drop(
            *[
                operand
                for operand in map(_operand_column, measures)
                if operand not in required_columns
            ]
        )

    count_dfs = [
        _count_distinct(context, get_sales_rows([measure]), measure)
        for measure in count_measures
    ]
    return (
        [
            _aggregate_by_cell(context, get_sales_rows(sum_measures), sum_measures),
            *count_dfs,
        ]
        if sum_measures
        else count_dfs
    )


def _aggregate_by_cell(
    context: EvaluationContext, df: DataFrame, measures: Sequence[Sum | DistinctCount]
) -> DataFrame:
    if context.level_columns or STATUS_FIELD in context.keys:
        df = pre_aggregate(df, measures)
    grouped = explode_to_cells(context, df).groupBy(*context.cell_columns)
    return grouped.agg(
        *[_aggregate_expr(context, measure).alias(measure.name) for measure in measures]
    )


def _aggregate_expr(context: EvaluationContext, measure: Sum | DistinctCount) -> Column:
    if isinstance(measure, Sum):
        return F.sum(measure_input_expr(context, measure)).cast(measure.result_type)
    return null_if_zero(count_distinct(measure_input_expr(context, measure)))


def _count_distinct(
    context: EvaluationContext, df: DataFrame, measure: DistinctCount
) -> DataFrame:
    if not context.level_columns:
        return _aggregate_by_cell(context, df, [measure])

    def get_column_name(key: Field) -> str:
        return STATUS_FIELD.column if key == STATUS_FIELD else key.id

    scope = context.star.scope
    counted_dimensions = [
        name for name, table in DIMENSIONS.items() if table.key == measure.column
    ]
    count_columns = {
        context.level_id(level): f"_distinct_{context.level_id(level)}"
        for level in context.levels
    }
    first_occurrences_df = count_first_occurrences(
        df.filter(_matches_status(context, measure)),
        value=[
            *scope,
            measure.column,
            *[key.id for key in context.keys if key.table in counted_dimensions],
        ],
        by=list(
            dict.fromkeys(
                [*scope, STATUS_FIELD.column, *map(get_column_name, context.keys)]
            )
        ),
        levels={
            count_columns[context.level_id(level)]: [
                get_column_name(key) for key in level
            ]
            for level in context.levels
        },
    )
    count_at_level = coalesce(
        *[
            when(context.level() == level_id, col(name))
            for level_id, name in count_columns.items()
        ]
    )
    counts_df = explode_to_cells(context, first_occurrences_df).filter(
        _measure_condition(context, measure)
    )
    return counts_df.groupBy(*context.cell_columns).agg(
        F.sum(count_at_level).alias(measure.name)
    )


def measure_input_expr(
    context: EvaluationContext, measure: Sum | DistinctCount
) -> Column:
    """Return the value to aggregate for a row from `explode_to_cells`, or null if its status is excluded."""
    if isinstance(measure, Sum):
        value = col(_operand_column(measure))
    else:
        # The prefix lets null be counted as a value without colliding with the empty string.
        value = coalesce(concat(lit("="), col(measure.column).cast("string")), lit(""))
    return when(_measure_condition(context, measure), value)


def _matches_status(context: EvaluationContext, measure: Sum | DistinctCount) -> Column:
    """Build a predicate on the measure's status, falling back to the status slicer if it has none."""
    slicer = (
        context.filters.get(STATUS_FIELD, ANY)
        if measure.status is None
        else measure.status
    )
    return matches_slicer(col(STATUS_FIELD.column), slicer)


def _measure_condition(
    context: EvaluationContext, measure: Sum | DistinctCount
) -> Column:
    condition = _matches_status(context, measure)
    if measure.status is None and STATUS_FIELD in context.keys:
        condition &= ~context.grouped_by(STATUS_FIELD) | col(
            STATUS_FIELD.column
        ).eqNullSafe(col(STATUS_FIELD.id))
    return condition


def explode_to_cells(context: EvaluationContext, df: DataFrame) -> DataFrame:
    """Explode each row from `build_sales_rows` into one row per cell it may contribute to.

    When grouping by status, rows are replicated for every visible status, because a measure with a fixed
    status has the same value under each. The statuses are collected into an array only if they are small
    enough to broadcast.
    """
    df = context.at_each_level(df)
    if STATUS_FIELD not in context.keys:
        return df
    visible_df = context.visible("sales").filter(
        matches_slicer(col(STATUS_FIELD.column), context.filters.get(STATUS_FIELD, ANY))
    )
    scope = context.star.scope
    statuses_df = stage(visible_df.select(*scope, STATUS_FIELD.select()).distinct())
    grouped_by_status = context.grouped_by(STATUS_FIELD)
    if not fits_broadcast(statuses_df):
        df = stage(df)
        return union_by_name(
            [
                cross_join_within(df.filter(grouped_by_status), statuses_df, scope),
                df.filter(~grouped_by_status),
            ]
        )
    statuses_df = statuses_df.groupBy(*scope).agg(
        collect_list(struct(STATUS_FIELD.id)).alias("_statuses")
    )
    df = (
        df.join(statuses_df, scope, "left")
        if scope
        else df.withColumn("_statuses", statuses_df.scalar())
    )
    subtotal_status = array(struct(lit(None).cast("string").alias(STATUS_FIELD.id)))
    cell_statuses = when(grouped_by_status, col("_statuses")).otherwise(subtotal_status)
    return df.select("*", inline(cell_statuses)).drop("_statuses")


def build_sales_rows(
    context: EvaluationContext,
    measures: Sequence[Sum | DistinctCount],
    date_expr: Column | None = None,
) -> DataFrame:
    """Return the filtered sales with grouping columns, status, measure operands and `date_expr` as `fecha`.

    Only dimensions used for grouping, slicing or weighting are joined, broadcastable ones first. If no other
    high-cardinality key remains, the sales are pre-aggregated before joining a large dimension, which reduces
    the shuffle and collapses hot keys. Otherwise pre-aggregation would remove few rows, so `join_dimensions`
    handles the skew.
    """
    weights = {
        m: Field.parse(context.star, m.times)
        for m in measures
        if isinstance(m, Sum) and m.times
    }
    dimensions = _prepare_dimensions(context, list(weights.values()))
    join_keys = {name: DIMENSIONS[name].key for name in dimensions}
    distinct_columns = [
        measure.column for measure in measures if isinstance(measure, DistinctCount)
    ]
    retained_columns = {
        *distinct_columns,
        *[key.column for key in context.keys_of("sales")],
    }
    large_dimensions = sorted(
        _get_non_broadcastable_dimensions(dimensions),
        key=lambda name: join_keys[name] in retained_columns,
    )

    df = _scan_sales(
        context, measures, [*distinct_columns, *join_keys.values()], date_expr
    )
    for name in [
        *[name for name in dimensions if name not in large_dimensions],
        *large_dimensions,
    ]:
        join_key = join_keys[name]
        join_type = "inner" if context.slices(name) else "left"
        if name not in large_dimensions:
            df = df.join(broadcast(dimensions[name]), join_key, join_type)
        elif name == large_dimensions[-1] and not retained_columns & (
            _HIGH_CARDINALITY_KEYS - {join_key}
        ):
            df = pre_aggregate(df, measures).join(dimensions[name], join_key, join_type)
        else:
            df = join_dimensions(
                df, {join_key: dimensions[name]}, join_type, like=context.star.sales
            )
        df = _apply_weights(
            context,
            df,
            {m: field for m, field in weights.items() if field.table == name},
        )
        df = df if join_key in distinct_columns else df.drop(join_key)
    return df


def _apply_weights(
    context: EvaluationContext, df: DataFrame, weights: Mapping[Sum, Field]
) -> DataFrame:
    """Multiply amounts by the joined weight columns, then drop any weight that is not a grouping column."""
    for measure, field in weights.items():
        df = df.withColumn(
            _operand_column(measure), col(_operand_column(measure)) * col(field.id)
        )
    return (
        df.drop(*[field.id for field in weights.values() if field not in context.keys])
        if weights
        else df
    )


def pre_aggregate(df: DataFrame, measures: Sequence[Sum | DistinctCount]) -> DataFrame:
    """Sum the amount columns from `build_sales_rows` by all other columns, or deduplicate if there are no amounts."""
    amount_columns = [
        _operand_column(measure) for measure in measures if isinstance(measure, Sum)
    ]
    if not amount_columns:
        return df.distinct()
    grain = [column for column in df.columns if column not in amount_columns]
    return df.groupBy(*grain).agg(
        *[F.sum(amount).alias(amount) for amount in amount_columns]
    )


def _operand_column(measure: Sum | DistinctCount) -> str:
    """Return the name of the measure's input column in the output of `build_sales_rows`."""
    return f"_amount_{measure.name}" if isinstance(measure, Sum) else measure.column


def _get_non_broadcastable_dimensions(dimensions: Mapping[str, DataFrame]) -> list[str]:
    """Return the dimensions too large to broadcast. The calendar has one row per day, so it always fits."""
    return [
        name
        for name, dimension_df in dimensions.items()
        if name != "calendar" and not fits_broadcast(dimension_df)
    ]


def _scan_sales(
    context: EvaluationContext,
    measures: Sequence[Sum | DistinctCount],
    columns: Sequence[str],
    date_expr: Column | None,
) -> DataFrame:
    sales_df = context.visible("sales")
    if context.dates != ANY:
        sales_df = sales_df.filter(matches_slicer(col("fecha"), context.dates))
    statuses = {measure.status for measure in measures}
    if None not in statuses:
        sales_df = sales_df.filter(col(STATUS_FIELD.column).isin(sorted(statuses)))
    if ROW_COUNT not in sales_df.columns:
        sales_df = sales_df.withColumn(ROW_COUNT, lit(1))
    return sales_df.select(
        *dict.fromkeys([*context.star.scope, STATUS_FIELD.column, *columns]),
        *([] if date_expr is None else [date_expr.alias("fecha")]),
        *[key.select() for key in context.keys_of("sales") if key != STATUS_FIELD],
        *[
            col(measure.column).alias(_operand_column(measure))
            for measure in measures
            if isinstance(measure, Sum)
        ],
    )


def _prepare_dimensions(
    context: EvaluationContext, weights: Sequence[Field]
) -> dict[str, DataFrame]:
    """Return each dimension to join, filtered by its slicers and pruned to the required columns."""
    dimensions = {}
    for name, table in DIMENSIONS.items():
        fields = [
            field
            for field in dict.fromkeys([*context.keys, *weights])
            if field.table == name
        ]
        if fields or context.slices(name):
            dimensions[name] = context.visible(name).select(
                table.key, *[field.select() for field in fields]
            )
    return dimensions
