"""Results derived from the dimension tables: members without sales, and dimension aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct

from starkpi.measures.context import (
    ANY,
    LEVEL_COLUMN,
    STATUS_FIELD,
    EvaluationContext,
    Field,
    matches_slicer,
)
from starkpi.measures.definitions import DimensionAggregate
from starkpi.operators.joins import cross_join_within, join_null_safe, union_by_name
from starkpi.schema import DIMENSIONS


def build_all_cells(context: EvaluationContext) -> DataFrame:
    """Return every cell of the grouping, with or without sales. The result may contain duplicates.

    When grouping by several tables, this is the cross join of their members. It is only needed for measures that
    have a value without sales, such as a target or a rank, where every combination is an output row anyway.
    """
    tables = list(dict.fromkeys(key.table for key in context.keys))
    if not tables:
        return _cross_join_roles(context, _single_row_df(context))
    if len(tables) == 1:
        return _members(context, tables[0], with_blank=False)
    join_keys = [*context.star.scope, *context.level_columns]
    member_dfs = [
        _members(context, table, with_blank=True).distinct() for table in tables
    ]
    return reduce(
        lambda left, right: cross_join_within(left, right, join_keys), member_dfs
    )


def _members(context: EvaluationContext, table: str, with_blank: bool) -> DataFrame:
    """Return a table's visible grouping values per level, with a null row for levels that omit all its keys."""
    scope = context.star.scope
    keys = context.keys_of(table)
    if table == "sales":
        visible_df = context.visible(table).filter(
            matches_slicer(
                col(STATUS_FIELD.column), context.filters.get(STATUS_FIELD, ANY)
            )
        )
        members_df = visible_df.select(
            *scope, *[key.select() for key in keys]
        ).distinct()
    else:
        members_df = _cross_join_roles(
            context, context.visible(table).select(*[key.select() for key in keys])
        )
        if with_blank and not context.slices(table):
            members_df = union_by_name(
                [members_df, _build_blank_member(context, table)]
            )
    members_df = context.at_each_level(members_df)
    if rolled_up_level_ids := [
        context.level_id(level) for level in context.levels if level.isdisjoint(keys)
    ]:
        level_columns = (
            [explode(lit(rolled_up_level_ids)).alias(LEVEL_COLUMN)]
            if context.level_columns
            else []
        )
        members_df = union_by_name(
            [
                members_df,
                _cross_join_roles(
                    context, _single_row_df(context).select(*level_columns)
                ),
            ]
        )
    return members_df


def _build_blank_member(context: EvaluationContext, table: str) -> DataFrame:
    """Return one blank member row per role if any of its sales have no match in the dimension."""
    scope = context.star.scope
    join_key = DIMENSIONS[table].key
    unmatched_df = (
        context.star.sales.select(*scope, join_key)
        .distinct()
        .join(context.star.table(table), join_key, "left_anti")
    )
    return unmatched_df.groupBy(*scope).count().filter(col("count") > 0).drop("count")


def _cross_join_roles(context: EvaluationContext, df: DataFrame) -> DataFrame:
    if context.star.roles is None:
        return df
    return (
        cross_join_within(df, context.star.roles) if df.columns else context.star.roles
    )


def _single_row_df(context: EvaluationContext) -> DataFrame:
    return context.star.sales.sparkSession.range(1, numPartitions=1).select()


def with_dimension_aggregates(
    context: EvaluationContext,
    cells_df: DataFrame,
    measures: Sequence[DimensionAggregate],
) -> DataFrame:
    """Add each dimension aggregate, using only the grouping columns and slicers of its own dimension."""
    fields = {
        measure: Field.parse(context.star, measure.column) for measure in measures
    }
    for table in dict.fromkeys(field.table for field in fields.values()):
        if table not in DIMENSIONS:
            raise ValueError("a dimension aggregate must name a column of a dimension")
        table_fields = {
            measure: field for measure, field in fields.items() if field.table == table
        }
        agg_exprs = [
            measure.aggregate(col(field.column)).alias(measure.name)
            for measure, field in table_fields.items()
        ]
        members_df, keys = context.visible(table), context.keys_of(table)
        if keys:
            grain = [*context.level_columns, *[key.id for key in keys]]
            members_df = context.at_each_level(
                members_df.select("*", *[key.select() for key in keys])
            )
            cells_df = join_null_safe(
                cells_df, members_df.groupBy(*grain).agg(*agg_exprs), grain, "left"
            )
        else:
            cells_df = cells_df.withColumn(
                "_overall", members_df.agg(struct(*agg_exprs)).scalar()
            )
            cells_df = cells_df.select("*", "_overall.*").drop("_overall")
    return cells_df
