"""Evaluation context for measures: grouping columns, subtotal levels and slicers."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from starkpi.star import Star

# Grouping ID for subtotals: one bit per grouping column (first is most significant), set if the level omits it.
LEVEL_COLUMN = "agrupacion"


@dataclass(frozen=True)
class Between:
    """An inclusive range slicer. A bound of None leaves that side unbounded."""

    low: Any = None
    high: Any = None


# Matches every member, but still filters out sales with no matching row in the sliced dimension.
ANY = Between()

# Slicers keyed by qualified column name. Each is a value, a collection of values, a `Between`, or a
# function that takes the column and returns a predicate.
Filters = Mapping[str, Any] | None


def rollup(columns: Sequence[str]) -> list[Sequence[str]]:
    """Return the rollup levels, from all of `columns` up to the grand total."""
    return [columns[:depth] for depth in range(len(columns), -1, -1)]


def cube(columns: Sequence[str]) -> list[Sequence[str]]:
    """Return one level for every subset of `columns`."""
    return [
        level
        for size in range(len(columns), -1, -1)
        for level in combinations(columns, size)
    ]


def matches_slicer(value: Column, slicer: Any) -> Column:
    """Build a predicate that tests `value` against a slicer. None among the selected values matches null."""
    if callable(slicer):
        return slicer(value)
    if isinstance(slicer, Between):
        meets_lower_bound = lit(True) if slicer.low is None else value >= slicer.low
        return (
            meets_lower_bound
            if slicer.high is None
            else meets_lower_bound & (value <= slicer.high)
        )
    selected_values = list(slicer) if _is_multi_value(slicer) else [slicer]
    is_selected = value.isin(
        [member for member in selected_values if member is not None]
    )
    return is_selected | value.isNull() if None in selected_values else is_selected


def _is_multi_value(slicer: Any) -> bool:
    return isinstance(slicer, Collection) and not isinstance(slicer, str)


def _is_active_slicer(slicer: Any) -> bool:
    return len(slicer) > 0 if _is_multi_value(slicer) else slicer is not None


@dataclass(frozen=True)
class Field:
    """A column of the star. Names repeat across tables, so it is written as 'agents.nombre'."""

    table: str
    column: str

    @classmethod
    def parse(cls, star: Star, qualified_name: str) -> Field:
        table, _, column = qualified_name.partition(".")
        if column not in star.table(table).columns:
            raise ValueError(
                f"unknown column {qualified_name!r}; {table} has {star.table(table).columns}"
            )
        return cls(table, column)

    @property
    def id(self) -> str:
        """The alias that keeps the column name unique across joined tables."""
        return f"{self.table}__{self.column}"

    def select(self) -> Column:
        return col(self.column).alias(self.id)


STATUS_FIELD = Field("sales", "estado")


@dataclass(frozen=True)
class EvaluationContext:
    """Defines the cells of a result: the grouping `keys`, the grouping sets (`levels`) and the slicers.

    `dates` is the date range covering all relevant sales. It enables file skipping and does not affect results.
    """

    star: Star
    keys: Sequence[Field]
    levels: Sequence[frozenset[Field]]
    filters: Mapping[Field, Any]
    dates: Between = ANY

    @classmethod
    def of(
        cls,
        star: Star,
        by: Sequence[str] = (),
        filters: Filters = None,
        levels: Sequence[Sequence[str]] | None = None,
    ) -> EvaluationContext:
        keys = {name: Field.parse(star, name) for name in by}
        levels = [by] if levels is None else levels
        if not levels or any(name not in keys for level in levels for name in level):
            raise ValueError(
                "levels must be one or more subsets of the grouping columns"
            )
        slicers = {
            Field.parse(star, name): slicer for name, slicer in (filters or {}).items()
        }
        return cls(
            star,
            list(keys.values()),
            list(
                dict.fromkeys(
                    frozenset(keys[name] for name in level) for level in levels
                )
            ),
            {
                field: slicer
                for field, slicer in slicers.items()
                if _is_active_slicer(slicer)
            },
        )

    @property
    def level_columns(self) -> list[str]:
        return [LEVEL_COLUMN] if len(self.levels) > 1 else []

    @property
    def cell_columns(self) -> list[str]:
        """The columns that identify a cell."""
        return [*self.star.scope, *self.level_columns, *[key.id for key in self.keys]]

    def keys_of(self, table: str) -> list[Field]:
        return [key for key in self.keys if key.table == table]

    def slices(self, table: str) -> bool:
        return any(field.table == table for field in self.filters)

    def condition(self, table: str) -> Column:
        """Build the combined predicate for a table's slicers. The status slicer is applied per measure instead."""
        sliced_fields = [
            field
            for field in self.filters
            if field.table == table and field != STATUS_FIELD
        ]
        predicates = [
            matches_slicer(col(field.column), self.filters[field])
            for field in sliced_fields
        ]
        return reduce(and_, predicates) if predicates else lit(True)

    def visible(self, table: str) -> DataFrame:
        """Return the table filtered by its slicers."""
        df = self.star.table(table)
        if table == "calendar":
            # One row per day fits in a single partition at any scale, so grouping and sorting need no shuffle.
            df = df.coalesce(1)
        return df.filter(self.condition(table)) if self.slices(table) else df

    def spanning(self, dates_df: DataFrame) -> EvaluationContext:
        """Return this context with `dates` narrowed to the range of `dates_df` if the calendar is sliced."""
        if all(
            field.table != "calendar" or slicer == ANY
            for field, slicer in self.filters.items()
        ):
            return self
        return replace(
            self, dates=Between(*dates_df.agg(F.min("fecha"), F.max("fecha")).first())
        )

    def without(self, table: str) -> EvaluationContext:
        """Return a copy without the table's grouping columns and slicers, and without subtotals."""
        keys = [key for key in self.keys if key.table != table]
        filters = {
            field: slicer
            for field, slicer in self.filters.items()
            if field.table != table
        }
        return replace(self, keys=keys, levels=[frozenset(keys)], filters=filters)

    def level_id(self, level: frozenset[Field]) -> int:
        return sum(self._bit(key) for key in self.keys if key not in level)

    def level(self) -> Column:
        """Return a cell's level ID: the level column if there are several levels, otherwise a literal."""
        return (
            col(LEVEL_COLUMN)
            if self.level_columns
            else lit(self.level_id(self.levels[0]))
        )

    def grouped_by(self, key: Field) -> Column:
        """Build a predicate that is true when the row's level includes `key`."""
        if len(self.levels) == 1:
            return lit(key in self.levels[0])
        return col(LEVEL_COLUMN).bitwiseAND(self._bit(key)) == 0

    def at_each_level(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per level, setting the grouping columns the level omits to null.

        Unlike grouping sets, this preserves the partitioning of `df` and assigns the same level IDs to
        the sales and to each dimension.
        """
        input_columns = set(df.columns)
        rolled_up_keys = [
            key
            for key in self.keys
            if key.id in input_columns
            and not all(key in level for level in self.levels)
        ]
        if self.level_columns:
            df = df.withColumn(
                LEVEL_COLUMN,
                explode(lit([self.level_id(level) for level in self.levels])),
            )
        masked_columns = {
            key.id: when(self.grouped_by(key), col(key.id)) for key in rolled_up_keys
        }
        return df.withColumns(masked_columns) if masked_columns else df

    def _bit(self, key: Field) -> int:
        return 1 << (len(self.keys) - 1 - self.keys.index(key))
