"""Measure types shared by built-in and user-defined measures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column

from starkpi.functions.numbers import MONEY_TYPE
from starkpi.schema import COMPLETED


class Period(Enum):
    """A time period defined relative to a cell's visible dates."""

    CURRENT = "current"
    PREVIOUS_MONTH = "previous_month"
    LAST_YEAR = "last_year"
    MONTH_TO_DATE = "month_to_date"
    QUARTER_TO_DATE = "quarter_to_date"
    YEAR_TO_DATE = "year_to_date"
    LAST_YEAR_TO_DATE = "last_year_to_date"


@dataclass(frozen=True, eq=False)
class Measure:
    """A value computed per cell. `name` is the output column; `display` formats the value as text."""

    name: str
    display: Callable[[Column], Column] | None = field(default=None, kw_only=True)

    def requires(self) -> Sequence[Measure]:
        """Return the dependencies that must be computed first for the same cell."""
        return ()

    def needs_sales(self) -> bool:
        """Return whether the measure is null for a member without sales."""
        return True


@dataclass(frozen=True, eq=False)
class Sum(Measure):
    """The sum of a sales column, optionally `times` a dimension column such as 'products.costo'.

    Only sales with the given `status` count, and that replaces any slicer or grouping on status. With
    `status=None` the measure follows the slicer instead.
    """

    column: str
    times: str | None = None
    status: str | None = COMPLETED
    result_type: str = MONEY_TYPE


@dataclass(frozen=True, eq=False)
class DistinctCount(Measure):
    """The exact distinct count of a sales column, counting null as a value. `status` works as in `Sum`."""

    column: str
    status: str | None = COMPLETED


@dataclass(frozen=True, eq=False)
class PeriodSum(Measure):
    """A sum over a period relative to the cell's dates. The period overrides the calendar slicers."""

    base: Sum
    period: Period


@dataclass(frozen=True, eq=False)
class DimensionAggregate(Measure):
    """An aggregate of a dimension column over the cell's members, whether or not they have sales."""

    column: str
    aggregate: Callable[[Column], Column]

    def needs_sales(self) -> bool:
        return False


@dataclass(frozen=True, eq=False)
class Formula(Measure):
    """A measure derived from others in the same cell. `function` receives one column per input."""

    inputs: Sequence[Measure]
    function: Callable[..., Column]

    def requires(self) -> Sequence[Measure]:
        return self.inputs

    def needs_sales(self) -> bool:
        return any(measure.needs_sales() for measure in self.inputs)


@dataclass(frozen=True, eq=False)
class Rank(Measure):
    """The descending dense rank of `base` across all members of `over`, treating null as zero.

    A slicer on `over` is applied after ranking, so hidden members still affect the ranks. All other slicers
    apply before ranking, and the other grouping columns partition it. The rank is null in rows that are not
    grouped by `over`.
    """

    base: Measure
    over: str

    def requires(self) -> Sequence[Measure]:
        return (self.base,)

    def needs_sales(self) -> bool:
        return False


def over_period(name: str, measure: Measure, period: Period) -> Measure:
    """Return `measure` computed over `period`. It must be a sum or a formula that depends only on sums."""
    if isinstance(measure, Sum):
        return PeriodSum(name, measure, period, display=measure.display)
    if isinstance(measure, Formula):
        inputs = [
            over_period(f"{name}__{i}", operand, period)
            for i, operand in enumerate(measure.inputs)
        ]
        return Formula(name, inputs, measure.function, display=measure.display)
    raise ValueError(
        f"{measure.name} does not add up over days, so it cannot be moved to another period"
    )


def resolve_dependencies(measures: Iterable[Measure]) -> list[Measure]:
    """Return the measures and their transitive dependencies, deduplicated and in topological order."""
    resolved: dict[str, Measure] = {}
    for measure in measures:
        for dependency in [*resolve_dependencies(measure.requires()), measure]:
            if resolved.setdefault(dependency.name, dependency) is not dependency:
                raise ValueError(
                    f"two different measures are named {dependency.name!r}"
                )
    return list(resolved.values())
