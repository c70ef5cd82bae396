"""Named measures that can be evaluated with any grouping and slicers."""

from starkpi.measures.context import ANY, Between, cube, rollup
from starkpi.measures.definitions import (
    DimensionAggregate,
    DistinctCount,
    Formula,
    Measure,
    Period,
    Rank,
    Sum,
    over_period,
)
from starkpi.measures.evaluation import evaluate, format_measures

__all__ = [
    "ANY",
    "Between",
    "DimensionAggregate",
    "DistinctCount",
    "Formula",
    "Measure",
    "Period",
    "Rank",
    "Sum",
    "cube",
    "evaluate",
    "format_measures",
    "over_period",
    "rollup",
]
