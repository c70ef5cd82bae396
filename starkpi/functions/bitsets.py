"""Bitsets stored in a single bigint, so they can be used as grouping keys and merged with `bit_or`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, lit, reverse, when

MAX_BITS = 63


def singleton_bitset(position: Column) -> Column:
    """Return a bitset with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def bitset_where(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return a bitset of the indices in `array` (at most `MAX_BITS` long) whose elements match `predicate`."""
    empty = lit(0).cast("bigint")
    return aggregate(
        reverse(array),
        empty,
        lambda acc, x: acc * 2 + when(predicate(x), 1).otherwise(0),
    )
