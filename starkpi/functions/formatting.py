"""Number formatting in Argentine conventions: a period as thousands separator and a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, translate, when


def _format_number(
    value: Column, places: int, prefix: str = "", suffix: str = ""
) -> Column:
    # Round half up first, because format_number uses half-even rounding.
    rounded = F.round(value, places)
    digits = translate(format_number(F.abs(rounded), places), ",.", ".,")
    return concat(
        when(rounded < 0, f"-{prefix}").otherwise(prefix), digits, lit(suffix)
    )


def as_currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. 1234567.5 as '$ 1.234.568' and -950 as '-$ 950'."""
    return _format_number(amount, 0, prefix="$ ")


def as_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.4171 as '41,7%'."""
    return _format_number(fraction.cast("decimal(34,15)") * 100, 1, suffix="%")


def as_integer(count: Column) -> Column:
    """Format an integer with thousands separators, e.g. 12345 as '12.345'."""
    return _format_number(count, 0)
