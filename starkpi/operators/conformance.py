"""Validate rows against a table's declared key, column types and maximum lengths."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from starkpi.schema import Table

# Reject reasons, in order of precedence.
MISSING_KEY = "clave"
WRONG_TYPE = "tipo"
TOO_LONG = "largo"

# Required formats for string values. Spark's casts alone would also accept spaces, signs and exponents.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


class ConformResult(NamedTuple):
    valid: DataFrame
    rejects: DataFrame


def conform(df: DataFrame, table: Table) -> ConformResult:
    """Split `df` into valid rows cast to `table`'s types, and uncast rejected rows with their reject reason."""
    checked_df = with_reject_reason(df, table)
    is_valid = col("motivo").isNull()
    return ConformResult(
        with_declared_types(checked_df.filter(is_valid), table).select(*df.columns),
        checked_df.filter(~is_valid),
    )


def with_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast `table`'s columns to their declared types; values that cannot be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(sql_type) for name, sql_type in table.types.items()}
    )


def with_reject_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add the first failed check (`motivo`) and the leftmost column failing it (`columna`), or nulls if valid."""
    actual_types = dict(df.dtypes)
    checks = [(MISSING_KEY, table.key, col(table.key).isNull())]
    checks += [
        (WRONG_TYPE, name, _is_type_mismatch(col(name), actual_types[name], sql_type))
        for name, sql_type in table.types.items()
        if actual_types[name] != sql_type
    ]
    checks += [
        (TOO_LONG, name, length(name) > max_length)
        for name, max_length in table.widths.items()
    ]
    violations = [
        when(failed, struct(lit(reason).alias("motivo"), lit(name).alias("columna")))
        for reason, name, failed in checks
    ]
    return df.withColumn("_fault", coalesce(*violations)).select(
        *df.columns, "_fault.*"
    )


def _is_type_mismatch(value: Column, actual_type: str, declared_type: str) -> Column:
    is_valid = value.try_cast(declared_type).isNotNull()
    if actual_type == "string":
        pattern = (
            _DATE_PATTERN
            if declared_type == "date"
            else (
                _DECIMAL_PATTERN
                if declared_type.startswith("decimal")
                else _INTEGER_PATTERN
            )
        )
        is_valid = value.rlike(pattern) & is_valid
    elif declared_type.endswith("int"):
        is_valid &= value.try_cast(declared_type) == value
    return value.isNotNull() & ~is_valid
