"""Strict line-by-line parsing of delivered CSV files, stored as a table of raw lines.

Spark's CSV reader repairs stray quotes and accepts loosely formatted values. Deliveries must reconcile
exactly, so each line is split with a regex and then validated against its table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from starkpi.operators.conformance import (
    ConformResult,
    with_declared_types,
    with_reject_reason,
)
from starkpi.operators.materialize import stage
from starkpi.operators.ordering import latest_by_key
from starkpi.schema import AGENTS, CSV_LINES, CUSTOMERS, PRODUCTS, SALES, Table

DELIVERED_TABLES = [SALES, CUSTOMERS, PRODUCTS, AGENTS]
# Reject reason for a line with invalid quoting or the wrong field count. Takes precedence over all other reasons.
MALFORMED = "formato"

# A field is either fully quoted with inner quotes doubled, or contains no quote or comma.
# Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_record_of(table: Table) -> Column:
    """Check whether a line is a data row of `table`. The first line of each file is the header."""
    return (col("tabla") == table.name) & (col("nro_linea") > 1)


def is_well_formed(line: Column, table: Table) -> Column:
    """Check whether a line has one properly quoted field per column of `table`."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(table.columns) - 1}}}\z"
    )


def first_field(line: Column) -> Column:
    """Extract the value of the first field from a well-formed line."""
    return _null_if_empty(
        _unquote_field(regexp_extract(line, rf"\A{_FIELD_PATTERN}", 0))
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def parse_records(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the lines of `table`, adding typed values if valid, or the reject reason (`motivo`, `columna`) if not."""
    line = col("texto")
    # Unquoting once here instead of per column keeps the generated code small enough for the JVM to compile.
    unquoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote_field,
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        is_well_formed(line, table), unquoted_fields
    )
    # The explode is an optimizer barrier that stops downstream filters from re-splitting the line for each column.
    split_df = lines_df.filter(is_record_of(table)).select(
        *CSV_LINES.columns, explode(array(fields)).alias("_fields")
    )
    field_count_matches = array_size("_fields").eqNullSafe(len(table.columns))
    raw_fields_df = split_df.select(
        *CSV_LINES.columns,
        field_count_matches.alias("_complete"),
        *[
            _null_if_empty(get("_fields", index)).alias(name)
            for index, name in enumerate(table.columns)
        ],
    )
    validated_df = with_declared_types(with_reject_reason(raw_fields_df, table), table)
    is_valid = col("_complete") & col("motivo").isNull()
    return validated_df.select(
        *CSV_LINES.columns,
        when(col("_complete"), col("motivo")).otherwise(MALFORMED).alias("motivo"),
        when(col("_complete"), col("columna")).alias("columna"),
        *[when(is_valid, col(name)).alias(name) for name in table.columns],
    )


def conform_records(lines_df: DataFrame, table: Table) -> ConformResult:
    """Parse the lines of `table` once into typed records and rejects. Rejects keep their raw text and reason."""
    parsed_df = stage(parse_records(lines_df, table))
    is_valid = col("motivo").isNull()
    return ConformResult(
        parsed_df.filter(is_valid).select("id_linea", *table.columns),
        parsed_df.filter(~is_valid).select(*CSV_LINES.columns, "motivo", "columna"),
    )


def get_latest_records(valid_df: DataFrame, table: Table) -> DataFrame:
    """Return the most recently delivered valid record for each key, with its `id_linea`."""
    return latest_by_key(
        valid_df.select(*table.columns, "id_linea"), [table.key], ["id_linea"]
    )
