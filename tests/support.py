"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starkpi import schema
from starkpi.plans.preparation.calendars import build_calendar
from starkpi.schema import Table
from starkpi.star import Star

ALL_TABLES = [
    *schema.STAR_TABLES.values(),
    schema.ORDER_LINES,
    schema.SALE_CHANGES,
    schema.CSV_LINES,
    schema.ROLE_GRANTS,
    schema.SAVED_VIEWS,
]
# Disable automatic broadcast joins and partition coalescing to force the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}
_ARROW_TYPE_NAMES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_typed_row(table: Table, values: Mapping[str, Any]) -> tuple:
    """Build a row matching the schema of `table`. Dates and decimals may be strings; missing columns are null."""
    assert set(values) <= set(table.columns)

    def cast_value(value: Any, sql_type: str) -> Any:
        if value is not None and sql_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and sql_type in ("date", "timestamp_ntz"):
            return (date if sql_type == "date" else datetime).fromisoformat(value)
        return value

    return tuple(
        cast_value(values.get(column), sql_type)
        for column, sql_type in table.types.items()
    )


def make_arrow_table(table: Table, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    arrow_schema = pa.schema(
        [(column, _to_arrow_type(sql_type)) for column, sql_type in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, make_typed_row(table, record))) for record in records],
        arrow_schema,
    )


def _to_arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("array<"):
        return pa.list_(_to_arrow_type(sql_type[6:-1]))
    if sql_type.startswith("decimal("):
        return pa.decimal128(*map(int, sql_type[8:-1].split(",")))
    return pa.type_for_alias(_ARROW_TYPE_NAMES.get(sql_type, sql_type))


def frame(
    spark: SparkSession, table: Table, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), table.ddl)


def make_star(
    spark: SparkSession,
    sales: Sequence[Mapping[str, Any]],
    customers: Sequence[Mapping[str, Any]] = (),
    products: Sequence[Mapping[str, Any]] = (),
    agents: Sequence[Mapping[str, Any]] = (),
    years: tuple[int, int] = (2023, 2024),
) -> Star:
    """Build a star schema from the given rows. Sales default to sequential IDs and completed status."""
    sales = [
        {"id_venta": f"s{n}", "estado": schema.COMPLETED, **sale}
        for n, sale in enumerate(sales, 1)
    ]
    return Star.of(
        sales=frame(spark, schema.SALES, sales),
        calendar=build_calendar(spark, date(years[0], 1, 1), date(years[1], 12, 31)),
        customers=frame(spark, schema.CUSTOMERS, customers),
        products=frame(spark, schema.PRODUCTS, products),
        agents=frame(spark, schema.AGENTS, agents),
    )


def make_change_message(
    change_id: int,
    emitted_at: str | datetime,
    sale_id: str,
    operation: str = "cambio",
    **values: Any,
) -> dict:
    """Build a change message for a sale. The sale's new status defaults to completed."""
    header = {"id_novedad": change_id, "emitida": emitted_at, "operacion": operation}
    return {**header, "id_venta": sale_id, "estado": schema.COMPLETED, **values}


def run_duckdb_sql(
    data_dir: str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over `data_dir` and return its schema, in Spark's `dtypes` format, and its rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted in a deterministic order regardless of their source."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value:.9g}" if isinstance(value, float) else _format_value(value)
            for value in floats_last
        ]

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def _format_value(value: Any) -> str:
    return (
        f"{Decimal(value) + 0:.6f}" if isinstance(value, int | Decimal) else repr(value)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared within a tolerance, other values exactly."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)
