"""The star schema: a sales fact table and its four dimensions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starkpi.functions.text import collate_lenient
from starkpi.operators.joins import join_dimensions
from starkpi.schema import COMPLETED, DIMENSIONS, STAR_TABLES

# Column holding the number of sales behind each row of a pre-aggregated fact table.
ROW_COUNT = "filas"
# Column holding the role that can see each row of a role-scoped fact table.
ROLE = "rol"


class Star:
    """A star schema of five DataFrames: `sales`, `calendar`, `customers`, `products` and `agents`.

    Tables are loaded lazily and memoized, so a job lists only the files it needs and sees a consistent
    set of files throughout. Instances are immutable; transformations return a new `Star`.

    `roles` is set when the sales are scoped by role (see `starkpi.roles`), and has one row per `rol`.
    """

    def __init__(
        self, table_loader: Callable[[str], DataFrame], roles: DataFrame | None = None
    ):
        self._open_table = cache(table_loader)
        self.roles = roles

    @classmethod
    def of(
        cls,
        *,
        sales: DataFrame,
        calendar: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        agents: DataFrame,
    ) -> Star:
        """Create a `Star` from existing DataFrames."""
        tables = dict(
            sales=sales,
            calendar=calendar,
            customers=customers,
            products=products,
            agents=agents,
        )
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise ValueError(f"unknown table {name!r}; choose from {list(STAR_TABLES)}")
        return self._open_table(name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables by name, dimensions first."""
        return {name: self.table(name) for name in STAR_TABLES}

    @property
    def sales(self) -> DataFrame:
        return self.table("sales")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def agents(self) -> DataFrame:
        return self.table("agents")

    @property
    def scope(self) -> list[str]:
        """The grouping columns applied to every result: the role column if scoped by role, otherwise none."""
        return [] if self.roles is None else [ROLE]

    def completed(self, *required_columns: str) -> DataFrame:
        """Return the completed sales with no nulls in `required_columns`."""
        return completed(self.sales, *required_columns)

    def replace(self, **tables: DataFrame) -> Star:
        """Return a new `Star` with the given tables replaced."""
        if unknown := set(tables) - set(STAR_TABLES):
            raise ValueError(
                f"unknown tables {sorted(unknown)}; choose from {list(STAR_TABLES)}"
            )
        return Star(
            lambda name: tables[name] if name in tables else self.table(name),
            self.roles,
        )

    def with_column(self, table_name: str, column_name: str, expr: Column) -> Star:
        """Add a calculated column that can be grouped by, filtered on or summed like a stored one."""
        return self.replace(
            **{table_name: self.table(table_name).withColumn(column_name, expr)}
        )

    def with_related(self, dimension: str, column: str, alias: str) -> Star:
        """Join a dimension column onto the sales as `alias`, for use in calculated columns."""
        join_key = DIMENSIONS[dimension].key
        lookup_df = self.table(dimension).select(join_key, col(column).alias(alias))
        return self.replace(sales=join_dimensions(self.sales, {join_key: lookup_df}))

    def with_lenient_labels(self) -> Star:
        """Apply a collation that ignores case, accents and trailing spaces to non-key string columns.

        The calendar is left unchanged. Filtering and grouping match a database with such a collation,
        but are slower, and each group is labelled with an arbitrary one of its spellings.
        """
        key_columns = {table.key for table in STAR_TABLES.values()}

        def load_collated_table(name: str) -> DataFrame:
            label_columns = [
                column
                for column in STAR_TABLES[name].widths
                if column not in key_columns
            ]
            df = self.table(name)
            return (
                df
                if name == "calendar"
                else df.withColumns(
                    {label: collate_lenient(label) for label in label_columns}
                )
            )

        return Star(load_collated_table, self.roles)

    def summarised(self, *columns: str) -> Star:
        """Pre-aggregate the sales by `columns`, zone and status.

        Built-in measures return the same values on the aggregate as on the original sales, provided they
        group, filter and count using only the retained columns.
        """
        row_count = F.sum(ROW_COUNT) if ROW_COUNT in self.sales.columns else count("*")
        grain = dict.fromkeys([*self.scope, *columns, "zona", "estado"])
        return self.replace(
            sales=self.sales.groupBy(*grain).agg(
                F.sum("monto_total").alias("monto_total"),
                F.sum("cantidad").alias("cantidad"),
                row_count.alias(ROW_COUNT),
            )
        )


def completed(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return the completed sales with no nulls in `required_columns`."""
    condition = col("estado") == COMPLETED
    for column in required_columns:
        condition &= col(column).isNotNull()
    return sales.filter(condition)
