"""Table definitions (columns, types, widths and keys) for the star schema and its related feeds.

Table names, column names and data values are in Spanish, matching the files that users exchange.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

# Values of the sale status column, `estado`.
COMPLETED = "Completada"
CANCELLED = "Anulada"

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class Table:
    """A table's name and declared SQL types, in column order. The first column is its key."""

    name: str
    declared: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.declared)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def widths(self) -> dict[str, int]:
        """The declared width of each varchar column, in code points."""
        matches = {
            column: _VARCHAR_PATTERN.fullmatch(sql_type)
            for column, sql_type in self.declared.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame column types, with varchar mapped to unbounded string."""
        return {
            column: _VARCHAR_PATTERN.sub("string", sql_type)
            for column, sql_type in self.declared.items()
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def only(self, *columns: str) -> Table:
        """Return a copy of the table definition with only the given columns."""
        return Table(self.name, {column: self.declared[column] for column in columns})

    def with_widths(self, **widths: int) -> Table:
        """Return a copy with the given varchar widths overridden, for example to fit longer keys."""
        if unknown_columns := set(widths) - set(self.widths):
            raise ValueError(
                f"{self.name} has no text columns {sorted(unknown_columns)}"
            )
        return Table(
            self.name,
            {**self.declared, **{c: f"varchar({n})" for c, n in widths.items()}},
        )


CALENDAR = Table(
    "dim_calendario",
    {
        "fecha": "date",
        "anio": "smallint",
        "trimestre": "tinyint",
        "trimestre_label": "varchar(3)",
        "mes": "tinyint",
        "nombre_mes": "varchar(20)",
        "semana": "tinyint",
        "dia": "tinyint",
        "dia_semana_num": "tinyint",
        "dia_semana": "varchar(15)",
        "es_fin_semana": "tinyint",
        "anio_mes": "varchar(7)",
    },
)

AGENTS = Table(
    "dim_agente",
    {
        "id_agente": "varchar(6)",
        "nombre": "varchar(100)",
        "zona": "varchar(30)",
        "gerente": "varchar(100)",
        "target_mensual": "decimal(12,2)",
        "fecha_ingreso": "date",
    },
)

PRODUCTS = Table(
    "dim_producto",
    {
        "id_producto": "varchar(6)",
        "nombre": "varchar(100)",
        "categoria": "varchar(30)",
        "subcategoria": "varchar(30)",
        "precio_lista": "decimal(12,2)",
        "costo": "decimal(12,2)",
    },
)

CUSTOMERS = Table(
    "dim_cliente",
    {
        "id_cliente": "varchar(8)",
        "nombre": "varchar(150)",
        "segmento": "varchar(15)",
        "ciudad": "varchar(50)",
        "region": "varchar(20)",
        "fecha_alta": "date",
    },
)

SALES = Table(
    "fact_ventas",
    {
        "id_venta": "varchar(9)",
        "fecha": "date",
        "id_cliente": "varchar(8)",
        "id_producto": "varchar(6)",
        "id_agente": "varchar(6)",
        "zona": "varchar(30)",
        "cantidad": "smallint",
        "precio_unitario": "decimal(12,2)",
        "descuento_pct": "decimal(5,2)",
        "monto_total": "decimal(14,2)",
        "tipo_pago": "varchar(25)",
        "estado": "varchar(12)",
    },
)

ORDER_LINES = Table(
    "lineas_pedido",
    {
        **{column: SALES.declared[column] for column in SALES.columns[:5]},
        "cantidad": "smallint",
        "factor_precio": "decimal(5,4)",
        "tipo_pago": "varchar(25)",
        "estado": "varchar(12)",
    },
)

SALE_CHANGES = Table(
    "novedades_venta",
    {
        "id_novedad": "bigint",
        "emitida": "timestamp_ntz",
        "operacion": "string",
        **SALES.declared,
    },
)

CSV_LINES = Table(
    "lineas_csv",
    {
        "id_linea": "bigint",
        "archivo": "string",
        "tabla": "string",
        "nro_linea": "int",
        "texto": "string",
    },
)

ROLE_GRANTS = Table("usuarios_rol", {"usuario": "string", "rol": "string"})

SAVED_VIEWS = Table(
    "vistas_panel",
    {
        "id_vista": "bigint",
        "rol": "string",
        "anios": "array<smallint>",
        "trimestres": "array<string>",
        "mes_desde": "string",
        "mes_hasta": "string",
        "zonas": "array<string>",
        "gerentes": "array<string>",
        "categorias": "array<string>",
    },
)

# Each foreign key in the sales fact table has the same name as its dimension's primary key.
DIMENSIONS = {
    "calendar": CALENDAR,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "agents": AGENTS,
}
STAR_TABLES = {**DIMENSIONS, "sales": SALES}
