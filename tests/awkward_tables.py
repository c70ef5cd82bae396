"""Generate small random tables with as many edge cases as their key constraints allow.

All data is synthetic, including the email addresses and the deliberately malformed CSV lines.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from starkpi import schema
from starkpi.functions.dates import DAY_NAMES, MONTH_NAMES
from starkpi.roles import ROLE_ZONES
from tests.support import ALL_TABLES, make_arrow_table

Records = list[dict[str, Any]]

ZONES = ["AMBA", "AMBA", "Centro", "NOA", "NEA", "amba", "AMBA ", "", None]
CATEGORIES = ["Consumibles", "Papelería", "Papeleria", "Tecnología", "Servicios", None]
CITIES = [
    "Cañada",
    "CANADA",
    "Can\u0303ada  ",
    " Cañada",
    "Río Sur",
    "rio sur",
    "Rio  Sur",
    "",
    " ",
    None,
]
NAMES = [
    "Ana",
    "Ana",
    "ana",
    "Beto",
    'Mesa 27", A\\B',
    " dos\nlíneas ",
    "𝒳" * 100,
    "x" * 151,
    "",
    None,
]
MANAGERS = ["Gala", "Hugo", "gala", None]
AMOUNTS = [
    "100.00",
    "100.00",
    "50.50",
    "0.50",
    "0.00",
    "-100.00",
    "-0.50",
    "199.99",
    "7.33",
    "2500.25",
    None,
]
QUANTITIES = [1, 1, 2, 4, 5, 9, 10, 19, 20, 0, -1, -32768, 32767, None]
MALFORMED_CSV_FIELDS = [
    "",
    '""',
    '"',
    'a"b',
    '"a"b',
    '"a,""b"""',
    " 5",
    "+5",
    "5.",
    ".5",
    "1e3",
    "-0",
    "007",
    "1.005",
    "-1.005",
    "999.995",
    "32768",
    "99999999999999",
    "٣",
    "2023-02-30",
    "2023-2-3",
    "03/02/2023",
    "0000-01-01",
    '"2024-02-29"',
    "ñ" * 9,
    "x" * 200,
    "a,b",
    "5\n",
]


def calendar() -> Records:
    def make_calendar_row(day: date) -> dict[str, Any]:
        quarter = (day.month + 2) // 3
        values = [
            day,
            day.year,
            quarter,
            f"Q{quarter}",
            day.month,
            MONTH_NAMES[day.month - 1],
            day.isocalendar().week,
            day.day,
            day.weekday(),
            DAY_NAMES[day.weekday()],
            int(day.weekday() > 4),
            f"{day:%Y-%m}",
        ]
        return dict(zip(schema.CALENDAR.columns, values))

    return [
        make_calendar_row(date(2023, 1, 1) + timedelta(days=offset))
        for offset in range(731)
    ]


def generate_tables(seed: int, size: int = 400) -> dict[str, Records]:
    """Generate all tables, keyed by name, with `size` sales skewed so that one customer has about a third."""
    rng = random.Random(seed)
    pick = rng.choice
    boundary_dates = [
        "2022-12-31",
        "2023-01-01",
        "2023-01-31",
        "2023-02-28",
        "2023-12-31",
        "2024-02-28",
        "2024-02-29",
        "2024-12-30",
        "2025-01-01",
    ]
    days = [*map(date.fromisoformat, boundary_dates), None]
    days += [date(2023, 1, 1) + timedelta(days=rng.randrange(731)) for _ in range(25)]

    def make_agent(key: str) -> dict[str, Any]:
        target = pick(["100.00", "62.50", "10.00", "0.00", "-5.00", None])
        values = [
            key,
            pick(NAMES),
            pick(ZONES),
            pick(MANAGERS),
            target,
            pick([date(2020, 5, 5), None, pick(days)]),
        ]
        return dict(zip(schema.AGENTS.columns, values))

    def make_product(key: str) -> dict[str, Any]:
        price = pick(["100.00", "0.05", "33.33", "9999999999.99", None])
        cost = pick(["60.00", "0.01", "0.00", None])
        values = [
            key,
            pick(NAMES),
            pick(CATEGORIES),
            pick(["Papel", "Otros", None]),
            price,
            cost,
        ]
        return dict(zip(schema.PRODUCTS.columns, values))

    def make_customer(key: str) -> dict[str, Any]:
        segment = pick(["Premium", "B2B", "B2C", "b2c", None])
        return dict(
            zip(
                schema.CUSTOMERS.columns,
                [key, pick(NAMES), segment, pick(CITIES), pick(ZONES), pick(days)],
            )
        )

    def random_fk(prefix: str, cardinality: int) -> str | None:
        if rng.random() < 0.12:
            return pick([None, "", f"{prefix}?"])
        return f"{prefix}{int(cardinality * rng.random() ** 2)}"

    def make_sale(key: str) -> dict[str, Any]:
        values = [
            key,
            pick(days),
            pick(["C0", random_fk("C", 70), random_fk("C", 70)]),
            random_fk("P", 18),
            random_fk("A", 14),
            pick(ZONES),
            pick(QUANTITIES),
            pick(AMOUNTS),
            pick(["0.00", "0.05", "0.10", "0.15", "1.00", None]),
            pick(AMOUNTS),
            pick(["Cheque", "cheque ", "Crédito", "CREDITO", None]),
            pick(
                [schema.COMPLETED] * 8
                + [schema.CANCELLED, "COMPLETADA ", "Pendiente", None]
            ),
        ]
        return dict(zip(schema.SALES.columns, values))

    def make_order_line(key: str) -> dict[str, Any]:
        line = {
            **make_sale(key),
            "factor_precio": pick(["0.9500", "1.0499", "9.9999", "0.1000", None]),
        }
        return {column: line[column] for column in schema.ORDER_LINES.columns}

    def make_change_event(event_id: int) -> dict[str, Any]:
        key = f"V{rng.randrange(max(size - 40, 0), size + 10)}"
        operation = pick(["alta", "cambio", "baja", "BAJA"])
        event_time = datetime(2024, 12, 1) + timedelta(
            seconds=pick([-86400 * 9] * 6 + [-1] * 6 + [0, 3600])
        )
        payload = {"id_venta": key} if operation == "baja" else make_sale(key)
        return {
            "id_novedad": event_id,
            "emitida": event_time,
            "operacion": operation,
            **payload,
        }

    def make_saved_view(view_id: int) -> dict[str, Any]:
        def random_filter(values: Sequence[Any]) -> list | None:
            return pick(
                [
                    None,
                    None,
                    None,
                    [],
                    rng.choices(values, k=1),
                    rng.choices(values, k=4),
                ]
            )

        months = [None, None, None, "2023-02", "2024-02", "2024"]
        role = pick(
            [*ROLE_ZONES, "Gerencia_General", "Gerencia_General", "Litoral", None]
        )
        values = [
            view_id,
            role,
            random_filter([2023, 2024, 1999, None]),
            random_filter(["Q1", "Q4", "Q5"]),
            pick(months),
            pick(months),
        ]
        return dict(
            zip(
                schema.SAVED_VIEWS.columns,
                [
                    *values,
                    random_filter(ZONES),
                    random_filter(MANAGERS),
                    random_filter(CATEGORIES),
                ],
            )
        )

    def with_duplicates(records: Records) -> Records:
        records = records + rng.choices(records, k=len(records) // 3)
        return rng.sample(records, len(records))

    sales = [make_sale(f"V{n}") for n in range(size)]
    for previous, current in zip(sales, sales[1:]):
        if rng.random() < 0.4:
            current.update(
                {
                    column: previous[column]
                    for column in ["fecha", "id_cliente", "id_agente"]
                }
            )
    sales += [
        {**sales[index], "id_venta": f"D{n}"}
        for n, index in enumerate([0, 0, size // 2])
    ]

    factories = [
        (schema.SALES, make_sale, "V"),
        (schema.CUSTOMERS, make_customer, "C6"),
        (schema.PRODUCTS, make_product, "P"),
        (schema.AGENTS, make_agent, "A"),
    ]
    csv_tables = {
        table.name: [factory(f"{prefix}{rng.randrange(20)}") for _ in range(size // 3)]
        for table, factory, prefix in factories
    }
    users = [
        "ana@example.invalid",
        "ANA@example.invalid ",
        *[f"u{n}@example.invalid" for n in range(12)],
    ]
    return {
        schema.CALENDAR.name: calendar(),
        schema.AGENTS.name: [make_agent(f"A{n}") for n in range(16)],
        schema.PRODUCTS.name: [make_product(f"P{n}") for n in range(20)],
        schema.CUSTOMERS.name: [make_customer(f"C{n}") for n in range(75)],
        schema.SALES.name: sales,
        schema.ORDER_LINES.name: with_duplicates(
            [make_order_line(f"W{n}") for n in range(size // 3)]
        ),
        schema.SALE_CHANGES.name: with_duplicates(
            [make_change_event(n) for n in range(size // 4)]
        ),
        schema.CSV_LINES.name: _generate_csv_lines(rng, csv_tables),
        schema.ROLE_GRANTS.name: [
            {"usuario": pick(users), "rol": pick([*ROLE_ZONES, "amba", None])}
            for _ in range(25)
        ],
        schema.SAVED_VIEWS.name: [make_saved_view(n) for n in range(70)],
    }


def _generate_csv_lines(
    rng: random.Random, csv_tables: Mapping[str, Records]
) -> Records:
    def format_field(value: Any) -> str:
        text = "" if value is None else str(value)
        should_quote = '"' in text or "," in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines: Records = []
    for table, records in csv_tables.items():
        raw_lines = ["\N{ZERO WIDTH NO-BREAK SPACE}header", ""]
        for record in records:
            fields = [format_field(value) for value in record.values()]
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_CSV_FIELDS)
            raw_lines.append(",".join(fields))
        for line_number, text in enumerate(raw_lines, 1):
            values = [len(lines) + 1, f"entrega/{table}.csv", table, line_number, text]
            lines.append(dict(zip(schema.CSV_LINES.columns, values)))
    return lines


def write(folder: Path, tables: Mapping[str, Records]) -> str:
    """Write all tables as Parquet files. Those missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)
