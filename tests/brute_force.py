"""Pure-Python reference implementation of the built-in measures, evaluated cell by cell from their definitions."""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import cache
from itertools import product
from typing import Any

import pyarrow.parquet as pq

from starkpi.measures import Between
from starkpi.schema import CANCELLED, COMPLETED, DIMENSIONS, STAR_TABLES

FilterContext = tuple[tuple[str, Any], ...]
STATUS, NAME = "sales.estado", "agents.nombre"


def total(values) -> Any:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def null_safe_subtract(left: Any, right: Any) -> Any:
    return None if left is None and right is None else (left or 0) - (right or 0)


def safe_divide(numerator: Any, denominator: Any) -> float | None:
    return (
        None
        if numerator is None or not denominator
        else float(numerator) / float(denominator)
    )


def month_days(year: int, month: int) -> set[date]:
    return {
        date(year, month, day)
        for day in range(1, calendar.monthrange(year, month)[1] + 1)
    }


def same_period_last_year(days: set[date]) -> set[date]:
    shifted_days = {
        date(d.year - 1, d.month, 28 if (d.month, d.day) == (2, 29) else d.day)
        for d in days
    }
    full_months = {
        (d.year, d.month)
        for d in days
        if d.day == 1 and month_days(d.year, d.month) <= days
    }
    return shifted_days.union(
        *[month_days(year - 1, month) for year, month in full_months]
    )


def to_date(days: set[date], period_months: int) -> set[date]:
    if not days:
        return set()
    end = max(days)
    start = date(end.year, (end.month - 1) // period_months * period_months + 1, 1)
    return {start + timedelta(days=n) for n in range((end - start).days + 1)}


def previous_month_days(days: set[date]) -> set[date]:
    if not days:
        return set()
    previous_month_end = min(days).replace(day=1) - timedelta(days=1)
    return month_days(previous_month_end.year, previous_month_end.month)


def matches_filter(value: Any, condition: Any) -> bool:
    if isinstance(condition, Between):
        return value is not None and (condition.low or value) <= value <= (
            condition.high or value
        )
    return value in condition


class BruteForceEvaluator:
    def __init__(self, data_dir: str):
        self.tables = {
            name: pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
            for name, table in STAR_TABLES.items()
        }
        self._members = cache(self._find_members)
        self.sales = cache(self._find_sales)

    def evaluate(
        self,
        measures: Sequence[str],
        by: Sequence[str],
        filters: Mapping[str, Any],
        levels: Sequence[Sequence[str]],
    ) -> list[tuple]:
        """Return rows of grouping ID, grouping values and measures, omitting those whose measures are all null."""
        slicers = tuple(
            (c, v if isinstance(v, Between) else tuple(v)) for c, v in filters.items()
        )
        result = []
        for level in levels:
            grouping_id = sum(
                1 << i for i, column in enumerate(reversed(by)) if column not in level
            )
            for cell in self._cells(level, slicers):
                context = slicers + tuple(
                    (column, (value,)) for column, value in cell.items()
                )
                values = self._measures(
                    context, ranked=NAME in level and "ranking" in measures
                )
                if any(values[name] is not None for name in measures):
                    result.append(
                        (
                            grouping_id,
                            *[cell.get(column) for column in by],
                            *[values[name] for name in measures],
                        )
                    )
        return result

    def members(self, table: str, context: FilterContext) -> list[dict]:
        return self._members(
            table, tuple((c, v) for c, v in context if c.startswith(f"{table}."))
        )

    def _find_members(self, table: str, context: FilterContext) -> list[dict]:
        return [
            row
            for row in self.tables[table]
            if all(matches_filter(row[c.split(".")[1]], v) for c, v in context)
        ]

    def _find_sales(self, context: FilterContext) -> list[dict]:
        sales = self.members("sales", context)
        for name, table in DIMENSIONS.items():
            if conditions := [
                condition
                for column, condition in context
                if column.startswith(f"{name}.")
            ]:
                all_keys = {row[table.key] for row in self.tables[name]}
                selected_keys = {row[table.key] for row in self.members(name, context)}
                include_unmatched = all(
                    matches_filter(None, condition) for condition in conditions
                )
                sales = [
                    s
                    for s in sales
                    if s[table.key] in selected_keys
                    or (include_unmatched and s[table.key] not in all_keys)
                ]
        return sales

    def _cells(self, level: Sequence[str], slicers: FilterContext) -> list[dict]:
        groups_per_table = []
        for name, table in STAR_TABLES.items():
            if columns := [column for column in level if column.startswith(f"{name}.")]:
                combinations = {
                    tuple(row[c.split(".")[1]] for c in columns)
                    for row in self.members(name, slicers)
                }
                if name != "sales" and not any(
                    column.startswith(f"{name}.") for column, _ in slicers
                ):
                    combinations.add((None,) * len(columns))
                groups_per_table.append(
                    [list(zip(columns, values)) for values in combinations]
                )
        return [
            dict(pair for group in groups for pair in group)
            for groups in product(*groups_per_table)
        ]

    def _with_status(self, context: FilterContext, status: str) -> list[dict]:
        return [
            s
            for s in self.sales(tuple(c for c in context if c[0] != STATUS))
            if s["estado"] == status
        ]

    def _revenue(self, context: FilterContext) -> Any:
        return total(
            sale["monto_total"] for sale in self._with_status(context, COMPLETED)
        )

    def _rank(self, context: FilterContext) -> int:
        other_filters = tuple(
            column_filter for column_filter in context if column_filter[0] != NAME
        )
        names = {agent["nombre"] for agent in self.members("agents", other_filters)}
        if self._with_status((*other_filters, (NAME, (None,))), COMPLETED):
            names.add(None)
        revenues = {
            self._revenue((*other_filters, (NAME, (name,)))) or 0 for name in names
        }
        return 1 + sum(revenue > (self._revenue(context) or 0) for revenue in revenues)

    def _measures(self, context: FilterContext, ranked: bool) -> dict[str, Any]:
        completed_sales = self._with_status(context, COMPLETED)
        all_time_sales = self._with_status(
            tuple(c for c in context if not c[0].startswith("calendar.")), COMPLETED
        )
        all_days = {day["fecha"] for day in self.tables["calendar"]}
        days = {day["fecha"] for day in self.members("calendar", context)}

        def sum_revenue(period: set[date]) -> Any:
            return total(
                s["monto_total"]
                for s in all_time_sales
                if s["fecha"] in period and s["fecha"] in all_days
            )

        unit_costs = {
            p["id_producto"]: p["costo"]
            for p in self.tables["products"]
            if p["costo"] is not None
        }
        sales_with_cost = [
            sale
            for sale in completed_sales
            if sale["cantidad"] is not None and sale["id_producto"] in unit_costs
        ]
        cost = total(
            sale["cantidad"] * unit_costs[sale["id_producto"]]
            for sale in sales_with_cost
        )
        targets = [
            a["target_mensual"]
            for a in self.members("agents", context)
            if a["target_mensual"] is not None
        ]
        revenue = self._revenue(context)
        customer_count = len({sale["id_cliente"] for sale in completed_sales}) or None
        last_month = sum_revenue(previous_month_days(days))
        last_year = sum_revenue(same_period_last_year(days))
        ytd = sum_revenue(to_date(days, 12))
        last_ytd = sum_revenue(to_date(same_period_last_year(days), 12))
        monthly_avg = safe_divide(revenue, len({(d.year, d.month) for d in days}))
        target = safe_divide(total(targets), len(targets))
        return {
            "total_ventas": revenue,
            "transacciones": len(completed_sales) or None,
            "ticket_promedio": safe_divide(revenue, len(completed_sales)),
            "clientes_unicos": customer_count,
            "unidades": total(sale["cantidad"] for sale in completed_sales),
            "ventas_ytd": ytd,
            "ventas_mtd": sum_revenue(to_date(days, 1)),
            "ventas_qtd": sum_revenue(to_date(days, 3)),
            "ventas_mes_anterior": last_month,
            "ventas_anio_anterior": last_year,
            "ytd_anio_anterior": last_ytd,
            "var_mom": null_safe_subtract(revenue, last_month),
            "var_mom_pct": safe_divide(
                null_safe_subtract(revenue, last_month), last_month
            ),
            "var_yoy": null_safe_subtract(revenue, last_year),
            "var_yoy_pct": safe_divide(
                null_safe_subtract(revenue, last_year), last_year
            ),
            "crecimiento_ytd_pct": safe_divide(
                null_safe_subtract(ytd, last_ytd), last_ytd
            ),
            "costo_total": cost,
            "margen_bruto": null_safe_subtract(revenue, cost),
            "margen_pct": safe_divide(null_safe_subtract(revenue, cost), revenue),
            "ventas_prom_mensual": monthly_avg,
            "target_mensual": target,
            "cumplimiento": safe_divide(monthly_avg, target),
            "ranking": self._rank(context) if ranked else None,
            "valor_promedio_cliente": safe_divide(revenue, customer_count),
            "tasa_anulacion": safe_divide(
                len(self._with_status(context, CANCELLED)) or None,
                len(self.sales(context)),
            ),
        }
