"""The 25 built-in measures. Values are unrounded, ratios are fractions, and counts over no rows are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size

from starkpi.functions.formatting import as_currency, as_integer, as_percent
from starkpi.functions.numbers import null_if_zero, null_safe_subtract, as_money, ratio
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
from starkpi.schema import CANCELLED
from starkpi.star import ROW_COUNT


def amount_change(current: Column, earlier: Column) -> Column:
    """Return `current` minus `earlier`. If only one operand is null, it is treated as zero."""
    return as_money(null_safe_subtract(current, earlier))


def growth(current: Column, earlier: Column) -> Column:
    """Return the growth rate relative to `earlier`: -1 if `current` is null or zero, null without an earlier amount."""
    return ratio(null_safe_subtract(current, earlier), earlier)


def _attainment(
    revenue: Column, months: Column, target_sum: Column, targets: Column
) -> Column:
    # Use a single division on whole cents so that meeting the target exactly returns exactly 1.
    return ratio(revenue * targets * 100, target_sum * months * 100)


# Sales
TOTAL_SALES = Sum("total_ventas", "monto_total", display=as_currency)
TRANSACTIONS = Sum("transacciones", ROW_COUNT, result_type="bigint", display=as_integer)
AVERAGE_TICKET = Formula(
    "ticket_promedio", [TOTAL_SALES, TRANSACTIONS], ratio, display=as_currency
)
UNIQUE_CUSTOMERS = DistinctCount("clientes_unicos", "id_cliente", display=as_integer)
UNITS_SOLD = Sum("unidades", "cantidad", result_type="bigint", display=as_integer)

# Time intelligence
SALES_YTD = over_period("ventas_ytd", TOTAL_SALES, Period.YEAR_TO_DATE)
SALES_MTD = over_period("ventas_mtd", TOTAL_SALES, Period.MONTH_TO_DATE)
SALES_QTD = over_period("ventas_qtd", TOTAL_SALES, Period.QUARTER_TO_DATE)
SALES_PREVIOUS_MONTH = over_period(
    "ventas_mes_anterior", TOTAL_SALES, Period.PREVIOUS_MONTH
)
SALES_LAST_YEAR = over_period("ventas_anio_anterior", TOTAL_SALES, Period.LAST_YEAR)
SALES_YTD_LAST_YEAR = over_period(
    "ytd_anio_anterior", TOTAL_SALES, Period.LAST_YEAR_TO_DATE
)

# Period-over-period changes
MOM_CHANGE = Formula(
    "var_mom", [TOTAL_SALES, SALES_PREVIOUS_MONTH], amount_change, display=as_currency
)
MOM_GROWTH = Formula(
    "var_mom_pct", [TOTAL_SALES, SALES_PREVIOUS_MONTH], growth, display=as_percent
)
YOY_CHANGE = Formula(
    "var_yoy", [TOTAL_SALES, SALES_LAST_YEAR], amount_change, display=as_currency
)
YOY_GROWTH = Formula(
    "var_yoy_pct", [TOTAL_SALES, SALES_LAST_YEAR], growth, display=as_percent
)
YTD_GROWTH = Formula(
    "crecimiento_ytd_pct", [SALES_YTD, SALES_YTD_LAST_YEAR], growth, display=as_percent
)

# Margins, based on each product's current cost
TOTAL_COST = Sum("costo_total", "cantidad", times="products.costo", display=as_currency)
GROSS_MARGIN = Formula(
    "margen_bruto", [TOTAL_SALES, TOTAL_COST], amount_change, display=as_currency
)
MARGIN_RATE = Formula(
    "margen_pct", [GROSS_MARGIN, TOTAL_SALES], ratio, display=as_percent
)

# Agents. The target is averaged over the agents in each group, so team sales are compared with a single target.
CALENDAR_MONTHS = DimensionAggregate(
    "meses", "calendar.anio_mes", lambda month: size(collect_set(month))
)
TARGET_SUM = DimensionAggregate(
    "target_total", "agents.target_mensual", F.sum, display=as_currency
)
TARGET_COUNT = DimensionAggregate(
    "targets", "agents.target_mensual", lambda t: null_if_zero(count(t))
)
AVERAGE_MONTHLY_SALES = Formula(
    "ventas_prom_mensual", [TOTAL_SALES, CALENDAR_MONTHS], ratio, display=as_currency
)
MONTHLY_TARGET = Formula(
    "target_mensual", [TARGET_SUM, TARGET_COUNT], ratio, display=as_currency
)
TARGET_ATTAINMENT = Formula(
    "cumplimiento",
    [TOTAL_SALES, CALENDAR_MONTHS, TARGET_SUM, TARGET_COUNT],
    _attainment,
    display=as_percent,
)
AGENT_RANK = Rank("ranking", TOTAL_SALES, "agents.nombre", display=as_integer)

# Customers
VISIBLE_ROWS = Sum(
    "filas_visibles", ROW_COUNT, status=None, result_type="bigint", display=as_integer
)
CANCELLATIONS = Sum(
    "anuladas", ROW_COUNT, status=CANCELLED, result_type="bigint", display=as_integer
)
AVERAGE_CUSTOMER_VALUE = Formula(
    "valor_promedio_cliente",
    [TOTAL_SALES, UNIQUE_CUSTOMERS],
    ratio,
    display=as_currency,
)
CANCELLATION_RATE = Formula(
    "tasa_anulacion", [CANCELLATIONS, VISIBLE_ROWS], ratio, display=as_percent
)

FOLDERS: dict[str, list[Measure]] = {
    "sales": [TOTAL_SALES, TRANSACTIONS, AVERAGE_TICKET, UNIQUE_CUSTOMERS, UNITS_SOLD],
    "time": [
        SALES_YTD,
        SALES_MTD,
        SALES_QTD,
        SALES_PREVIOUS_MONTH,
        SALES_LAST_YEAR,
        SALES_YTD_LAST_YEAR,
    ],
    "variations": [MOM_CHANGE, MOM_GROWTH, YOY_CHANGE, YOY_GROWTH, YTD_GROWTH],
    "margins": [TOTAL_COST, GROSS_MARGIN, MARGIN_RATE],
    "agents": [AVERAGE_MONTHLY_SALES, MONTHLY_TARGET, TARGET_ATTAINMENT, AGENT_RANK],
    "customers": [AVERAGE_CUSTOMER_VALUE, CANCELLATION_RATE],
}
BUILT_IN_MEASURES: dict[str, Measure] = {
    measure.name: measure for folder in FOLDERS.values() for measure in folder
}


def resolve(measure: Measure | str) -> Measure:
    """Look up a built-in measure by name, or return a `Measure` instance unchanged."""
    if isinstance(measure, Measure):
        return measure
    if measure not in BUILT_IN_MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {list(BUILT_IN_MEASURES)}"
        )
    return BUILT_IN_MEASURES[measure]
