from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starkpi import Between, evaluate, for_role, read_star
from starkpi.measures import (
    DistinctCount,
    Formula,
    Rank,
    Sum,
    cube,
    format_measures,
    over_period,
    rollup,
)
from starkpi.measures import catalog as m
from starkpi.measures.definitions import Period
from starkpi.plans.dashboard.jobs import adhoc_measure_evaluation
from starkpi.roles import ROLE_ZONES, explode_by_role
from tests.brute_force import BruteForceEvaluator
from tests.support import assert_same_rows, make_star

pytestmark = pytest.mark.side_by_side

ALL_MEASURES = list(m.BUILT_IN_MEASURES)
NON_PERIOD_MEASURES = [
    x.name for folder in ["sales", "margins", "customers"] for x in m.FOLDERS[folder]
]
BOTH_YEARS_FILTER = {"calendar.anio": [2023, 2024]}


def single(by):
    return [by]


CASES = {
    "one cell": (ALL_MEASURES, [], {}, single),
    "every kind of slicer": (
        ALL_MEASURES,
        [],
        {
            "calendar.anio_mes": Between("2023-11", "2024-06"),
            "agents.gerente": ["Gala", "Hugo"],
            "products.categoria": ["Consumibles", "Servicios", "Papelería"],
            "sales.estado": ["Anulada", "Pendiente"],
        },
        single,
    ),
    "slicers that exclude each other": (
        ALL_MEASURES,
        [],
        {"calendar.anio": [2023], "calendar.anio_mes": ["2024-01"]},
        single,
    ),
    "calendar hierarchy": (
        ALL_MEASURES,
        ["calendar.anio", "calendar.trimestre", "calendar.mes"],
        {},
        rollup,
    ),
    "scattered days": (
        ALL_MEASURES,
        ["calendar.dia_semana", "calendar.anio"],
        {"calendar.trimestre": [1, 4]},
        cube,
    ),
    "single days": (
        ALL_MEASURES,
        ["calendar.fecha"],
        {"calendar.fecha": Between(date(2024, 2, 20), date(2024, 4, 3))},
        single,
    ),
    "agent matrix": (
        ALL_MEASURES,
        ["agents.nombre", "agents.zona"],
        {"calendar.anio": [2024]},
        rollup,
    ),
    "ranked names under a name slicer": (
        ALL_MEASURES,
        ["calendar.anio", "agents.nombre"],
        {**BOTH_YEARS_FILTER, "agents.nombre": ["Ana", ""]},
        cube,
    ),
    "two dimensions": (
        ALL_MEASURES,
        ["products.categoria", "customers.segmento", "calendar.anio"],
        {},
        cube,
    ),
    "a dimension and the sales": (
        ALL_MEASURES,
        ["agents.zona", "sales.zona"],
        {"calendar.anio": [2024]},
        cube,
    ),
    "without periods": (
        NON_PERIOD_MEASURES,
        ["agents.zona", "sales.zona"],
        {"calendar.anio": [2024]},
        cube,
    ),
    "ranked names beside a dimension": (
        ALL_MEASURES,
        ["agents.nombre", "products.categoria"],
        {},
        cube,
    ),
    "ranked names beside the sales": (
        ALL_MEASURES,
        ["agents.nombre", "sales.zona", "calendar.anio"],
        {},
        single,
    ),
    "three dimensions": (
        ALL_MEASURES,
        ["customers.segmento", "agents.gerente"],
        {"products.costo": Between(1)},
        cube,
    ),
    "status as a grouping": (ALL_MEASURES, ["sales.estado", "calendar.anio"], {}, cube),
    "status grouped and sliced": (
        ALL_MEASURES,
        ["sales.estado"],
        {"sales.estado": ["Anulada", None]},
        rollup,
    ),
    "the counted column as a grouping": (
        ALL_MEASURES,
        ["sales.id_cliente"],
        {"products.costo": Between(1)},
        rollup,
    ),
    "the sale's own date": (
        ALL_MEASURES,
        ["sales.fecha", "calendar.anio"],
        BOTH_YEARS_FILTER,
        rollup,
    ),
}


def compare_with_brute_force(spark, data_dir, case):
    measures, by, filters, grouping_sets = CASES[case]
    result = evaluate(
        read_star(spark, data_dir), measures, by, filters, totals=grouping_sets(by)
    )
    assert_same_rows(
        result,
        BruteForceEvaluator(data_dir).evaluate(
            measures, by, filters, grouping_sets(by)
        ),
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(spark, awkward_dir, case):
    compare_with_brute_force(spark, awkward_dir, case)


@pytest.mark.parametrize(
    "case",
    ["two dimensions", "three dimensions", "agent matrix", "every kind of slicer"],
)
def test_matches_brute_force_without_broadcasts(spark, awkward_dir, as_if_large, case):
    compare_with_brute_force(spark, awkward_dir, case)


@pytest.mark.parametrize("case", ["status as a grouping", "status grouped and sliced"])
def test_status_grouping_matches_brute_force_without_broadcasts(
    spark, awkward_dir, as_if_large, case
):
    compare_with_brute_force(spark, awkward_dir, case)


@pytest.mark.parametrize("beside", ["products.categoria", "sales.zona"])
def test_agent_without_sales_keeps_target_and_rank_in_cross_table_grouping(
    spark, beside
):
    sales = [
        {"id_agente": agent, "id_producto": "p", "zona": "x", "monto_total": amount}
        for agent, amount in [("a", 100), ("c", -5)]
    ]
    agents = [
        {"id_agente": name, "nombre": name, "target_mensual": 7} for name in "abc"
    ]
    star = make_star(
        spark, sales, products=[{"id_producto": "p", "categoria": "x"}], agents=agents
    )
    assert_same_rows(
        evaluate(
            star,
            ["total_ventas", "target_mensual", "ranking"],
            ["agents.nombre", beside],
        ),
        [("a", "x", 100, 7.0, 1), ("b", "x", None, 7.0, 2), ("c", "x", -5, 7.0, 3)],
    )


def test_there_are_25_built_in_measures():
    assert len(m.BUILT_IN_MEASURES) == 25


def test_adhoc_job_applies_role_and_grouping(spark, awkward_dir):
    by = ["calendar.anio", "products.categoria"]
    result = adhoc_measure_evaluation(
        spark, awkward_dir, ALL_MEASURES, by, role="NOA_NEA"
    )
    assert_same_rows(
        result,
        BruteForceEvaluator(awkward_dir).evaluate(
            ALL_MEASURES, by, {"sales.zona": ["NOA", "NEA"]}, rollup(by)
        ),
    )


@pytest.mark.parametrize(
    "measures, by",
    [
        (
            ["ventas_ytd", "cumplimiento", "clientes_unicos", "ranking"],
            ["agents.nombre"],
        ),
        (NON_PERIOD_MEASURES, ["sales.estado"]),
    ],
)
def test_explode_by_role_matches_per_role_evaluation(spark, awkward_dir, measures, by):
    star = read_star(spark, awkward_dir)
    expected = [
        (role, *row)
        for role in ROLE_ZONES
        for row in evaluate(for_role(star, role), measures, by).collect()
    ]
    assert_same_rows(evaluate(explode_by_role(star), measures, by), expected)


def test_preaggregated_star_gives_the_same_values(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    summary = star.summarised("id_producto", "id_cliente", "fecha").summarised(
        "id_producto", "id_cliente"
    )
    assert_same_rows(
        evaluate(summary, NON_PERIOD_MEASURES, ["products.categoria"]),
        evaluate(star, NON_PERIOD_MEASURES, ["products.categoria"]),
    )


def test_full_february_includes_prior_year_leap_day(spark):
    sales = [
        {"fecha": "2024-02-28", "monto_total": 1},
        {"fecha": "2024-02-29", "monto_total": 10},
    ]
    star = make_star(spark, sales, years=(2024, 2025))
    measures = [m.SALES_LAST_YEAR, m.SALES_YTD_LAST_YEAR]
    assert_same_rows(
        evaluate(star, measures, filters={"calendar.anio_mes": "2025-02"}), [(11, 11)]
    )
    month_boundary_filter = {
        "calendar.fecha": Between(date(2025, 2, 28), date(2025, 3, 1))
    }
    assert_same_rows(
        evaluate(star, measures, ["calendar.fecha"], month_boundary_filter),
        [(date(2025, 2, 28), 1, 1), (date(2025, 3, 1), None, 11)],
    )


def test_user_defined_measures_compose_with_built_in_measures(spark):
    star = make_star(
        spark,
        [
            {
                "fecha": "2023-01-10",
                "id_producto": "p1",
                "cantidad": 2,
                "monto_total": 100,
            },
            {
                "fecha": "2023-02-10",
                "id_producto": "p2",
                "cantidad": 1,
                "monto_total": 300,
            },
        ],
        products=[
            {"id_producto": "p1", "costo": 60},
            {"id_producto": "p2", "costo": 80},
        ],
    )
    star = star.with_related("products", "costo", "costo")
    star = star.with_column(
        "sales",
        "perdida",
        greatest(col("cantidad") * col("costo") - col("monto_total"), lit(0)),
    )
    measures = [
        over_period("margen_ytd", m.MARGIN_RATE, Period.YEAR_TO_DATE),
        Sum("perdidas", "perdida"),
        DistinctCount("productos", "id_producto"),
        Rank("mejor_mes", m.GROSS_MARGIN, "calendar.mes"),
    ]
    result = evaluate(
        star,
        measures,
        ["calendar.mes"],
        {"calendar.anio": 2023, "calendar.mes": [1, 2]},
    )
    assert_same_rows(result, [(1, -0.2, 20, 1, 3), (2, 0.5, 0, 1, 1)])


def test_ambiguous_column_names_are_prefixed_with_table_name(spark):
    result = evaluate(
        make_star(spark, []),
        [m.TOTAL_SALES],
        ["agents.zona", "sales.zona", "agents.gerente"],
    )
    assert result.columns == ["agents_zona", "sales_zona", "gerente", "total_ventas"]


def test_unset_slicers_keep_sales_with_unmatched_dimension_keys(spark):
    star = make_star(spark, [{"id_agente": "nobody", "monto_total": 5}])
    assert_same_rows(
        evaluate(
            star, [m.TOTAL_SALES], filters={"agents.zona": [], "calendar.anio": None}
        ),
        [(5,)],
    )


def test_lenient_labels_merge_spellings(spark):
    spellings = [
        ("Cuyo", "Completada"),
        ("CUYO ", "completada"),
        ("cúyo", "COMPLETADA "),
        (" Cuyo", "Completada"),
    ]
    star = make_star(
        spark, [{"zona": zone, "estado": status} for zone, status in spellings]
    )
    assert_same_rows(
        evaluate(for_role(star, "Patagonia_Cuyo"), [m.TRANSACTIONS]), [(1,)]
    )
    assert_same_rows(
        evaluate(
            for_role(star.with_lenient_labels(), "Patagonia_Cuyo"), [m.TRANSACTIONS]
        ),
        [(3,)],
    )
    assert_same_rows(
        evaluate(star.with_lenient_labels(), [m.TRANSACTIONS], ["sales.zona"]).drop(
            "zona"
        ),
        [(3,), (1,)],
    )


@pytest.mark.parametrize("filters", [{}, {"calendar.anio_mes": "2024-01"}])
def test_calendar_with_partial_first_and_last_months(spark, filters):
    amounts = {"2023-01-05": 1, "2023-01-20": 10, "2023-03-10": 100, "2023-03-20": 1000}
    star = make_star(
        spark,
        [{"fecha": day, "monto_total": amount} for day, amount in amounts.items()],
    )
    star = star.replace(
        calendar=star.calendar.filter("fecha BETWEEN '2023-01-10' AND '2024-03-15'")
    )
    result = evaluate(
        star, [m.SALES_LAST_YEAR], ["calendar.anio_mes", "sales.zona"], filters
    )
    assert_same_rows(
        result, [("2024-01", None, 10), *([] if filters else [("2024-03", None, 100)])]
    )


def test_format_measures(spark):
    values = [
        (Decimal("1234567.50"), -12.03, 1200, "x"),
        (Decimal("-0.49"), 0.4175, None, "y"),
        (Decimal(-950), -0.0004, 1, "z"),
    ]
    formatted = format_measures(
        spark.createDataFrame(
            values,
            "total_ventas decimal(28,2), margen_pct double, ranking int, other string",
        )
    )
    assert_same_rows(
        formatted,
        [
            ("$ 1.234.568", "-1.203,0%", "1.200", "x"),
            ("$ 0", "41,8%", None, "y"),
            ("-$ 950", "0,0%", "1", "z"),
        ],
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({"measures": []}, "at least one"),
        ({"measures": ["ventas"]}, "unknown measure"),
        ({"measures": ["unidades"], "by": ["agents.edad"]}, "unknown column"),
        ({"measures": ["unidades"], "filters": {"zona": "AMBA"}}, "unknown table"),
        ({"measures": ["unidades"], "totals": [["agents.zona"]]}, "subsets"),
        (
            {
                "measures": [
                    m.AVERAGE_TICKET,
                    Formula("total_ventas", [m.UNITS_SOLD], F.abs),
                ]
            },
            "two different",
        ),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(spark, arguments, message):
    with pytest.raises(ValueError, match=message):
        evaluate(make_star(spark, []), **arguments)


def test_over_period_rejects_non_additive_distinct_count():
    with pytest.raises(ValueError, match="does not add up"):
        over_period("clientes_ytd", m.UNIQUE_CUSTOMERS, Period.YEAR_TO_DATE)
