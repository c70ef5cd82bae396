"""Test measures and reports against hand-calculated results for eight sales."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from starkpi import evaluate, for_role, for_user
from starkpi.plans.dashboard import pages
from starkpi.plans.reports import cohorts, rankings, rfm, trends
from starkpi.schema import ROLE_GRANTS
from tests.support import assert_same_rows, frame, make_star

SALE_COLUMNS = [
    "fecha",
    "id_cliente",
    "id_producto",
    "id_agente",
    "zona",
    "cantidad",
    "monto_total",
    "estado",
]
SALES = [
    ("2023-01-31", "c1", "p1", "a1", "AMBA", 1, "100.00", "Completada"),
    ("2023-02-28", "c1", "p2", "a1", "AMBA", 5, "50.50", "Completada"),
    ("2023-02-28", "c2", "p1", "a2", "AMBA", 2, "200.00", "Completada"),
    ("2023-04-03", "c1", "p1", "a3", "NOA", 1, "100.00", "Completada"),
    ("2023-04-03", "c3", "p2", "a2", "AMBA", 1, "10.00", "Anulada"),
    ("2024-01-15", "c2", "p1", "a1", "AMBA", 2, "199.50", "Completada"),
    ("2024-02-29", "c4", "p1", "a2", "AMBA", 1, "150.00", "Completada"),
    ("2024-02-29", "c1", "p2", "a3", "NOA", 2, "20.00", "Anulada"),
]
AGENTS = [
    ("a1", "AMBA", 100),
    ("a2", "AMBA", 200),
    ("a3", "NOA", 0),
    ("a4", "Cuyo", 100),
]


@pytest.fixture(scope="module")
def star(spark):
    return make_star(
        spark,
        [dict(zip(SALE_COLUMNS, sale)) for sale in SALES],
        customers=[{"id_cliente": f"c{n}"} for n in range(1, 6)],
        products=[
            {"id_producto": "p1", "categoria": "Tecnología", "costo": 60},
            {"id_producto": "p2", "categoria": "Consumibles", "costo": 5},
        ],
        agents=[
            {"id_agente": key, "nombre": key, "zona": zone, "target_mensual": target}
            for key, zone, target in AGENTS
        ],
    )


def test_ungrouped_measures(star):
    expected = {
        "total_ventas": 800,
        "transacciones": 6,
        "clientes_unicos": 3,
        "unidades": 12,
        "costo_total": 445,
        "margen_bruto": 355,
        "margen_pct": 0.44375,
        "ventas_prom_mensual": 800 / 24,
        "target_mensual": 100.0,
        "tasa_anulacion": 0.25,
    }
    assert_same_rows(evaluate(star, list(expected)), [expected.values()])


def test_monthly_report_compares_rows_not_calendar_months(star):
    months = trends.monthly_sales(star).collect()
    assert [month.ventas_total for month in months] == [100, 251, 100, 200, 150]
    assert [month.variacion_mom_pct for month in months] == [
        None,
        D("150.50"),
        D("-60.08"),
        D("99.50"),
        D("-24.81"),
    ]
    assert {month.variacion_yoy_pct for month in months} == {None}


def test_measures_compare_calendar_months(star):
    filters = {"calendar.anio_mes": ["2023-03", "2023-04", "2024-01"]}
    assert_same_rows(
        evaluate(
            star,
            ["var_mom", "var_mom_pct", "var_yoy_pct"],
            ["calendar.anio_mes"],
            filters,
        ),
        [
            ("2023-03", D("-250.50"), -1.0, None),
            ("2023-04", 100, None, None),
            ("2024-01", D("199.50"), None, 0.995),
        ],
    )


def test_agent_ranking(star):
    columns = [
        "agente",
        "ventas_total",
        "ventas_prom_mensual",
        "cumplimiento_pct",
        "ranking_general",
        "ranking_cumplimiento",
    ]
    assert [
        tuple(row) for row in rankings.agent_ranking(star).select(columns).collect()
    ] == [
        ("a1", 350, 117, D("117.0"), 1, 1),
        ("a2", 350, 175, D("87.5"), 1, 2),
        ("a3", 100, 100, None, 3, 3),
    ]


def test_rank_measure_includes_agents_without_sales(star):
    assert_same_rows(
        evaluate(star, ["ranking"], ["agents.nombre"]),
        [("a1", 1), ("a2", 1), ("a3", 2), ("a4", 3)],
    )


def test_top_products(star):
    top = rankings.top_products(star).select(
        "id_producto", "ingresos_total", "unidades", "margen_pct", "share_total_pct"
    )
    assert_same_rows(
        top,
        [("p1", 750, 7, D("44.0"), D("93.69")), ("p2", 51, 5, D("50.5"), D("6.31"))],
    )


def test_rfm(star):
    columns = [
        "id_cliente",
        "q_recencia",
        "q_frecuencia",
        "q_valor",
        "segmento_rfm",
        "dias_sin_comprar",
    ]
    assert_same_rows(
        rfm.compute_rfm_scores(star).select(columns),
        [
            ("c1", 3, 1, 2, "Potenciales", 332),
            ("c2", 2, 2, 1, "Leales de Alto Valor", 45),
            ("c4", 1, 3, 3, "Nuevos Prometedores", 0),
        ],
    )
    assert [row.share_revenue_pct for row in rfm.rfm_segments(star).collect()] == [
        D("49.94"),
        D("31.34"),
        D("18.73"),
    ]


def test_rfm_as_of_an_earlier_date(star):
    scores = rfm.compute_rfm_scores(star, as_of=date(2023, 3, 31))
    assert_same_rows(
        scores.select("id_cliente", "frecuencia", "dias_sin_comprar"),
        [("c1", 2, 31), ("c2", 1, 31)],
    )


def test_ytd_comparison(star):
    growth = trends.ytd_comparison(star).select(
        "mes", "crecimiento_mes_pct", "crecimiento_ytd_pct"
    )
    assert_same_rows(
        growth, [(1, D("99.50"), D("99.50")), (2, D("-40.12"), D("-0.29"))]
    )


def test_cohort_months_are_relative_to_first_purchase_date(star):
    retention = cohorts.cohort_retention(star).select(
        "cohorte", "mes", "tasa_retencion_pct"
    )
    assert_same_rows(
        retention,
        [
            ("2023-01", 0, 100),
            ("2023-01", 2, 100),
            ("2023-02", 0, 100),
            ("2023-02", 10, 100),
        ],
    )


@pytest.mark.parametrize(
    "role, revenue",
    [
        ("AMBA", 700),
        ("NOA_NEA", 100),
        ("Centro", None),
        ("Patagonia_Cuyo", None),
        ("Gerencia_General", 800),
    ],
)
def test_roles_restrict_sales_but_not_targets(star, role, revenue):
    assert_same_rows(
        evaluate(for_role(star, role), ["total_ventas", "target_mensual"]),
        [(revenue, 100.0)],
    )


def test_unknown_role_is_rejected(star):
    with pytest.raises(ValueError, match="unknown role"):
        for_role(star, "amba")


@pytest.mark.parametrize(
    "user, sales",
    [
        ("ANA@example.invalid", 8),
        ("beto@example.invalid", 2),
        ("eva@example.invalid", 0),
    ],
)
def test_for_user_returns_authorized_sales_without_duplicates(spark, star, user, sales):
    # The email addresses are synthetic test data.
    grants = [
        ("ana", "AMBA"),
        ("Ana", "Gerencia_General"),
        ("beto", "NOA_NEA"),
        (" beto", "NOA_NEA"),
        ("eva", "Litoral"),
    ]
    table = frame(
        spark,
        ROLE_GRANTS,
        [{"usuario": f"{name}@example.invalid", "rol": role} for name, role in grants],
    )
    assert for_user(star, table, user).sales.count() == sales


def test_pages_apply_slicer_filters(star):
    assert_same_rows(
        pages.sales_trend(
            star, {"calendar.anio": 2024, "products.categoria": "Consumibles"}
        ),
        [("2024-02", None, D("50.50"))],
    )
    assert_same_rows(
        pages.agent_sales_vs_target(star, {"agents.zona": "AMBA"}),
        [("a1", 350, 150.0), ("a2", 350, 150.0)],
    )


def test_attainment_bands_are_exact_at_boundaries(spark):
    amounts = {
        "under": "1920.95",
        "at_red": "1920.96",
        "at_goal": "2401.20",
        "over": "2401.21",
    }
    star = make_star(
        spark,
        [
            {"id_agente": name, "monto_total": amount}
            for name, amount in amounts.items()
        ],
        agents=[
            {"id_agente": name, "nombre": name, "target_mensual": "100.05"}
            for name in amounts
        ],
    )
    bands = (
        pages.agent_scorecard(star).filter("nivel = 'nombre'").select("nombre", "banda")
    )
    assert_same_rows(
        bands,
        [
            ("under", "rojo"),
            ("at_red", "medio"),
            ("at_goal", "medio"),
            ("over", "verde"),
        ],
    )
