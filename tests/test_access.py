"""Tests for row-level security and saved views against hand-computed results. Email addresses are fictitious."""

from __future__ import annotations

import pytest

from starkpi import evaluate, for_user, read_star
from starkpi.plans.dashboard import jobs
from starkpi.plans.dashboard.access import audit_grants, compute_user_visible_kpis
from starkpi.plans.dashboard.saved_views import (
    compute_saved_view_kpis,
    compute_sliced_period_measures,
)
from starkpi.plans.dashboard.user_pages import PAGES, build_page_for_users
from starkpi.schema import CANCELLED, ROLE_GRANTS, SAVED_VIEWS
from tests import awkward_tables
from tests.support import assert_same_rows, frame, make_star

pytestmark = pytest.mark.side_by_side

SALES = [
    {"zona": "AMBA", "id_cliente": "c", "monto_total": 100},
    {"zona": "NOA", "id_cliente": "c", "monto_total": 20},
    {"zona": "NEA", "id_cliente": "stranger", "monto_total": 7, "estado": CANCELLED},
    {"zona": None, "id_cliente": None, "monto_total": 3},
]
GRANTS = [
    ("ANA@x.invalid ", "AMBA"),
    ("ana@x.invalid", "NOA_NEA"),
    ("bo@x.invalid", "amba"),
]


def make_grants_df(spark, grants):
    return frame(
        spark, ROLE_GRANTS, [{"usuario": user, "rol": role} for user, role in grants]
    )


def test_user_kpis_combine_roles_without_double_counting(spark):
    grants = [*GRANTS, ("cy@x.invalid", "Gerencia_General"), ("cy@x.invalid", "AMBA")]
    assert_same_rows(
        compute_user_visible_kpis(
            make_star(spark, SALES), make_grants_df(spark, grants)
        ),
        [
            ("ana@x.invalid", 2, 3, 120, 1),
            ("bo@x.invalid", 0, 0, None, None),
            ("cy@x.invalid", 2, 4, 123, 2),
        ],
    )


def test_user_kpis_and_grant_audit_support_200_roles(spark):
    role_zones = {f"r{n}": [f"z{n}"] for n in range(199)} | {"wide": ["z0", "z198"]}
    star = make_star(
        spark,
        [
            {"zona": f"z{n}", "id_cliente": f"c{n % 2}", "monto_total": n}
            for n in range(199)
        ],
    )
    grants_df = make_grants_df(
        spark,
        [
            ("u", "r198"),
            ("u", "wide"),
            *[("v", role) for role in list(role_zones)[:199]],
        ],
    )
    assert_same_rows(
        compute_user_visible_kpis(star, grants_df, role_zones),
        [("u", 2, 2, 198, 1), ("v", 199, 199, 198 * 199 // 2, 2)],
    )
    assert_same_rows(
        audit_grants(grants_df, role_zones), [("u", "r198", 1, "redundante")]
    )


def test_customer_page_applies_row_level_security_per_user(spark):
    star = make_star(
        spark,
        SALES,
        customers=[{"id_cliente": "c", "segmento": "B2B", "region": "Cuyo"}],
    )
    completed_kpis = (120, 1, 60.0, 120.0, None)
    cancelled_kpis = (None, None, None, None, 1.0)
    null_values = (None,) * 7
    assert_same_rows(
        build_page_for_users(
            star,
            make_grants_df(spark, GRANTS),
            users=["Ana@x.invalid", "bo@x.invalid", "new@x.invalid"],
        ),
        [
            ("ana@x.invalid", "total", None, None, 120, 1, 60.0, 120.0, 1 / 3),
            ("ana@x.invalid", "segmento", "B2B", None, *completed_kpis),
            ("ana@x.invalid", "region", None, "Cuyo", *completed_kpis),
            ("ana@x.invalid", "detalle", "B2B", "Cuyo", *completed_kpis),
            *[
                ("ana@x.invalid", level, None, None, *cancelled_kpis)
                for level in ("segmento", "region", "detalle")
            ],
            ("bo@x.invalid", "total", *null_values),
            ("new@x.invalid", "total", *null_values),
        ],
    )


@pytest.mark.parametrize("page", sorted(PAGES.keys() - {"customers"}))
def test_multi_user_pages_match_single_user_evaluation(spark, awkward_dir, page):
    star = read_star(spark, awkward_dir)
    grants_df = make_grants_df(spark, GRANTS)
    levels = [[], *PAGES[page].levels.values()]
    group_columns = list(dict.fromkeys(column for level in levels for column in level))
    expected_df = evaluate(
        for_user(star, grants_df, "ana@x.invalid"),
        PAGES[page].measures,
        group_columns,
        totals=levels,
    )
    actual_df = (
        build_page_for_users(star, grants_df, page)
        .filter("usuario = 'ana@x.invalid'")
        .drop("usuario", "nivel")
    )
    measure_names = [measure.name for measure in PAGES[page].measures]
    assert_same_rows(
        actual_df.dropna(how="all", subset=measure_names),
        expected_df.drop("agrupacion"),
    )


def test_customer_kpis_job_applies_user_grants(spark, tmp_path):
    sales = [
        {"id_venta": str(n), "estado": "Completada", **sale}
        for n, sale in enumerate(SALES)
    ]
    grants = [{"usuario": user, "rol": role} for user, role in GRANTS]
    data_dir = awkward_tables.write(
        tmp_path, {"fact_ventas": sales, "usuarios_rol": grants}
    )
    assert_same_rows(
        jobs.customer_kpis(spark, data_dir, user="ana@x.invalid"), [(1, 120.0, 1 / 3)]
    )
    assert_same_rows(
        jobs.customer_kpis(spark, data_dir, user="bo@x.invalid"), [(None, None, None)]
    )


def test_saved_views_apply_role_and_slicers_but_keep_targets(spark):
    sales = [
        {"fecha": "2024-01-05", "zona": "AMBA", "id_agente": "a", "monto_total": 300},
        {"fecha": "2024-02-05", "zona": "AMBA", "id_agente": "b", "monto_total": 60},
        {
            "fecha": "2024-02-05",
            "zona": "Cuyo",
            "id_agente": "a",
            "monto_total": 120,
            "id_cliente": "c",
        },
    ]
    agents = [
        {"id_agente": "a", "gerente": "g", "target_mensual": 50},
        {"id_agente": "b", "target_mensual": 150},
    ]
    views = [
        {
            "id_vista": 1,
            "rol": "AMBA",
            "anios": [2024],
            "trimestres": ["Q1"],
            "gerentes": ["g"],
        },
        {"id_vista": 2, "rol": "Gerencia_General", "zonas": []},
        {"id_vista": 3},
    ]
    assert_same_rows(
        compute_saved_view_kpis(
            make_star(spark, sales, agents=agents), frame(spark, SAVED_VIEWS, views)
        ),
        [
            (1, 300, 1, 100.0, 50.0, 2.0),
            (2, 480, 2, 20.0, 100.0, 0.2),
            (3, None, None, None, 100.0, None),
        ],
    )


def test_period_measures_include_months_outside_slicer_range(spark):
    amounts = {
        "2023-01-09": 5,
        "2023-05-31": 20,
        "2024-01-09": 1,
        "2024-04-09": 10,
        "2024-05-09": 40,
        "2025-01-01": 9,
    }
    star = make_star(
        spark,
        [{"fecha": day, "monto_total": amount} for day, amount in amounts.items()],
    )
    views = [
        {
            "id_vista": 1,
            "rol": "Gerencia_General",
            "anios": [2024],
            "trimestres": ["Q2"],
            "mes_desde": "2024-05",
        },
        {"id_vista": 2, "rol": "Gerencia_General", "anios": [1999]},
    ]
    assert_same_rows(
        compute_sliced_period_measures(star, frame(spark, SAVED_VIEWS, views)),
        [
            (1, "2024-05", 40, 40, 50, 51, 10, 20, 25, 3.0, 1.0, 1.04),
            (1, "2024-06", None, None, 50, 51, 40, None, 25, -1.0, None, 1.04),
            (1, None, 40, None, 50, 51, 10, 20, 25, 3.0, 1.0, 1.04),
            (2, *[None] * 11),
        ],
    )
