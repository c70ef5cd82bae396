"""Tests for agent zone history, return matching and demand classification against hand-computed results."""

from __future__ import annotations

from datetime import date

from starkpi.plans.agents.zones import build_zone_history
from starkpi.plans.products.demand import classify_demand
from starkpi.plans.products.returns import match_returns
from tests.support import assert_same_rows, make_star


def test_minority_zone_sales_and_inactive_months_do_not_start_new_zone_period(spark):
    zones_by_month = {
        1: ["NOA"],
        2: ["NOA", "Cuyo", "NOA"],
        5: ["NOA"],
        6: ["NEA", "NEA", None],
        7: ["NOA"],
    }
    sales = [
        {"id_agente": "a", "fecha": date(2023, month, 9), "zona": zone}
        for month, zones in zones_by_month.items()
        for zone in zones
    ]
    assert_same_rows(
        build_zone_history(
            make_star(spark, sales, agents=[{"id_agente": "a", "zona": "NEA"}])
        ),
        [
            ("a", 1, "NOA", "2023-01", "2023-05", 4, False, False),
            ("a", 2, "NEA", "2023-06", "2023-06", 2, False, False),
            ("a", 3, "NOA", "2023-07", "2023-07", 1, True, True),
        ],
    )


def test_returns_match_only_purchases_on_or_before_return_date(spark):
    transactions = [(1, -1), (5, 4), (5, -2), (9, -2), (20, 10)]
    sales = [
        {
            "id_cliente": "c",
            "id_producto": "p",
            "fecha": date(2023, 3, day),
            "cantidad": quantity,
            "monto_total": 10 * quantity,
        }
        for day, quantity in transactions
    ]
    null_key_returns = [
        {**sales[2], column: None} for column in ("id_cliente", "id_producto", "fecha")
    ]
    assert_same_rows(
        match_returns(make_star(spark, [*sales, sales[3], *null_key_returns])).drop(
            "id_cliente", "id_producto", "fecha"
        ),
        [
            ("s1", 1, 10, None, -1, None, True, "sin_compra"),
            ("s3", 2, 20, date(2023, 3, 5), 1, 0, False, None),
            ("s4", 2, 20, date(2023, 3, 5), -3, 4, True, "excede_compras"),
            ("s6", 2, 20, date(2023, 3, 5), -3, 4, True, "excede_compras"),
            ("s7", 2, 20, None, None, None, True, "sin_cliente"),
            ("s8", 2, 20, None, None, None, True, "sin_producto"),
            ("s9", 2, 20, None, None, None, True, "sin_fecha"),
        ],
    )


def test_demand_at_xyz_threshold_falls_in_more_variable_class(spark):
    monthly_units = {"steady": [2] * 12, "half": [1, 3] * 6, "whole": [2] * 6}
    revenue = {"steady": 80, "half": 15, "whole": 10}
    sales = [
        {
            "id_producto": product,
            "fecha": date(2023, month, 1),
            "cantidad": quantity,
            "monto_total": revenue[product],
        }
        for product, quantities in monthly_units.items()
        for month, quantity in enumerate(quantities, 1)
    ]
    star = make_star(
        spark,
        sales,
        products=[{"id_producto": product} for product in monthly_units],
        years=(2023, 2023),
    )
    assert_same_rows(
        classify_demand(star).select(
            "id_producto", "clase", "variacion", "regularidad"
        ),
        [("steady", "A", 0.0, "X"), ("half", "B", 0.5, "Y"), ("whole", "C", 1.0, "Z")],
    )
