"""Test the data quality checks on rows containing exactly the defects they should detect."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starkpi import read_star
from starkpi.plans.dashboard.access import audit_grants
from starkpi.plans.quality.customers import find_duplicate_customers
from starkpi.plans.quality.profile import profile_columns
from starkpi.plans.quality.volumes import detect_volume_anomalies
from starkpi.schema import CUSTOMERS, ROLE_GRANTS, STAR_TABLES
from tests.support import assert_same_rows, frame, make_star


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_column_profile(request, spark, tables):
    star = read_star(spark, request.getfixturevalue(tables))
    expected = []
    for name, table in STAR_TABLES.items():
        rows = star.table(name).collect()
        for column, dtype in table.declared.items():
            values = [row[column] for row in rows if row[column] is not None]
            min_max, string_stats = [None] * 2, [None] * 3
            if width := table.widths.get(column):
                too_long = sum(len(v) > width for v in values)
                padded = sum(v != v.strip(" ") for v in values)
                string_stats = [max(map(len, values), default=None), too_long, padded]
            elif values:
                min_max = [str(min(values)), str(max(values))]
            expected.append(
                (
                    table.name,
                    column,
                    dtype,
                    len(rows),
                    len(rows) - len(values),
                    *min_max,
                    *string_stats,
                )
            )
    assert_same_rows(profile_columns(star), expected)


def test_duplicate_customers_use_oldest_account_as_primary(spark, as_if_large):
    # The names are synthetic test data.
    accounts = [
        ("c1", "Peña SA", "Río Sur", None),
        ("c2", " PENA sa ", "Río sur", "2021-05-01"),
        ("c3", "Peña SA", "Río Sur", "2021-05-01"),
        ("c4", "Peña  SA", "Río Sur", None),
        ("c5", "Peña", "SA Río Sur", None),
        ("c6", "Peña SA", None, None),
        ("c7", "Peña SA", None, None),
    ]
    columns = ["id_cliente", "nombre", "ciudad", "fecha_alta"]
    result = find_duplicate_customers(
        frame(spark, CUSTOMERS, [dict(zip(columns, account)) for account in accounts])
    )
    assert_same_rows(
        result.select("id_cliente", "id_principal", "cuentas"),
        [(c, "c2", 3) for c in ["c1", "c2", "c3"]],
    )


@pytest.mark.parametrize("weeks", [4, 7])
def test_volume_drops_and_spikes_are_flagged_without_shifting_baseline(spark, weeks):
    mondays = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(11)]
    counts = [40] * 8 + [0, 80, 45]
    star = make_star(
        spark,
        [
            {"zona": "Cuyo", "fecha": day}
            for day, n in zip(mondays, counts)
            for _ in range(n)
        ],
    )
    star = star.replace(calendar=star.calendar.filter(f"fecha <= '{mondays[-1]}'"))
    assert_same_rows(
        detect_volume_anomalies(star, weeks),
        [
            ("Cuyo", mondays[8], 0, 40.0, "falta"),
            ("Cuyo", mondays[9], 80, 40.0, "exceso"),
        ],
    )


def test_grant_audit_uses_custom_rules(spark):
    rules = {"Norte": ["NOA", "NEA"], "Noroeste": ["NOA"], "Salta": ["NOA"]}
    # The users are synthetic test data.
    user_roles = [
        ("a", "Norte"),
        ("A ", "Noroeste"),
        ("b", "Noroeste"),
        ("b", "Salta"),
        ("b", "Salta"),
        ("c", "AMBA"),
    ]
    grants = frame(
        spark,
        ROLE_GRANTS,
        [{"usuario": user, "rol": role} for user, role in user_roles],
    )
    assert_same_rows(
        audit_grants(grants, rules),
        [
            ("a", "Noroeste", 1, "redundante"),
            ("b", "Salta", 2, "repetido"),
            ("c", "AMBA", 1, "desconocido"),
        ],
    )
