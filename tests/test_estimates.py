"""Tests for approximate and iterative algorithms against exact reference results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starkpi.plans.agents.jobs import target_allocation_by_category
from starkpi.plans.customers.jobs import approx_rfm_quartiles, approx_unique_customers
from starkpi.plans.products.jobs import approx_ticket_percentiles
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_within_tolerance(spark, data_dir):
    _, exact_rows = run_duckdb_sql(
        data_dir,
        """
        SELECT CASE grouping(m, y, zona) WHEN 2 THEN 'mes_zona' WHEN 3 THEN 'mes' WHEN 5 THEN 'anio'
                    WHEN 6 THEN 'zona' ELSE 'total' END,
               coalesce(m, y), zona, count(*), count(DISTINCT id_cliente)
        FROM (SELECT *, strftime(fecha, '%Y-%m') AS m, strftime(fecha, '%Y') AS y FROM fact_ventas)
        WHERE estado = 'Completada' AND fecha IS NOT NULL AND id_cliente IS NOT NULL
        GROUP BY GROUPING SETS ((m, zona), (m), (y), (zona), ()) HAVING count(*) > 0
        """,
    )
    estimates = approx_unique_customers(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in estimates], [row[:4] for row in exact_rows])
    exact_counts = {row[:3]: row[4] for row in exact_rows}
    assert all(
        abs(row[4] - exact_counts[row[:3]]) <= max(2, 0.05 * exact_counts[row[:3]])
        for row in estimates
    )


def test_approx_ticket_percentiles_within_rank_tolerance(spark, data_dir):
    _, exact_rows = run_duckdb_sql(
        data_dir,
        """
        SELECT categoria, segmento, list(monto_total ORDER BY monto_total)
        FROM fact_ventas LEFT JOIN dim_producto USING (id_producto) LEFT JOIN dim_cliente USING (id_cliente)
        WHERE estado = 'Completada' AND monto_total IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row for row in approx_ticket_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for category, segment, amounts in exact_rows:
        row, n = estimates[category, segment], len(amounts)
        assert (row.transacciones, row.minimo, row.maximo) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_approx_rfm_quartiles_within_rank_tolerance(spark, data_dir):
    _, exact_rows = run_duckdb_sql(
        data_dir,
        """
        SELECT id_cliente, max(fecha), count(*), sum(monto_total)
        FROM fact_ventas SEMI JOIN dim_cliente USING (id_cliente)
        WHERE estado = 'Completada' AND fecha IS NOT NULL AND monto_total IS NOT NULL GROUP BY ALL
        """,
    )
    scored_rows = approx_rfm_quartiles(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in scored_rows], exact_rows)
    n = len(scored_rows)
    tolerance = 0.01 * len(scored_rows) + 1
    for column_index in (1, 2, 3):
        values = sorted(row[column_index] for row in scored_rows)
        value_scores = sorted(
            {(row[column_index], row[column_index + 3]) for row in scored_rows}
        )
        assert len(value_scores) == len(set(values))
        assert all(
            lower[1] >= higher[1]
            for lower, higher in zip(value_scores, value_scores[1:])
        )
        for value, score in value_scores:
            min_rank = n - bisect_right(values, value) + 1
            max_rank = n - bisect_left(values, value)
            assert (
                max_rank >= (score - 1) * n / 4 - tolerance
                and min_rank <= score * n / 4 + tolerance
            )


def test_target_allocation_matches_reference_proportional_fitting(spark, data_dir):
    _, cells = run_duckdb_sql(
        data_dir,
        """
        SELECT id_agente, categoria, sum(monto_total) AS ventas, 12 * target_mensual
        FROM fact_ventas JOIN dim_agente USING (id_agente) JOIN dim_producto USING (id_producto)
        WHERE estado = 'Completada' AND target_mensual > 0 AND categoria IS NOT NULL
        GROUP BY ALL HAVING ventas > 0
        """,
    )
    allocations = [float(cell[2]) for cell in cells]

    def compute_marginals(axis: int) -> Counter:
        totals = Counter()
        for cell, value in zip(cells, allocations):
            totals[cell[axis]] += value
        return totals

    agent_targets = {cell[0]: float(cell[3]) for cell in cells}
    category_targets = {
        name: sum(agent_targets.values()) * revenue / sum(allocations)
        for name, revenue in compute_marginals(1).items()
    }
    for axis, targets in [(1, category_targets), (0, agent_targets)] * 20:
        marginals = compute_marginals(axis)
        allocations = [
            value * targets[cell[axis]] / marginals[cell[axis]]
            for cell, value in zip(cells, allocations)
        ]
    assert_same_rows(
        target_allocation_by_category(spark, data_dir),
        [(*c[:3], v) for c, v in zip(cells, allocations)],
    )
