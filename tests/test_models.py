"""Model tests covering accuracy on held-out sales, data leakage and edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starkpi import read_star
from starkpi.plans.models import (
    cancellations,
    churn,
    clusters,
    forecast,
    jobs,
    recommendations,
)
from tests.support import assert_same_rows, run_duckdb_sql, make_star


@pytest.fixture(params=["sf0.1", "sf0.01", "awkward_dir", "empty_dir"])
def tables(request, data_root) -> tuple[str, bool]:
    """Return a data directory and whether it has enough signal to check model quality."""
    if request.param.startswith("sf"):
        return str(data_root / request.param), True
    return request.getfixturevalue(request.param), False


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def leading_column_tuples(pdf: pd.DataFrame, num_columns: int) -> list[tuple]:
    return list(pdf.iloc[:, :num_columns].itertuples(index=False))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_churn(spark, tables):
    data_dir, has_signal = tables
    scored = to_pandas(jobs.customer_churn_risk(spark, data_dir))
    _, expected = run_duckdb_sql(
        data_dir,
        """
        SELECT id_cliente, count(*) FILTER (ago >= 0) AS sales, min(ago) FILTER (ago >= 0),
               NOT bool_or(ago BETWEEN -90 AND -1)
        FROM (SELECT *, DATE '2024-09-30' - fecha AS ago FROM fact_ventas) SEMI JOIN dim_cliente USING (id_cliente)
        WHERE estado = 'Completada' GROUP BY ALL HAVING sales > 0
        """,
    )
    assert_same_rows(leading_column_tuples(scored, 4), expected)
    assert scored.prob_abandono.between(0, 1).all()
    if has_signal:
        assert roc_auc(scored.abandono, scored.prob_abandono) >= 0.8
        assert abs(scored.prob_abandono.mean() - scored.abandono.mean()) <= 0.15


def test_cancellations(spark, tables):
    data_dir, has_signal = tables
    scored = to_pandas(jobs.sale_cancellation_risk(spark, data_dir))
    _, expected = run_duckdb_sql(
        data_dir,
        """
        SELECT id_venta, estado = 'Anulada' FROM fact_ventas
        WHERE estado IN ('Completada', 'Anulada') AND fecha >= '2024-07-01'
        """,
    )
    assert_same_rows(leading_column_tuples(scored, 2), expected)
    assert scored.prob_anulacion.between(0, 1).all()
    if has_signal:
        assert roc_auc(scored.anulada, scored.prob_anulacion) >= 0.65
        assert abs(scored.prob_anulacion.mean() - scored.anulada.mean()) <= 0.01


def test_clusters(spark, tables):
    data_dir, has_signal = tables
    clustered = to_pandas(jobs.customer_value_clusters(spark, data_dir))
    _, expected = run_duckdb_sql(
        data_dir,
        """
        SELECT id_cliente, max(max(fecha)) OVER () - max(fecha), count(*), sum(monto_total) AS worth FROM fact_ventas
        WHERE estado = 'Completada' AND fecha IS NOT NULL AND id_cliente IS NOT NULL
        GROUP BY id_cliente QUALIFY worth > 0
        """,
    )
    assert_same_rows(leading_column_tuples(clustered, 4), expected)
    if clustered.empty:
        return
    total_value = clustered.valor_total.astype(float)
    mean_value = total_value.groupby(clustered.grupo).mean()
    assert (
        list(mean_value.index) == [1, 2, 3, 4, 5, 6]
        and mean_value.is_monotonic_decreasing
    )

    features = pd.concat(
        [clustered.dias_sin_comprar, np.log(clustered.frecuencia), np.log(total_value)],
        axis=1,
    )
    features = (features - features.mean()) / features.std()
    squared_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(clustered.grupo).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == clustered.grupo).mean() >= 0.98
    if has_signal:
        assert (
            squared_distances[clustered.index, clustered.grupo - 1].sum()
            <= 0.25 * (features.to_numpy() ** 2).sum()
        )


@pytest.mark.parametrize(
    "amounts, groups",
    [
        ([5, 5], [1, 1]),
        ([5, 9, 5, 7], [3, 1, 3, 2]),
        ([1] * 300 + [2, 3, 4, 5, 6], [6] * 300 + [5, 4, 3, 2, 1]),
    ],
)
def test_clusters_with_few_distinct_feature_vectors(spark, amounts, groups):
    sales = [
        {"id_cliente": f"c{n:03d}", "fecha": "2023-01-01", "monto_total": amount}
        for n, amount in enumerate(amounts)
    ]
    assert [
        row.grupo
        for row in clusters.cluster_customers_by_value(make_star(spark, sales))
        .orderBy("id_cliente")
        .collect()
    ] == groups


def test_forecast(spark, tables):
    data_dir, _ = tables
    forecasts = to_pandas(jobs.daily_sales_forecast(spark, data_dir))
    _, expected = run_duckdb_sql(
        data_dir,
        """
        WITH sales AS (FROM fact_ventas SEMI JOIN dim_calendario USING (fecha) WHERE estado = 'Completada'),
             zones AS (SELECT DISTINCT zona FROM sales WHERE fecha < '2024-10-01' AND zona IS NOT NULL)
        SELECT zona, fecha, count(id_venta) AS n,
               avg(n) FILTER (fecha < '2024-10-01') OVER (PARTITION BY zona, isodow(fecha))
        FROM (SELECT zona, unnest((SELECT list(fecha) FROM dim_calendario)) AS fecha FROM zones)
        LEFT JOIN sales USING (zona, fecha) GROUP BY zona, fecha QUALIFY fecha >= '2024-10-01'
        """,
    )
    assert_same_rows(leading_column_tuples(forecasts, 4), expected)
    assert forecasts.pronostico.between(0, 1e12).all()
    if data_dir.endswith("sf0.1"):
        assert (forecasts.pronostico - forecasts.transacciones).abs().sum() <= 0.7 * (
            forecasts.base - forecasts.transacciones
        ).abs().sum()


def test_recommendations(spark, tables):
    data_dir, _ = tables
    _, purchases = run_duckdb_sql(
        data_dir,
        """
        SELECT DISTINCT id_cliente, id_producto, fecha < '2024-10-01' FROM fact_ventas
        WHERE estado = 'Completada' AND fecha IS NOT NULL AND id_cliente IS NOT NULL AND id_producto IS NOT NULL
        """,
    )
    history = defaultdict(set)
    holdout = {
        (customer, product) for customer, product, is_train in purchases if not is_train
    }
    for customer, product, is_train in purchases:
        if is_train:
            history[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )

    recs_by_customer = defaultdict(list)
    for rec in sorted(jobs.product_recommendations(spark, data_dir).collect()):
        recs_by_customer[rec.id_cliente].append(rec)
        assert rec.id_producto in buyer_counts and rec.id_producto not in history.get(
            rec.id_cliente, buyer_counts
        )
        assert rec.acierto == ((rec.id_cliente, rec.id_producto) in holdout)
    for customer, products in history.items():
        recs = recs_by_customer[customer]
        assert [rec.posicion for rec in recs] == list(
            range(1, min(5, len(buyer_counts) - len(products)) + 1)
        )
        assert len({rec.id_producto for rec in recs}) == len(recs)
        assert all(
            first.puntaje >= second.puntaje for first, second in zip(recs, recs[1:])
        )

    if data_dir.endswith("sf0.1"):
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = [
            (c, p)
            for c, purchased in history.items()
            for p in [p for p in popular[: len(purchased) + 5] if p not in purchased][
                :5
            ]
        ]
        assert sum(
            rec.acierto for recs in recs_by_customer.values() for rec in recs
        ) > len(holdout.intersection(baseline))


@pytest.mark.parametrize(
    "model, first_hidden_day, outcome",
    [
        (churn.churn_risk, date(2024, 10, 1), "abandono"),
        (forecast.forecast_transactions, date(2024, 10, 1), "transacciones"),
        (recommendations.recommend, date(2024, 10, 1), "acierto"),
        (cancellations.cancellation_risk, date(2024, 7, 1), "anulada"),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, sample_dir, model, first_hidden_day, outcome
):
    star = read_star(spark, sample_dir)
    status = col("estado")
    flipped_status = (
        when(status == "Completada", "Anulada")
        .when(status == "Anulada", "Completada")
        .otherwise(status)
    )
    flipped_star = star.with_column(
        "sales",
        "estado",
        when(col("fecha") >= first_hidden_day, flipped_status).otherwise(status),
    )
    assert_same_rows(model(flipped_star).drop(outcome), model(star).drop(outcome))


@pytest.mark.parametrize("most_gathered", [2, 10_000])
def test_recommendations_match_across_collect_limits_with_no_shuffle_after_explode(
    spark, monkeypatch, capsys, most_gathered
):
    monkeypatch.setattr(
        recommendations, "MAX_GATHERED_ROWS", most_gathered, raising=False
    )
    train = {"c1": "ab", "c2": "ab", "c3": "abc", "c4": "a", "c5": "ad"}
    holdout = {"c5": "b", "c6": "abc"}
    sales = [
        {"id_cliente": customer, "id_producto": product, "id_agente": "g", "fecha": day}
        for day, baskets in [("2024-01-01", train), ("2024-11-01", holdout)]
        for customer, products in baskets.items()
        for product in products
    ]
    recs = recommendations.recommend(make_star(spark, sales), n=1)
    recs.explain()
    plan_after_explode = capsys.readouterr().out.partition("Generate explode")[0]
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode
    expected_by_rule = [
        ("c4", 1, "b", 0.3 + 0.6, False),
        ("c5", 1, "b", 0.3 + 0.6 / 2, True),
    ]
    expected_by_popularity = [
        ("c1", 1, "c", 0.1, False),
        ("c2", 1, "c", 0.1, False),
        ("c3", 1, "d", 0.1, False),
    ]
    assert_same_rows(recs, expected_by_rule + expected_by_popularity)
