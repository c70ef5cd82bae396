from __future__ import annotations

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from starkpi import read_star
from starkpi.operators.sampling import weighted_choice, weighted_sample
from starkpi.plans.preparation import jobs, weights
from tests.support import assert_same_rows, rows


def near(count: int, expected: float, num_stddevs: float, abs_tolerance: float) -> bool:
    return abs(count - expected) <= num_stddevs * sqrt(expected) + abs_tolerance


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_customer_sample_is_proportional_to_weights(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = read_star(spark, data_dir).customers.collect()
    sample = jobs.weighted_customer_sample(spark, data_dir).collect()
    assert sorted(row.nro for row in sample) == list(range(1, 30 * len(customers) + 1))

    customer_weights = {
        (c.id_cliente, c.segmento): weights.SEGMENT_FACTORS.get(c.segmento, 0)
        for c in customers
    }
    draws_per_weight = len(sample) / sum(customer_weights.values())
    sample_counts = Counter((row.id_cliente, row.segmento) for row in sample)
    assert all(customer_weights[customer] > 0 for customer in sample_counts)
    assert all(
        near(sample_counts[customer], w * draws_per_weight, 7, 7)
        for customer, w in customer_weights.items()
    )
    for segment, count in Counter(row.segmento for row in sample).items():
        assert near(
            count,
            draws_per_weight
            * sum(w for (_, s), w in customer_weights.items() if s == segment),
            5,
            1,
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, sample_dir, request):
    customers = read_star(spark, sample_dir).customers
    sample = rows(weights.sample_customers(customers, 5000, 1))
    segments = rows(weights.assign_segments(customers, 1))
    assert rows(weights.sample_customers(customers, 5000, 2)) != sample
    assert rows(weights.assign_segments(customers, 2)) != segments

    request.getfixturevalue("as_if_large")
    repartitioned = customers.repartition(5, "nombre")
    assert_same_rows(weights.sample_customers(repartitioned, 5000, 1), sample)
    assert_same_rows(weights.assign_segments(repartitioned, 1), segments)


def test_sample_with_one_dominant_weight(spark, as_if_large):
    weight = when(col("id") == 77, 1e-5).otherwise(1e-9)
    sample = weighted_sample(spark.range(20_001), "id", weight, 30_000, seed=5)
    total, unique, dominant = sample.agg(
        F.count("*"), count_distinct("nro"), count_if(col("id") == 77)
    ).first()
    assert total == unique == 30_000
    assert near(dominant, 10_000, 5, 0)


def test_sample_is_empty_when_all_weights_are_zero(spark):
    sample = weighted_sample(spark.range(5), "id", lit(0), 10, seed=1)
    assert sample.columns == ["nro", "id"] and sample.isEmpty()


def test_assigned_categories_follow_independent_distributions(spark, data_root):
    assigned = jobs.segment_assignment_by_region(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert all(
        (row.segmento_asignado is None) == (row.region not in weights.SEGMENT_MIX)
        for row in assigned
    )
    region_counts = Counter(row.region for row in assigned)
    joint_counts = Counter(tuple(row)[1:] for row in assigned)
    for payment, share in weights.PAYMENT_MIX.items():
        assert near(
            sum(row.tipo_pago_asignado == payment for row in assigned),
            len(assigned) * share / 100,
            5,
            3,
        )
    for region, mix in weights.SEGMENT_MIX.items():
        for segment, share in mix.items():
            expected = {
                p: region_counts[region] * share * s / 10_000
                for p, s in weights.PAYMENT_MIX.items()
            }
            assert all(
                near(joint_counts[region, segment, p], e, 5, 3)
                for p, e in expected.items()
            )
            assert near(
                sum(joint_counts[region, segment, p] for p in expected),
                sum(expected.values()),
                5,
                3,
            )


@pytest.mark.parametrize("mix", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, mix):
    with pytest.raises(ValueError):
        weighted_choice(lit(0.5), mix)
