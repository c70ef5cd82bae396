from __future__ import annotations

import random
from datetime import date
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, sequence

from starkpi.functions.bitsets import MAX_BITS, bitset_where
from starkpi.functions.dates import whole_months_between
from starkpi.functions.numbers import null_safe_subtract, rounded_ratio
from starkpi.functions.pricing import line_prices, volume_discount, volume_tier
from starkpi.plans.preparation.calendars import build_calendar
from tests import awkward_tables
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("places", [0, 1, 2, 4, 5])
def test_rounded_ratio_is_exact(spark, places):
    rng = random.Random(places)
    midpoint_divisor = 2 * 10**places
    cent_pairs = [
        (rng.randrange(-(10**20), 10**20), rng.randrange(1, 10 ** rng.randrange(1, 20)))
        for _ in range(300)
    ]
    cent_pairs += [
        (num_sign * (10**12 + offset), midpoint_divisor * 10**12 * denom_sign)
        for num_sign in (1, -1)
        for offset in (-1, 0, 1)
        for denom_sign in (1, -1)
    ]

    def divide_half_up(numerator: int, denominator: int) -> D:
        quotient = Fraction(numerator, denominator) * 10**places
        return D(
            int(abs(quotient) + Fraction(1, 2)) * (1 if quotient > 0 else -1)
        ).scaleb(-places)

    expected = [
        (D(n).scaleb(-2), D(d).scaleb(-2), divide_half_up(n, d)) for n, d in cent_pairs
    ] + [(D(1), D(0), None), (None, D(1), None)]
    operands_df = spark.createDataFrame(
        [row[:2] for row in expected], "n decimal(28,2), d decimal(28,2)"
    )
    assert_same_rows(operands_df.select("*", rounded_ratio("n", "d", places)), expected)


def test_null_safe_subtract_treats_single_null_as_zero(spark):
    expected = [(5, 3, 2), (5, None, 5), (None, 3, -3), (None, None, None)]
    operands_df = spark.createDataFrame([row[:2] for row in expected], "a int, b int")
    assert_same_rows(operands_df.select("*", null_safe_subtract("a", "b")), expected)


def test_volume_tier_boundaries(spark):
    tiers = {
        "base": (0, [None, -20, 4]),
        "5-9": (D("0.05"), [5, 9]),
        "10-19": (D("0.1"), [10, 19]),
        "20+": (D("0.15"), [20]),
    }
    expected = [
        (quantity, discount, name)
        for name, (discount, quantities) in tiers.items()
        for quantity in quantities
    ]
    lines_df = spark.createDataFrame([row[:1] for row in expected], "q smallint")
    assert_same_rows(
        lines_df.select("q", volume_discount(lines_df.q), volume_tier(lines_df.q)),
        expected,
    )


@pytest.mark.parametrize(
    "list_price, quantity, factor, price, amount",
    [
        ("0.10", 5, None, D("0.10"), D("0.48")),
        ("0.05", -1, "0.1000", D("0.01"), D("-0.01")),
        ("9999999999.99", 2, "2.0000", None, D("39999999999.96")),
        ("9999999999.99", 200, "1.0000", D("8499999999.99"), None),
    ],
)
def test_line_amount_uses_unrounded_price(
    spark, list_price, quantity, factor, price, amount
):
    prices = line_prices(
        lit(list_price).cast("decimal(12,2)"),
        lit(quantity),
        lit(factor).cast("decimal(5,4)"),
    )
    assert_same_rows(
        spark.range(1).select(prices["precio_unitario"], prices["monto_total"]),
        [(price, amount)],
    )


@pytest.mark.parametrize(
    "start, end, months",
    [("2023-01-31", "2023-02-28", 0), ("2023-01-15", "2024-01-15", 12)],
)
def test_whole_months_between(spark, start, end, months):
    assert (
        spark.range(1).select(whole_months_between(lit(start), lit(end))).first()[0]
        == months
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago", "Pacific/Kiritimati"])
def test_calendar_is_independent_of_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        calendar_df = build_calendar(spark, date(2023, 1, 1), date(2024, 12, 31))
        assert_same_rows(
            calendar_df, [day.values() for day in awkward_tables.calendar()]
        )


def test_bitset_supports_max_bits(spark):
    positions = sequence(lit(0), lit(MAX_BITS - 1))
    bitsets = [
        bitset_where(positions, predicate)
        for predicate in (lambda n: n >= 0, lambda n: n.isin(1, MAX_BITS - 1))
    ]
    assert spark.range(1).select(*bitsets).first() == (
        2**MAX_BITS - 1,
        2 ** (MAX_BITS - 1) + 2,
    )
