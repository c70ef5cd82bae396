"""Pricing rules for order lines."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from starkpi.schema import SALES

Tiers = Mapping[int, Decimal]

# Volume discounts: maps each tier's minimum quantity to its discount rate on the list price.
VOLUME_TIERS: Tiers = {5: Decimal("0.05"), 10: Decimal("0.10"), 20: Decimal("0.15")}


def volume_discount(quantity: Column, tiers: Tiers = VOLUME_TIERS) -> Column:
    """Return the discount of the highest qualifying tier, or zero if `quantity` is null or below all tiers."""
    tier_discounts = [
        when(quantity >= min_qty, lit(tiers[min_qty]))
        for min_qty in sorted(tiers, reverse=True)
    ]
    return coalesce(*tier_discounts, lit(0)).cast(SALES.types["descuento_pct"])


def volume_tier(quantity: Column, tiers: Tiers = VOLUME_TIERS) -> Column:
    """Return the tier label for a quantity, such as '5-9' or '20+', or 'base' if no discount applies."""
    label = lit("base")
    thresholds = sorted(tiers)
    for min_qty, next_min_qty in zip(thresholds, [*thresholds[1:], None]):
        name = (
            f"{min_qty}+" if next_min_qty is None else f"{min_qty}-{next_min_qty - 1}"
        )
        label = when(quantity >= min_qty, name).otherwise(label)
    return label


def line_prices(
    list_price: Column, quantity: Column, factor: Column, tiers: Tiers = VOLUME_TIERS
) -> dict[str, Column]:
    """Compute `descuento_pct`, `precio_unitario` and `monto_total` for an order line.

    The total is computed from the unrounded unit price. A null `factor` defaults to 1, and values that
    overflow their column type become null.
    """
    discount = volume_discount(quantity, tiers)
    unrounded_price = list_price * (1 - discount) * coalesce(factor, lit(Decimal(1)))
    return {
        "descuento_pct": discount,
        "precio_unitario": F.round(unrounded_price, 2).try_cast(
            SALES.types["precio_unitario"]
        ),
        "monto_total": F.round(unrounded_price * quantity, 2).try_cast(
            SALES.types["monto_total"]
        ),
    }
