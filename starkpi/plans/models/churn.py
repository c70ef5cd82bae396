"""Customer churn risk model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.plans import defaults
from starkpi.plans.models.logistic import fit_logistic_regression
from starkpi.star import Star

# Number of training cutoffs, spaced one horizon apart so that the training data covers every season.
NUM_TRAINING_CUTOFFS = 4
# Days added to a customer's tenure when estimating their purchase rate, to smooth it for new customers.
_RATE_PRIOR_DAYS = 30


def churn_risk(
    star: Star, cutoff: date = defaults.THIRD_QUARTER_END, horizon: int = 90
) -> DataFrame:
    """Predict the probability that each known customer makes no purchase in the `horizon` days after `cutoff`.

    The model trains on customer snapshots at earlier cutoffs, whose features and labels use only data
    on or before `cutoff`. `abandono` is the observed outcome, based on the available sales.
    """
    training_cutoffs = [
        cutoff - timedelta(days=horizon * step)
        for step in range(1, NUM_TRAINING_CUTOFFS + 1)
    ]
    snapshots = checkpoint_eagerly(
        _build_customer_snapshots(star, [cutoff, *training_cutoffs], horizon)
    )
    is_current = col("cutoff") == cutoff
    probability = fit_logistic_regression(
        snapshots.filter(~is_current), _feature_columns(), col("abandono")
    )
    return snapshots.filter(is_current).select(
        "id_cliente",
        "frecuencia",
        "dias_sin_comprar",
        "abandono",
        probability.alias("prob_abandono"),
    )


def _build_customer_snapshots(
    star: Star, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time features and a churn label per customer, for each cutoff on or after their first purchase."""
    visits = (
        star.completed("id_cliente")
        .filter(col("fecha") <= max(cutoffs) + timedelta(days=horizon))
        .groupBy("id_cliente", "fecha")
        .agg(count("*").alias("sales"))
        .repartition("id_cliente")
        .join(star.customers, "id_cliente", "left_semi")
        .withColumn("cutoff", explode(lit(list(cutoffs))))
    )
    days_ago = datediff("cutoff", "fecha")
    is_past = days_ago >= 0
    snapshots = visits.groupBy("id_cliente", "cutoff").agg(
        F.sum(when(is_past, col("sales"))).alias("frecuencia"),
        F.min(when(is_past, days_ago)).alias("dias_sin_comprar"),
        F.max(when(is_past, days_ago)).alias("age"),
        count_if(is_past).alias("visits"),
        count_if(is_past & (days_ago < 90)).alias("last_quarter"),
        count_if(is_past & (days_ago < 180)).alias("last_half_year"),
        (~F.max(days_ago.between(-horizon, -1))).alias("abandono"),
    )
    return snapshots.filter(col("visits") > 0)


def _feature_columns() -> list[Column]:
    recency_days = col("dias_sin_comprar")
    visit_rate = col("visits") / (col("age") - recency_days + _RATE_PRIOR_DAYS)
    missed_visits = recency_days * visit_rate
    count_columns = [
        "visits",
        "last_quarter",
        "last_half_year",
        "age",
        "dias_sin_comprar",
    ]
    return [
        *map(log1p, count_columns),
        log(visit_rate),
        log1p(missed_visits),
        col("visits") == 1,
    ]
