"""Sale cancellation risk model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    log1p,
    lower,
    pmod,
    posexplode,
    trim,
    when,
    xxhash64,
    zip_with,
)

from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.plans import defaults
from starkpi.plans.models.logistic import fit_logistic_regression
from starkpi.schema import CANCELLED, COMPLETED
from starkpi.star import Star

# Columns that are target-encoded by their historical cancellation rate.
_CATEGORICAL_COLUMNS = ["pago", "segmento", "categoria", "id_agente"]
# Training rows use out-of-fold encodings to prevent target leakage.
_NUM_FOLDS = 5
# Smoothing prior, as a pseudo-count of cancellations, that shrinks each category toward the overall rate.
_PRIOR_CANCELLATIONS = 5.0


def cancellation_risk(
    star: Star, cutoff: date = defaults.SECOND_HALF_START
) -> DataFrame:
    """Predict the cancellation probability of settled sales on or after `cutoff`, training on earlier sales.

    The features are the sale amount and target encodings of payment type, customer segment, product category
    and agent. Unseen categories are treated as having the overall cancellation rate.
    """
    is_training = col("fecha") < cutoff
    fold_id = pmod(xxhash64("id_venta"), lit(_NUM_FOLDS)).cast("int")
    train_df = stage(
        _get_labeled_sales(star, is_training)
        .withColumn("fold", fold_id)
        .drop("id_venta")
    )
    test_df = _get_labeled_sales(star, ~is_training).withColumn("fold", lit(_NUM_FOLDS))

    encodings = stage(_compute_target_encodings(train_df))
    # Staging each lookup separately gives it its own size estimate, so small ones are broadcast even with many agents.
    encodings_by_column = {
        column: stage(
            encodings.filter(col("label") == position)
            .drop("label")
            .toDF(column, f"{column}_effects")
        )
        for position, column in enumerate(_CATEGORICAL_COLUMNS)
    }
    amount = F.abs(col("monto_total").cast("double"))
    features = [
        *[get(f"{column}_effects", "fold") for column in _CATEGORICAL_COLUMNS],
        log1p(amount),
        amount.isNull() | (amount == 0),
    ]
    probability = fit_logistic_regression(
        join_dimensions(train_df, encodings_by_column), features, col("anulada")
    )
    return join_dimensions(test_df, encodings_by_column).select(
        "id_venta", "anulada", probability.alias("prob_anulacion")
    )


def _get_labeled_sales(star: Star, date_filter: Column) -> DataFrame:
    """Return the completed and cancelled sales matching `date_filter`, with their categorical features and target."""
    settled_sales = star.sales.filter(
        col("estado").isin(COMPLETED, CANCELLED) & date_filter
    ).select(
        "id_venta",
        "id_cliente",
        "id_producto",
        "id_agente",
        "monto_total",
        lower(trim("tipo_pago")).alias("pago"),
        (col("estado") == CANCELLED).alias("anulada"),
    )
    dimensions = {
        "id_cliente": star.customers.select("id_cliente", "segmento"),
        "id_producto": star.products.select("id_producto", "categoria"),
    }
    return (
        join_dimensions(settled_sales, dimensions)
        .drop(*dimensions)
        .fillna("", _CATEGORICAL_COLUMNS)
    )


def _compute_target_encodings(train_df: DataFrame) -> DataFrame:
    """Compute the smoothed log ratio of observed to expected cancellations per categorical column and value.

    The `effects` array holds one out-of-fold encoding per fold, followed by the encoding over all training rows.
    """
    unpivoted = train_df.select(
        "anulada",
        "fold",
        posexplode(array(*_CATEGORICAL_COLUMNS)).alias("label", "value"),
    )
    fold_counts = unpivoted.groupBy("label", "value", "fold").agg(
        count("*").alias("sales"), count_if("anulada").alias("cancelled")
    )

    def sum_out_of_fold(column: str) -> Column:
        sums = [
            F.sum(when(col("fold") != fold, col(column)).otherwise(0))
            for fold in range(_NUM_FOLDS + 1)
        ]
        return array(*sums).alias(column)

    counts = fold_counts.groupBy("label", "value").agg(
        sum_out_of_fold("sales"), sum_out_of_fold("cancelled")
    )

    def smoothed_log_ratio(cancelled: Column, sales: Column) -> Column:
        return log(
            (cancelled + _PRIOR_CANCELLATIONS)
            / (sales * col("rate") + _PRIOR_CANCELLATIONS)
        )

    counts = counts.withColumn(
        "rate", train_df.agg(avg(col("anulada").cast("int"))).scalar()
    )
    return counts.select(
        "label",
        "value",
        zip_with("cancelled", "sales", smoothed_log_ratio).alias("effects"),
    )
