"""ABC (Pareto) classification of rows by their cumulative share of a total."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starkpi.functions.numbers import as_money, ratio
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.operators.ordering import with_running_totals

A_SHARE = Decimal("0.80")
B_SHARE = Decimal("0.95")


def with_abc_class(
    df: DataFrame,
    key: str,
    amount: str,
    a_share: Decimal = A_SHARE,
    b_share: Decimal = B_SHARE,
) -> DataFrame:
    """Classify the rows with a positive `amount`, ranked in descending order with ties broken by the unique `key`.

    Adds the row number (`posicion`), running total (`acumulado`), cumulative share (`share_acumulado`) and class
    (`clase`): A if the preceding rows sum to less than `a_share` of the total, B if less than `b_share`, else C.
    """
    amount_col = col(amount)
    positive_df = checkpoint_eagerly(df.filter(amount_col > 0))
    ranked_df = with_running_totals(
        positive_df,
        [amount_col.desc(), key],
        {"posicion": lit(1), "acumulado": amount_col},
    )

    running_total = as_money("acumulado")
    grand_total = col("_overall")
    prior_total = running_total - amount_col
    return ranked_df.withColumn(
        "_overall", positive_df.agg(as_money(F.sum(amount_col))).scalar()
    ).select(
        *df.columns,
        "posicion",
        running_total.alias("acumulado"),
        ratio(running_total, grand_total).alias("share_acumulado"),
        when(prior_total < grand_total * a_share, "A")
        .when(prior_total < grand_total * b_share, "B")
        .otherwise("C")
        .alias("clase"),
    )
