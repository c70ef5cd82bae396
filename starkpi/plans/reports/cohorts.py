"""Customer retention by first-purchase month cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count, explode, lit

from starkpi.functions.dates import month_label, month_start, whole_months_between
from starkpi.functions.numbers import percent
from starkpi.plans import defaults
from starkpi.star import Star


def cohort_retention(
    star: Star,
    first: str = defaults.FIRST_COHORT,
    last: str = defaults.LAST_COHORT,
    months: int = 12,
) -> DataFrame:
    """Return the monthly retention rate of each cohort from `first` to `last` over its first `months` months.

    Month offsets are measured from the customer's first purchase date, not from the start of that month.
    """
    # Sales from this date on can neither add a customer to these cohorts nor fall within their retention period.
    cutoff_date = add_months(lit(f"{last}-01").cast("date"), months + 1)
    # A customer's sales in one calendar month span at most two offsets, so the first and last sale are enough.
    activity_df = (
        star.completed("fecha", "id_cliente")
        .filter(col("fecha") < cutoff_date)
        .groupBy("id_cliente", month_start("fecha"))
        .agg(F.min("fecha").alias("earliest"), F.max("fecha").alias("latest"))
        .withColumn("joined", F.min("earliest").over(Window.partitionBy("id_cliente")))
        .select(
            "id_cliente", "joined", explode(array("earliest", "latest")).alias("day")
        )
    )
    active_counts_df = (
        activity_df.withColumns(
            {
                "cohorte": month_label("joined"),
                "mes": whole_months_between("joined", "day"),
            }
        )
        .select("id_cliente", "cohorte", "mes")
        .filter(col("cohorte").between(first, last) & (col("mes") < months))
        .distinct()
        .groupBy("cohorte", "mes")
        .agg(count("*").alias("clientes_activos"))
    )
    # Every customer is active in month 0, so the maximum active count is the cohort size.
    cohorts_df = active_counts_df.withColumn(
        "clientes_iniciales",
        F.max("clientes_activos").over(Window.partitionBy("cohorte")),
    )
    return cohorts_df.select(
        "cohorte",
        "clientes_iniciales",
        "mes",
        "clientes_activos",
        percent("clientes_activos", "clientes_iniciales", 1).alias(
            "tasa_retencion_pct"
        ),
    ).orderBy("cohorte", "mes")
