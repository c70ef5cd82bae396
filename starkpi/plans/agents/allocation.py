"""Allocate annual targets across product categories using iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starkpi.measures import evaluate
from starkpi.measures.catalog import TOTAL_SALES
from starkpi.operators.joins import broadcast_if_small
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.session import get_parallelism
from starkpi.star import Star

_CELLS_PER_TASK = 25_000
_CHECKPOINT_INTERVAL = 4


def allocate_targets(star: Star, iterations: int = 20) -> DataFrame:
    """Allocate each agent's annual target by category, based on their sales and the company's category mix.

    Starting from actual sales, each iteration scales every category to its share of the total target and
    then every agent to their own target. Agent totals therefore match exactly, and category totals as
    closely as possible. Only agents with a positive target and categories in which they have positive
    sales are included.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    cells = checkpoint_eagerly(_cells(star))
    cell_count, category_count = cells.agg(
        count("*"), count_distinct("categoria")
    ).first()
    # Partition by agent once. As long as the factors can be broadcast, the cells are not reshuffled.
    num_partitions = min(
        cell_count // _CELLS_PER_TASK + 1, get_parallelism(cells.sparkSession)
    )
    cells = (
        cells.repartition(num_partitions, "id_agente")
        .sortWithinPartitions("id_agente")
        .persist()
    )
    try:
        # The only iteration state is one factor per category, since agent factors are derived from those.
        # Scaling to agent targets cancels any constant multiplier, so a category's sales can be used as
        # its target, and all factors are 1 in the first iteration.
        fitted = _scale_to_agent_targets(cells.withColumn("factor", lit(1.0)))
        next_factor = F.max("factor") * F.sum("weight") / F.sum("target_anual")
        for iteration in range(1, iterations):
            factors = fitted.groupBy("categoria").agg(next_factor.alias("factor"))
            factors = (
                factors
                if iteration % _CHECKPOINT_INTERVAL
                else checkpoint_eagerly(factors)
            )
            fitted = _scale_to_agent_targets(
                cells.join(broadcast_if_small(factors, category_count), "categoria")
            )
        return checkpoint_eagerly(
            fitted.select("id_agente", "categoria", "ventas", "target_anual")
        )
    finally:
        cells.unpersist()


def _cells(star: Star) -> DataFrame:
    group_cols = ["agents.id_agente", "agents.target_mensual", "products.categoria"]
    filters = {
        "agents.target_mensual": lambda t: t > 0,
        "products.categoria": lambda c: c.isNotNull(),
    }
    sales = evaluate(star, [TOTAL_SALES], group_cols, filters).withColumnRenamed(
        TOTAL_SALES.name, "ventas"
    )
    return sales.filter(col("ventas") > 0).withColumns(
        {
            "weight": col("ventas").cast("double"),
            "goal": (12 * col("target_mensual")).cast("double"),
        }
    )


def _scale_to_agent_targets(cells: DataFrame) -> DataFrame:
    """Apply each category's `factor`, then normalise each agent's cells to sum to their annual target."""
    scaled = col("weight") * col("factor")
    agent_total = F.sum(scaled).over(Window.partitionBy("id_agente"))
    return cells.withColumn("target_anual", col("goal") * scaled / agent_total)
