"""Agent and product rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from starkpi.functions.dates import month_start
from starkpi.functions.numbers import percent, rounded_ratio, whole
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import checkpoint_eagerly, stage
from starkpi.operators.ordering import top_n, with_ranks
from starkpi.star import Star


def agent_ranking(star: Star) -> DataFrame:
    """Rank agents with sales by revenue, overall and within their zone, and by target attainment.

    The monthly average covers only months in which the agent has sales; sales with a null date count as one
    extra month. Attainment and ranks are computed from the rounded total and average.
    """
    agent_totals_df = _aggregate_agent_totals(star)
    global_partition = lit(None).cast("string")
    ranking_entries = array(
        _ranking_entry("general", global_partition, col("ventas_total")),
        _ranking_entry("zone", col("zona"), col("ventas_total")),
        _ranking_entry(
            "attainment",
            global_partition,
            rounded_ratio("ventas_prom_mensual", "target_mensual", 4),
        ),
    )
    # Compute all three rankings in a single distributed sort.
    ranked_df = with_ranks(
        agent_totals_df.select("*", inline(ranking_entries)),
        col("score"),
        ["contest", "league"],
    )

    def pivot_rank(ranking_name: str, rank_column: str) -> Column:
        return F.max(when(col("contest") == ranking_name, col(rank_column))).cast("int")

    return (
        ranked_df.groupBy(*agent_totals_df.columns)
        .agg(
            percent("ventas_prom_mensual", "target_mensual", 1).alias(
                "cumplimiento_pct"
            ),
            pivot_rank("general", "rank").alias("ranking_general"),
            pivot_rank("zone", "rank").alias("ranking_en_zona"),
            pivot_rank("attainment", "dense_rank").alias("ranking_cumplimiento"),
        )
        .orderBy("ranking_general", "id_agente")
    )


def _aggregate_agent_totals(star: Star) -> DataFrame:
    totals_df = (
        star.completed("id_agente")
        .groupBy("id_agente", month_start("fecha"))
        .agg(F.sum("monto_total").alias("monthly"))
        .groupBy("id_agente")
        .agg(F.sum("monthly").alias("revenue"), count("monthly").alias("months"))
    )
    return totals_df.join(star.agents, "id_agente").select(
        "id_agente",
        col("nombre").alias("agente"),
        "zona",
        "gerente",
        whole("revenue").alias("ventas_total"),
        rounded_ratio("revenue", "months", 0).alias("ventas_prom_mensual"),
        "target_mensual",
    )


def _ranking_entry(name: str, partition_key: Column, score: Column) -> Column:
    return struct(
        lit(name).alias("contest"),
        partition_key.alias("league"),
        score.cast("decimal(32,4)").alias("score"),
    )


def top_products(star: Star, k: int = 3) -> DataFrame:
    """Return the top `k` products by revenue per category, including ties, with margin and share of total revenue."""
    sales_df = star.completed("id_producto")
    totals_df = sales_df.groupBy("id_producto").agg(
        F.sum("monto_total").alias("revenue"), F.sum("cantidad").alias("unidades")
    )
    products_df = checkpoint_eagerly(totals_df.join(star.products, "id_producto"))
    with_total_df = products_df.withColumn(
        "all_revenue", products_df.agg(F.sum("revenue")).scalar()
    )
    top_products_df = stage(
        top_n(with_total_df, "revenue", k, "rank_cat", within=["categoria"])
    )

    # Count distinct customers for the top products only, to avoid shuffling nearly the whole fact table.
    purchases_df = sales_df.select("id_producto", "id_cliente")
    top_purchases_df = join_dimensions(
        purchases_df, {"id_producto": top_products_df.select("id_producto")}, "inner"
    )
    customer_counts_df = top_purchases_df.groupBy("id_producto").agg(
        count_distinct("id_cliente").alias("clientes_unicos")
    )

    margin = col("revenue") - col("unidades") * col("costo")
    return (
        top_products_df.join(customer_counts_df, "id_producto")
        .select(
            "id_producto",
            "categoria",
            col("nombre").alias("producto"),
            "subcategoria",
            whole("revenue").alias("ingresos_total"),
            "unidades",
            percent(margin, "revenue", 1).alias("margen_pct"),
            percent("revenue", "all_revenue", 2).alias("share_total_pct"),
            "clientes_unicos",
            "rank_cat",
        )
        .orderBy("categoria", "rank_cat", "id_producto")
    )
