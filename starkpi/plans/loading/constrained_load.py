"""Load the star schema while enforcing its declared column widths and foreign key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from starkpi.operators.conformance import with_reject_reason
from starkpi.operators.membership import rows_without_keys
from starkpi.plans.quality.keys import check_keys
from starkpi.plans.quality.links import is_orphan, with_broken_links
from starkpi.schema import DIMENSIONS, SALES, STAR_TABLES
from starkpi.session import run_in_parallel
from starkpi.sources.catalog import create_star, load_table, read_namespace
from starkpi.sources.parquet import publish
from starkpi.star import Star

# Row outcomes, in addition to the reject reasons from `with_reject_reason`.
LOADED = "cargada"
ORPHAN = "huerfana"


def load_with_constraints(source: Star, output_dir: str, namespace: str) -> DataFrame:
    """Recreate the star schema in `namespace`, load the valid rows, and return row counts by table and outcome.

    Rejected rows are written unchanged to `<output_dir>/rechazos`, with their outcome. Sales must reference
    loaded dimension rows, so rejecting a dimension row also rejects its sales. Primary key violations abort the
    load before anything is overwritten, because the correct row cannot be determined.
    """
    tables = source.tables()
    spark = source.sales.sparkSession
    check_keys(
        {
            table.name: tables[name].select(table.key)
            for name, table in STAR_TABLES.items()
        }
    )
    create_star(spark, namespace, output_dir, replace=True)

    def load(name: str, validated_df: DataFrame) -> DataFrame:
        table = STAR_TABLES[name]
        rejects = validated_df.filter(col("motivo").isNotNull()).select(
            *table.columns, col("motivo").alias("resultado")
        )
        rejects = publish(rejects, f"{output_dir}/rechazos", table.name)
        # Keys are unique, so excluding the rejected keys avoids validating every row a second time.
        load_table(
            rows_without_keys(tables[name], rejects, table.key), namespace, table
        )
        outcomes = rejects.select("resultado").union(
            read_namespace(spark, namespace).table(name).select(lit(LOADED))
        )
        return outcomes.select(lit(table.name).alias("tabla"), "resultado")

    outcomes = run_in_parallel(
        spark,
        lambda name: load(name, with_reject_reason(tables[name], DIMENSIONS[name])),
        DIMENSIONS,
    )

    loaded_star = read_namespace(spark, namespace).replace(sales=source.sales)
    sales = with_reject_reason(with_broken_links(loaded_star, SALES.columns), SALES)
    orphan_reason = when(is_orphan(), ORPHAN)
    outcomes.append(
        load("sales", sales.withColumn("motivo", coalesce("motivo", orphan_reason)))
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("tabla", "resultado")
        .agg(count("*").alias("filas"))
    )
