"""Incrementally load the five star schema tables from three feeds and publish them atomically."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starkpi.functions.dates import month_label, month_start
from starkpi.functions.numbers import as_money
from starkpi.operators.joins import union_by_name
from starkpi.operators.materialize import scratch_tables, stage
from starkpi.operators.ordering import latest_by_key
from starkpi.plans.loading.deliveries import classify_lines, split_records_and_rejects
from starkpi.plans.maintenance.changes import MESSAGE_ORDER, is_deletion, storage_month
from starkpi.plans.maintenance.sales_store import (
    DELETED_PARTITION,
    estimate_sales_bucket_count,
    partition_month,
)
from starkpi.plans.maintenance.upserts import quarantine_rejects
from starkpi.plans.preparation.sales import build_sales
from starkpi.plans.quality.keys import check_keys
from starkpi.plans.quality.links import LINKS, is_orphan, with_broken_links
from starkpi.schema import (
    COMPLETED,
    CSV_LINES,
    DIMENSIONS,
    ORDER_LINES,
    SALE_CHANGES,
    SALES,
    STAR_TABLES,
)
from starkpi.session import run_in_parallel
from starkpi.sources.bucketed import BucketedTable, group_of
from starkpi.sources.csv_lines import DELIVERED_TABLES
from starkpi.sources.versioned import VersionedTable
from starkpi.star import Star

# Lineage column holding the name of the input that last wrote each sale.
ORIGIN_COLUMN = "origen"


@dataclass(frozen=True)
class PublishedStar:
    """A star schema at `location`. One manifest pins each table's version, so all five update atomically."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.location}/estrella/{STAR_TABLES[name].name}"
        )

    def versions(self) -> dict[str, int]:
        """Return the published version of each table, or an empty dict before the initial load completes."""
        return self._contents.current().notes

    def read(self) -> Star:
        """Read the latest published star schema. Its sales table includes `ORIGIN_COLUMN`."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"no star has been published in {self.location}")
        return Star(lambda name: self.table(name).read(number=versions[name]))

    def publish(self) -> None:
        self._contents.note(
            **{name: self.table(name).current().number for name in STAR_TABLES}
        )

    @property
    def sales_layout(self) -> BucketedTable:
        return BucketedTable(self.table("sales"), (SALES.key,))

    @property
    def _contents(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/estrella/publicada")


def update_star(
    target: PublishedStar,
    initial: Star,
    lines: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
) -> Star:
    """Apply the CSV `lines`, `orders` and `changes` in that order, then publish the result.

    The first load starts from a copy of `initial`; later loads start from the published version. Each input
    upserts whole rows by key, so the load is idempotent. Orders are priced with the updated products and
    agents. Only the sales partitions that contain or receive an affected key are rewritten.
    """
    spark = target.spark
    if not target.versions():
        run_in_parallel(
            spark, lambda name: _initialize_table(target, initial, name), STAR_TABLES
        )
        target.publish()
    for name, version in target.versions().items():
        target.table(name).restore(version)

    with scratch_tables():
        csv_tables = [
            name for name, table in STAR_TABLES.items() if table in DELIVERED_TABLES
        ]
        records = dict(
            zip(
                csv_tables,
                run_in_parallel(
                    spark, lambda name: _ingest_lines(target, lines, name), csv_tables
                ),
            )
        )
        priced_orders = build_sales(
            orders, target.table("products").read(), target.table("agents").read()
        )
        inputs = {
            CSV_LINES.name: records["sales"],
            ORDER_LINES.name: priced_orders,
            SALE_CHANGES.name: changes,
        }
        _merge_sales(target.sales_layout, inputs)
    check_keys(
        {table.name: target.table(name).read() for name, table in STAR_TABLES.items()}
    )
    target.publish()
    return target.read()


def aggregate_by_origin(star: Star) -> DataFrame:
    """Return the row count, orphan count, and revenue and cost of completed sales, by origin and month."""
    is_completed = col("estado") == COMPLETED
    # The cost join already detects missing products, so skip the separate check of that foreign key.
    other_foreign_keys = [
        foreign_key for foreign_key in LINKS if foreign_key != "id_producto"
    ]
    by_product = (
        with_broken_links(
            star,
            [ORIGIN_COLUMN, "estado", "cantidad", "monto_total"],
            other_foreign_keys,
        )
        .groupBy(ORIGIN_COLUMN, month_start("fecha").alias("month"), "id_producto")
        .agg(
            count("*").alias("filas"),
            count_if(is_orphan(other_foreign_keys)).alias("huerfanas"),
            F.sum(when(is_completed, col("monto_total"))).alias("revenue"),
            F.sum(when(is_completed, col("cantidad"))).alias("units"),
        )
    )
    costs = star.products.select(col("id_producto").alias("known"), "costo")
    with_costs = by_product.join(costs, col("id_producto") == col("known"), "left")
    is_unknown_product = col("id_producto").isNotNull() & col("known").isNull()
    return with_costs.groupBy(
        ORIGIN_COLUMN, month_label("month").alias("anio_mes")
    ).agg(
        F.sum("filas").alias("filas"),
        F.sum(when(is_unknown_product, col("filas")).otherwise(col("huerfanas"))).alias(
            "huerfanas"
        ),
        as_money(F.sum("revenue")).alias("total_ventas"),
        as_money(F.sum(col("units") * col("costo"))).alias("costo_total"),
    )


def _initialize_table(target: PublishedStar, initial: Star, name: str) -> None:
    if name in DIMENSIONS:
        target.table(name).replace(initial.table(name))
    else:
        sales = initial.sales.withColumn(ORIGIN_COLUMN, lit(SALES.name))
        target.sales_layout.fill(
            sales, storage_month(), estimate_sales_bucket_count(initial.sales)
        )


def _ingest_lines(target: PublishedStar, lines: DataFrame, name: str) -> DataFrame:
    """Quarantine a table's invalid lines and return its valid records. Dimensions are upserted immediately."""
    table = STAR_TABLES[name]
    records, rejects = split_records_and_rejects(classify_lines(lines, table), table)
    quarantine_rejects(rejects, f"{target.location}/estrella", table)
    if name in DIMENSIONS:
        target.table(name).replace(
            target.table(name)
            .read()
            .join(records, table.key, "left_anti")
            .unionByName(records)
        )
    return records


def _merge_sales(layout: BucketedTable, inputs: dict[str, DataFrame]) -> None:
    """Apply the upsert or delete for each key, with later `inputs` taking precedence."""
    ranked_inputs = enumerate(inputs.items())
    candidates = union_by_name(
        df.withColumns({ORIGIN_COLUMN: lit(name), "step": lit(priority)})
        for priority, (name, df) in ranked_inputs
    )
    latest = latest_by_key(candidates, [SALES.key], ["step", *MESSAGE_ORDER])
    incoming, target_partitions, key_filter = layout.receive(latest, partition_month())
    upserts = incoming.filter(~is_deletion()).select(*SALES.columns, ORIGIN_COLUMN)
    matches = layout.find(incoming, target_partitions, key_filter)
    # Inserted keys inflate the key filter, so the rewrite tasks get a filter built from only the replaced rows.
    old_rows = stage(
        matches
        if key_filter.is_exact
        else matches.join(incoming, SALES.key, "left_semi")
    )
    upsert_partitions = {
        partition
        for partition in target_partitions
        if group_of(partition) != DELETED_PARTITION
    }
    layout.exchange(
        old_rows,
        upserts,
        storage_month(),
        sorted(upsert_partitions.union(layout.parts_of(old_rows, storage_month()))),
    )
