"""Entry points for the streaming jobs.

Each job processes the Parquet files available in the `feed` directory and returns its output table.
Without a feed, it backfills from the table stored in `data_dir`. Tables and checkpoints are written under
`output`, which defaults to a new path in the session's shared directory. Rerunning a job with the same
`output` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starkpi.schema import AGENTS, ORDER_LINES, SALES, Table
from starkpi.sources.parquet import read_star, read_table
from starkpi.streaming import corrections, orders, targets, totals
from starkpi.streaming.feeds import read_feed, replay_table
from starkpi.workspace import resolve_output_folder


def _read_input_stream(
    spark: SparkSession, table: Table, feed: str | None, data_dir: str, location: str
) -> DataFrame:
    return (
        replay_table(spark, data_dir, table, location)
        if feed is None
        else read_feed(spark, feed, table)
    )


def stream_order_pricing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Deduplicate and price incoming order lines, and return them labelled as sales or quarantined."""
    location = resolve_output_folder(spark, data_dir, output)
    star = read_star(spark, data_dir)
    lines_df = _read_input_stream(spark, ORDER_LINES, feed, data_dir, location)
    orders.price_orders(
        lines_df, star.products, star.agents, location
    ).awaitTermination()
    columns = ["id_venta", "fecha", "zona", "descuento_pct", "monto_total"]
    priced_df = (
        orders.priced_table(spark, location)
        .read()
        .select(*columns, lit("ventas").alias("destino"))
    )
    return priced_df.union(
        orders.quarantine_table(spark, location)
        .read()
        .select(*columns, lit("cuarentena"))
    )


def stream_daily_zone_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain daily revenue, sales and cancellations per zone, including late-arriving sales."""
    location = resolve_output_folder(spark, data_dir, output)
    sales_df = _read_input_stream(
        spark, totals.DAILY_ZONE_INPUT, feed, data_dir, location
    )
    totals.track_daily_zone_sales(sales_df, location).awaitTermination()
    return totals.daily_zone_table(spark, location).read()


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain each customer's recency, frequency and monetary (RFM) inputs for segmentation."""
    location = resolve_output_folder(spark, data_dir, output)
    sales_df = _read_input_stream(
        spark, totals.CUSTOMER_ACTIVITY_INPUT, feed, data_dir, location
    )
    totals.track_customer_activity(sales_df, location).awaitTermination()
    return totals.customer_activity_table(spark, location).read()


def stream_agent_target_reached(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Track the date on which each agent reached each monthly target."""
    location = resolve_output_folder(spark, data_dir, output)
    sales_df = _read_input_stream(
        spark, targets.TARGETS_INPUT, feed, data_dir, location
    )
    targets.track_targets(
        sales_df, read_table(spark, data_dir, AGENTS), location
    ).awaitTermination()
    return targets.read_reached_targets(spark, location)


def stream_corrected_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Apply incoming change events to the sales totals by month and zone."""
    location = resolve_output_folder(spark, data_dir, output)
    changes_df = _read_input_stream(
        spark, corrections.CORRECTIONS_INPUT, feed, data_dir, location
    )
    corrections.track_corrections(
        read_table(spark, data_dir, SALES), changes_df, location
    ).awaitTermination()
    return corrections.read_corrected_totals(spark, location)
