"""Test streaming jobs with restarts, late-arriving data and multiple micro-batches."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starkpi.plans.preparation.jobs import sales_fact_build
from starkpi.registry import get_equivalent_sql
from starkpi.schema import AGENTS, COMPLETED, ORDER_LINES, SALE_CHANGES, SALES
from starkpi.sources.parquet import publish, read_table
from starkpi.sources.versioned import VersionedTable
from starkpi.streaming import corrections, jobs, orders, targets, totals
from starkpi.streaming.feeds import read_feed, replay_table
from starkpi.streaming.sinks import AppendOnlyTable, KeyedTable
from tests.support import (
    assert_same_rows,
    frame,
    make_change_message,
    run_duckdb_sql,
    make_star,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    "job, writes_before_stop",
    [
        (jobs.stream_daily_zone_sales, 1),
        (jobs.stream_customer_activity, 1),
        (jobs.stream_agent_target_reached, 1),
        (jobs.stream_order_pricing, 1),
        (jobs.stream_corrected_monthly_sales, 1),
        (jobs.stream_corrected_monthly_sales, 2),
    ],
)
def test_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job, writes_before_stop
):
    sink_cls, method = (
        (AppendOnlyTable, "append")
        if job is jobs.stream_order_pricing
        else (VersionedTable, "replace")
    )
    original_write = getattr(sink_cls, method)
    written_batches = []

    def write_then_fail(table, *args, batch=None, **kwargs):
        original_write(table, *args, batch=batch, **kwargs)
        written_batches.append(batch)
        if written_batches.count(1) == writes_before_stop:
            raise RuntimeError("stopped by the test")

    original_conf = spark.conf.getAll
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(sink_cls, method, write_then_fail)
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)),
        run_duckdb_sql(awkward_dir, get_equivalent_sql(job))[1],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("files, batches", [(1, 1), (6, 6)])
def test_result_is_independent_of_batch_count(
    spark, awkward_dir, tmp_path, files, batches
):
    publish(
        read_table(spark, awkward_dir, SALES).repartition(files),
        str(tmp_path),
        SALES.name,
    )
    location = f"{tmp_path}/job"
    query = totals.track_customer_activity(
        replay_table(spark, str(tmp_path), SALES, location, batches), location
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == batches - 1
    _, expected = run_duckdb_sql(
        awkward_dir, get_equivalent_sql(jobs.stream_customer_activity)
    )
    assert_same_rows(totals.customer_activity_table(spark, location).read(), expected)


def test_job_ingests_files_added_between_runs(spark, awkward_dir, empty_dir, tmp_path):
    sales = read_table(spark, awkward_dir, SALES)
    for predicate in ["id_venta < 'V2'", "id_venta >= 'V2'"]:
        sales.filter(predicate).write.parquet(f"{tmp_path}/in", mode="append")
        daily_sales = jobs.stream_daily_zone_sales(
            spark, empty_dir, f"{tmp_path}/job", feed=f"{tmp_path}/in"
        )
    assert_same_rows(
        daily_sales,
        run_duckdb_sql(awkward_dir, get_equivalent_sql(jobs.stream_daily_zone_sales))[
            1
        ],
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_backfill_ingests_new_files_regardless_of_table_size(
    spark, awkward_dir, tmp_path, files
):
    sales = pq.read_table(f"{awkward_dir}/{SALES.name}.parquet")
    folder = tmp_path / f"{SALES.name}.parquet"
    folder.mkdir()
    for index in range(files):
        pq.write_table(sales.slice(100 * index, 100), folder / f"{index}.parquet")
    first_run = jobs.stream_daily_zone_sales(spark, str(tmp_path), f"{tmp_path}/job")
    assert sum(row.filas for row in first_run.collect()) == 100 * files
    pq.write_table(sales.slice(100 * files), folder / "added.parquet")
    second_run = jobs.stream_daily_zone_sales(spark, str(tmp_path), f"{tmp_path}/job")
    assert_same_rows(
        second_run,
        run_duckdb_sql(awkward_dir, get_equivalent_sql(jobs.stream_daily_zone_sales))[
            1
        ],
    )


@pytest.mark.parametrize(
    "job", [job for name, job in vars(jobs).items() if name.startswith("stream_")]
)
def test_empty_feed_returns_empty_table_with_expected_schema(
    spark, empty_dir, tmp_path, job
):
    result = job(spark, empty_dir, feed=str(tmp_path))
    assert (result.dtypes, result.collect()) == run_duckdb_sql(
        empty_dir, get_equivalent_sql(job)
    )


def test_single_correction_batch_reads_one_bucket_of_initial_snapshot(
    spark, tmp_path, files_read
):
    snapshot = make_star(spark, [{"fecha": "2024-03-01", "monto_total": 1}] * 200).sales
    location = f"{tmp_path}/job"
    for change_id in (1, 2):
        files_read.clear()
        deletion = frame(
            spark,
            SALE_CHANGES,
            [make_change_message(change_id, "2024-05-01", f"s{change_id}", "baja")],
        )
        deletion.write.parquet(f"{tmp_path}/in", mode="append")
        changes = read_feed(spark, f"{tmp_path}/in", SALE_CHANGES)
        corrections.track_corrections(snapshot, changes, location).awaitTermination()
    assert len(VersionedTable(spark, f"{location}/apertura").current().parts) == 16
    assert sum("/apertura/" in file for file in files_read) == 1
    assert_same_rows(
        corrections.read_corrected_totals(spark, location),
        [("2024-03", None, 198, None, 198)],
    )


def test_order_lines_resent_on_another_day_are_priced_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    for day in (1, 2):
        read_table(spark, awkward_dir, ORDER_LINES).write.parquet(
            f"{tmp_path}/in/dia={day}"
        )
        jobs.stream_order_pricing(
            spark, awkward_dir, f"{tmp_path}/job", feed=f"{tmp_path}/in"
        )
    facts = sales_fact_build(spark, awkward_dir)
    quarantined = orders.quarantine_table(spark, f"{tmp_path}/job").read()
    assert_same_rows(
        read_table(spark, f"{tmp_path}/job", SALES),
        facts.filter("monto_total IS NOT NULL"),
    )
    assert_same_rows(
        quarantined.select(*SALES.columns), facts.filter("monto_total IS NULL")
    )


def test_late_sales_update_and_retract_target_attainment(spark, tmp_path):
    agents = frame(spark, AGENTS, [{"id_agente": "a", "target_mensual": 100}])

    def process_sale(day: int, amount: int):
        sale = {
            "id_agente": "a",
            "fecha": date(2024, 3, day),
            "monto_total": amount,
            "estado": COMPLETED,
        }
        frame(spark, SALES, [sale]).write.parquet(f"{tmp_path}/in", mode="append")
        targets.track_targets(
            read_feed(spark, f"{tmp_path}/in", SALES), agents, f"{tmp_path}/job"
        ).awaitTermination()
        return targets.read_reached_targets(spark, f"{tmp_path}/job").select(
            "fecha_logro", "ventas_al_logro", "ventas_mes"
        )

    assert_same_rows(process_sale(31, 100), [(date(2024, 3, 31), 100, 100)])
    assert_same_rows(process_sale(5, 120), [(date(2024, 3, 5), 120, 220)])
    assert_same_rows(process_sale(1, -121), [])


def test_out_of_order_change_does_not_restore_deleted_sale(spark, tmp_path):
    sale = {
        "id_venta": "v",
        "fecha": "2024-03-01",
        "monto_total": 10,
        "cantidad": 1,
        "estado": COMPLETED,
    }

    def process_change(change_id: int, emitted_at: str, **message):
        message = {
            "id_novedad": change_id,
            "emitida": emitted_at,
            "operacion": "cambio",
            **sale,
            **message,
        }
        frame(spark, SALE_CHANGES, [message]).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        changes = read_feed(spark, f"{tmp_path}/in", SALE_CHANGES)
        corrections.track_corrections(
            frame(spark, SALES, [sale]), changes, f"{tmp_path}/job"
        ).awaitTermination()
        return corrections.read_corrected_totals(spark, f"{tmp_path}/job")

    assert_same_rows(
        process_change(1, "2024-05-01", fecha="2024-04-01", monto_total=None),
        [("2024-04", None, None, 1, 1)],
    )
    assert_same_rows(process_change(2, "2024-05-03", operacion="baja"), [])
    assert_same_rows(process_change(3, "2024-05-02"), [])
    assert_same_rows(process_change(4, "2024-05-03"), [("2024-03", None, 10, 1, 1)])


def test_keyed_table_compacts_and_skips_replayed_batches(spark, tmp_path):
    table = KeyedTable(VersionedTable(spark, str(tmp_path)), ["id"], merge_every=2)
    for batch_id in [0, 1, 2, 2, 3]:
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
        assert len(table.table.current().parts) <= 2
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
