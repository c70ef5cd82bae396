from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starkpi.operators import membership
from starkpi.plans.maintenance import incremental_load, jobs, summaries, upserts
from starkpi.plans.maintenance.current import read_maintained_star
from starkpi.plans.maintenance.deliveries import merge_delivery
from starkpi.plans.maintenance.history import sales_as_of, build_version_history
from starkpi.plans.maintenance.incremental_load import (
    PublishedStar,
    aggregate_by_origin,
    update_star,
)
from starkpi.plans.maintenance.sales_store import SalesStore
from starkpi.registry import get_equivalent_sql
from starkpi.schema import (
    AGENTS,
    COMPLETED,
    CSV_LINES,
    CUSTOMERS,
    ORDER_LINES,
    SALE_CHANGES,
    SALES,
)
from starkpi.sources import bucketed
from starkpi.sources.csv_lines import conform_records
from starkpi.sources.parquet import read_table
from starkpi.sources.versioned import VersionedTable
from starkpi.streaming.jobs import stream_corrected_monthly_sales
from tests.support import (
    assert_same_rows,
    frame,
    make_change_message,
    rows,
    run_duckdb_sql,
    settings,
    make_star,
)

pytestmark = pytest.mark.side_by_side

FOUR_MONTHS_OF_SALES = [
    {"fecha": f"2023-0{month}-15", "monto_total": month} for month in range(1, 5)
]
MOVE_AND_DELETE_CHANGES = [
    {
        "id_novedad": 1,
        "emitida": "2024-01-01",
        "operacion": "cambio",
        "id_venta": "s1",
        "estado": "Completada",
    },
    {"id_novedad": 2, "emitida": "2024-01-01", "operacion": "baja", "id_venta": "s3"},
]
# Makes the key set too large to broadcast, forcing the Bloom filter path.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def get_unchanged_months(before, after):
    """Return the months with at least one partition whose path is the same in both versions."""
    return {
        name.split(".")[0]
        for name, path in before.parts.items()
        if after.parts.get(name) == path
    }


def make_store(spark, base_dir, sales, **options):
    store = SalesStore(VersionedTable(spark, f"{base_dir}/sales"))
    store.open(sales, **options)
    return store


def test_merge_rewrites_only_affected_months(spark, tmp_path):
    store = make_store(spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES).sales)
    changes = frame(spark, SALE_CHANGES, MOVE_AND_DELETE_CHANGES)
    before = store.table.current()
    assert store.merge(changes).months == ["2023-01", "2023-03", "sin_fecha"]
    after = store.table.current()
    assert get_unchanged_months(before, after) == {"2023-02", "2023-04"}
    assert_same_rows(
        store.sales().select("id_venta", "monto_total"),
        [("s1", None), ("s2", 2), ("s4", 4)],
    )
    assert store.merge(changes).months == [] and store.table.current() == after


def test_single_message_reads_one_bucket_and_rewrites_one_partition(
    spark, tmp_path, files_read
):
    store = make_store(
        spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES * 100).sales, buckets=8
    )
    before = store.table.current()
    store.merge(
        frame(
            spark,
            SALE_CHANGES,
            [
                make_change_message(
                    1, "2024-01-01", "s2", fecha="2023-02-01", monto_total=9
                )
            ],
        )
    )
    assert len(before.parts) == 32 and len(files_read) == 4
    assert len(before.parts.items() - store.table.current().parts.items()) == 1
    assert store.sales().agg(count("*"), F.sum("monto_total")).first() == (400, 1007)


@pytest.mark.parametrize("threshold", ["10m", "1"])
def test_merge_into_all_partitions_does_not_shuffle_unchanged_sales(
    spark, tmp_path, monkeypatch, threshold
):
    sales = make_star(spark, FOUR_MONTHS_OF_SALES * 500).sales
    store = make_store(spark, tmp_path, sales, buckets=1)
    shuffled_counts = []
    original_hint = type(sales).hint
    monkeypatch.setattr(
        type(sales),
        "hint",
        lambda df, *args: shuffled_counts.append(df.count())
        or original_hint(df, *args),
    )
    changes = [
        make_change_message(n, "2024-01-01", f"s{n}", fecha="2023-01-15", monto_total=0)
        for n in range(1, 41)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert len(store.merge(frame(spark, SALE_CHANGES, changes)).months) == 4
    assert 40 <= sum(shuffled_counts) < 100
    assert store.sales().agg(count("*"), F.sum("monto_total")).first() == (2000, 4900)


def test_merge_compacts_files_appended_to_a_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "MAX_ADDITIONS", 1)
    store = make_store(
        spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES).sales, buckets=1
    )
    file_counts = []
    for message_id, days in enumerate([["2023-01-01"], ["2023-01-02", "2023-02-02"]]):
        store.merge(
            frame(
                spark,
                SALE_CHANGES,
                [
                    make_change_message(message_id, "2024-01-01", day, fecha=day)
                    for day in days
                ],
            )
        )
        file_counts.append(
            [len(store.sales([month]).inputFiles()) for month in ("2023-01", "2023-02")]
        )
    assert file_counts == [[2, 1], [1, 2]] and store.sales().count() == 7


def test_merge_is_independent_of_delivery_order(spark, awkward_dir, tmp_path):
    store = make_store(spark, tmp_path, read_table(spark, awkward_dir, SALES))
    for remainder in (2, 0, 2, 1):
        store.merge(
            read_table(spark, awkward_dir, SALE_CHANGES).filter(
                col("id_novedad") % 3 == remainder
            )
        )
    assert_same_rows(
        store.sales(),
        run_duckdb_sql(awkward_dir, get_equivalent_sql(jobs.sales_change_merge))[1],
    )


def test_stale_message_does_not_restore_deleted_sale_even_if_never_stored(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES).sales)
    audit_log = VersionedTable(spark, f"{tmp_path}/account")
    first = [
        make_change_message(3, "2024-02-01", "ghost", "baja"),
        make_change_message(4, "2024-02-01", "s1", monto_total=10),
    ]
    second = [
        make_change_message(1, "2024-01-01", "ghost", monto_total=100),
        make_change_message(2, "2024-01-01", "new", monto_total=1000),
    ]
    # Simulate a first run that was interrupted after merging but before writing its audit log entry.
    store.merge(frame(spark, SALE_CHANGES, first), delivery=1)
    for delivery_id, messages in [(1, first), (2, second), (1, first)]:
        merge_delivery(
            store, audit_log, delivery_id, frame(spark, SALE_CHANGES, messages)
        )
    assert_same_rows(
        audit_log.read(), [(1, 0, 1, 1, 0, 4, 19), (2, 1, 0, 0, 1, 5, 1019)]
    )


def test_delivery_scans_sales_once_to_match_and_once_to_rewrite(
    spark, tmp_path, sales_read
):
    store = make_store(
        spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES * 100).sales, buckets=1
    )
    audit_log = VersionedTable(spark, f"{tmp_path}/account")
    changes = [
        make_change_message(n, "2024-01-01", f"s{n}", fecha="2023-01-15", monto_total=0)
        for n in range(1, 41)
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        merge_delivery(store, audit_log, 1, frame(spark, SALE_CHANGES, changes))
    assert_same_rows(audit_log.read(), [(1, 0, 40, 0, 0, 400, 900)])
    assert sales_read.value == 2 * 400


def test_bloom_filter_false_positives_do_not_drop_sales_or_rewrite_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", 1)
    sales = [
        *FOUR_MONTHS_OF_SALES * 100,
        *[{**FOUR_MONTHS_OF_SALES[0], "id_venta": key} for key in (None, "a", "z")],
    ]
    store = make_store(spark, tmp_path, make_star(spark, sales).sales, buckets=1)
    audit_log = VersionedTable(spark, f"{tmp_path}/account")
    before = store.table.current()
    changes = [
        make_change_message(n, "2024-01-01", f"s{n}", fecha="2023-01-15", monto_total=0)
        for n in range(1, 321, 4)
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        merge_delivery(store, audit_log, 1, frame(spark, SALE_CHANGES, changes))
    assert get_unchanged_months(before, store.table.current()) == {
        "2023-02",
        "2023-03",
        "2023-04",
    }
    assert store.sales().agg(count("*"), count_distinct("id_venta")).first() == (
        403,
        402,
    )
    assert_same_rows(audit_log.read(), [(1, 0, 80, 0, 0, 403, 923)])


@pytest.mark.parametrize("threshold", ["10m", "1", "-1"])
def test_deliveries_handle_null_and_duplicate_keys_empty_batches_and_null_amounts(
    spark, tmp_path, threshold
):
    sales = [
        {"id_venta": None},
        *[{"id_venta": "twice", "fecha": "2023-01-15", "monto_total": 1}] * 2,
    ]
    store = make_store(spark, tmp_path, make_star(spark, sales).sales, buckets=1)
    audit_log = VersionedTable(spark, f"{tmp_path}/account")
    first = [
        make_change_message(1, "2024-01-01", None),
        *[make_change_message(2, "2024-01-01", "twice", monto_total=5)] * 2,
    ]
    last = [make_change_message(3, "2024-01-02", "twice", "baja", monto_total=5)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for delivery_id, messages in enumerate([first, [], last], 1):
            merge_delivery(
                store, audit_log, delivery_id, frame(spark, SALE_CHANGES, messages)
            )
    assert_same_rows(
        audit_log.read(),
        [(1, 1, 2, 0, 0, 4, 10), (2, 0, 0, 0, 0, 4, 10), (3, 0, 0, 2, 0, 2, None)],
    )
    assert_same_rows(store.sales().select("id_venta"), [(None,), (None,)])


@pytest.mark.parametrize(
    "job",
    [
        jobs.sales_change_merge,
        jobs.monthly_summary_incremental_refresh,
        jobs.revenue_restatement,
        stream_corrected_monthly_sales,
    ],
)
def test_jobs_match_sql_when_changes_are_too_large_to_broadcast(
    spark, awkward_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert_same_rows(
            job(spark, awkward_dir),
            run_duckdb_sql(awkward_dir, get_equivalent_sql(job))[1],
        )


def test_summary_refresh_skips_unchanged_months_and_drops_empty_months(
    spark, tmp_path, files_read
):
    store = make_store(spark, tmp_path, make_star(spark, FOUR_MONTHS_OF_SALES).sales)
    summary = VersionedTable(spark, f"{tmp_path}/summary")
    summaries.refresh_summary(summary, store)
    before = summary.current()
    store.merge(frame(spark, SALE_CHANGES, MOVE_AND_DELETE_CHANGES))
    files_read.clear()
    assert summaries.refresh_summary(summary, store) == [
        "2023-01",
        "2023-03",
        "bajas",
        "sin_fecha",
    ]
    assert files_read and all("sin_fecha" in file for file in files_read)
    assert summaries.refresh_summary(summary, store) == []
    assert_same_rows(
        summary.read().select("anio_mes", "total_ventas"),
        [("2023-02", 2), ("2023-04", 4), (None, None)],
    )
    assert get_unchanged_months(before, summary.current()) == {"2023-02", "2023-04"}


def test_summary_after_late_deliveries_matches_full_recompute(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shutil.copy(f"{awkward_dir}/{SALES.name}.parquet", tmp_path)
    merged_batches = []
    original_merge = SalesStore.merge
    monkeypatch.setattr(
        SalesStore,
        "merge",
        lambda self, df, **kwargs: merged_batches.append(rows(df))
        or original_merge(self, df, **kwargs),
    )
    changes = read_table(spark, awkward_dir, SALE_CHANGES)
    recent_filter = "emitida >= '2024-12-01' OR id_novedad % 3 = 0"
    deliveries = [
        changes.filter(recent_filter),
        changes.filter(f"NOT ({recent_filter})"),
    ]
    for delivery in deliveries:
        delivery.write.parquet(f"{tmp_path}/{SALE_CHANGES.name}.parquet", mode="append")
        jobs.monthly_summary_incremental_refresh(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    rerun_summary = jobs.monthly_summary_incremental_refresh(
        spark, str(tmp_path), f"{tmp_path}/job"
    )
    assert_same_rows(
        rerun_summary,
        run_duckdb_sql(
            awkward_dir, get_equivalent_sql(jobs.monthly_summary_incremental_refresh)
        )[1],
    )
    assert merged_batches == [rows(delivery) for delivery in deliveries]


def append_records(spark, data_dir, table, records):
    frame(spark, table, records).coalesce(1).write.parquet(
        f"{data_dir}/{table.name}.parquet", mode="append"
    )


def test_first_summary_run_scans_sales_once_when_no_messages_are_recent(
    spark, tmp_path, sales_read
):
    make_star(spark, FOUR_MONTHS_OF_SALES).sales.write.parquet(
        f"{tmp_path}/{SALES.name}.parquet"
    )
    append_records(
        spark,
        tmp_path,
        SALE_CHANGES,
        [
            make_change_message(
                1, "2024-01-01", "s1", fecha="2023-02-01", monto_total=10
            )
        ],
    )
    summary = jobs.monthly_summary_incremental_refresh(
        spark, str(tmp_path), f"{tmp_path}/job"
    )
    assert_same_rows(
        summary.select("total_ventas", "recalculado"),
        [(12, False), (3, False), (4, False)],
    )
    assert sales_read.value == len(FOUR_MONTHS_OF_SALES)


def test_summary_applies_late_messages_after_interrupted_first_run(
    spark, tmp_path, monkeypatch
):
    def failing_refresh(summary, store):
        raise RuntimeError("stopped by the test")

    make_star(spark, FOUR_MONTHS_OF_SALES).sales.write.parquet(
        f"{tmp_path}/{SALES.name}.parquet"
    )
    append_records(
        spark,
        tmp_path,
        SALE_CHANGES,
        [
            make_change_message(
                1, "2024-12-01", "s1", fecha="2023-02-01", monto_total=10
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(summaries, "refresh_summary", failing_refresh)
        jobs.monthly_summary_incremental_refresh(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    append_records(
        spark,
        tmp_path,
        SALE_CHANGES,
        [make_change_message(2, "2024-01-01", "s3", "baja")],
    )
    summary = jobs.monthly_summary_incremental_refresh(
        spark, str(tmp_path), f"{tmp_path}/job"
    )
    assert_same_rows(
        summary.select("total_ventas", "recalculado"), [(12, True), (4, False)]
    )


def test_summary_handles_null_and_duplicate_keys_and_undated_message(spark, tmp_path):
    sales = [
        {**sale, "id_venta": key}
        for sale, key in zip(FOUR_MONTHS_OF_SALES, [None, "twice", "twice", "s4"])
    ]
    make_star(spark, sales).sales.write.parquet(f"{tmp_path}/{SALES.name}.parquet")
    duplicate_messages = [
        make_change_message(1, "2024-12-02", "twice", monto_total=5)
    ] * 2
    null_key_message = make_change_message(
        2, "2024-12-02", None, fecha="2023-05-01", monto_total=7
    )
    append_records(
        spark,
        tmp_path,
        SALE_CHANGES,
        [
            *duplicate_messages,
            null_key_message,
            make_change_message(3, None, "s4", "baja"),
        ],
    )
    summary = jobs.monthly_summary_incremental_refresh(
        spark, str(tmp_path), f"{tmp_path}/job"
    )
    assert_same_rows(
        summary.select("anio_mes", "total_ventas", "recalculado"),
        [("2023-01", 1, False), ("2023-05", 7, True), (None, 10, True)],
    )


def test_version_history_skips_noop_messages_and_leaves_gap_after_delete(spark):
    days = [datetime(2024, 1, offset + 1) for offset in range(6)]
    messages = [
        make_change_message(1, days[1], "s1", monto_total=1),
        make_change_message(2, days[2], "s1", monto_total=7),
        make_change_message(3, days[2], "s1", monto_total=2),
        make_change_message(4, days[3], "s1", "baja"),
        make_change_message(5, days[4], "s1", "baja"),
        *[make_change_message(6, days[5], "s1", monto_total=2)] * 2,
    ]
    sales = make_star(spark, [{"monto_total": 1}, {"monto_total": 50}]).sales
    history = build_version_history(sales, frame(spark, SALE_CHANGES, messages))
    assert_same_rows(
        history.select(
            "id_venta", "monto_total", "version", "id_novedad", "desde", "hasta"
        ),
        [
            ("s1", 1, 1, None, None, days[2]),
            ("s1", 2, 2, 3, days[2], days[3]),
            ("s1", 2, 3, 6, days[5], None),
            ("s2", 50, 1, None, None, None),
        ],
    )
    assert [
        sales_as_of(history, days[n]).agg(F.sum("monto_total")).first()[0]
        for n in (1, 2, 3)
    ] == [51, 52, 50]


def test_incremental_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    product = {"id_producto": "p", "precio_lista": 10, "costo": 1}
    initial_star = make_star(spark, FOUR_MONTHS_OF_SALES[:3], products=[product])
    published = PublishedStar(spark, str(tmp_path))
    # The second line is intentionally malformed.
    raw_lines = [
        ("dim_producto", "p,,,,20,3"),
        ("dim_producto", "q,,,,x,"),
        ("fact_ventas", "c,,who,,,,,,,5,,Completada"),
    ]
    lines = [
        {"id_linea": n, "tabla": table, "nro_linea": 2, "texto": text}
        for n, (table, text) in enumerate(raw_lines)
    ]
    feeds = [
        frame(spark, CSV_LINES, lines),
        frame(
            spark,
            ORDER_LINES,
            [
                {
                    "id_venta": "s1",
                    "id_producto": "p",
                    "cantidad": 2,
                    "estado": COMPLETED,
                }
            ],
        ),
        frame(
            spark, SALE_CHANGES, [make_change_message(1, "2024-01-01", "s2", "baja")]
        ),
    ]

    def failing_check_keys(tables):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(incremental_load, "check_keys", failing_check_keys)
        update_star(published, initial_star, *feeds)
    assert_same_rows(published.read().products, initial_star.products)
    assert_same_rows(published.read().sales.drop("origen"), initial_star.sales)

    update_star(published, initial_star, *feeds)
    assert_same_rows(
        aggregate_by_origin(update_star(published, initial_star, *feeds)),
        [
            ("fact_ventas", "2023-03", 1, 0, 3, None),
            ("lineas_csv", None, 1, 1, 5, None),
            ("lineas_pedido", None, 1, 0, 40, 6),
        ],
    )
    quarantined = spark.read.parquet(
        f"{tmp_path}/estrella/cuarentena/dim_producto.parquet"
    )
    assert_same_rows(quarantined.select("texto", "resultado"), [("q,,,,x,", "tipo")])


def test_totals_detect_missing_products_without_an_extra_scan(
    spark, tmp_path, sales_read
):
    foreign_keys = [
        ("1", None),
        (None, None),
        ("gone", None),
        ("gone", "who"),
        ("1", "who"),
        (None, "who"),
    ]
    star = make_star(
        spark,
        [
            {"id_producto": product, "id_cliente": customer, "cantidad": 1}
            for product, customer in foreign_keys
        ],
    )
    sales_table = VersionedTable(spark, str(tmp_path))
    sales_table.replace(star.sales.withColumn("origen", lit(SALES.name)))
    products = spark.range(10**5).select(
        col("id").cast("string").alias("id_producto"), lit(2).alias("costo")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        totals = rows(
            aggregate_by_origin(
                star.replace(sales=sales_table.read(), products=products)
            )
        )
    assert totals == [(SALES.name, None, 6, 4, None, 4)]
    assert sales_read.value == len(foreign_keys)


@pytest.mark.parametrize("threshold", ["10m", "1"])
def test_incremental_load_does_not_rescan_feeds_to_find_target_partitions(
    spark, tmp_path, monkeypatch, threshold
):
    looked_up_keys = []
    original_parts_of = bucketed.BucketedTable.parts_of

    def spy_parts_of(self, sales, group):
        looked_up_keys.extend(rows(sales.select("id_venta")))
        return original_parts_of(self, sales, group)

    monkeypatch.setattr(bucketed.BucketedTable, "parts_of", spy_parts_of)
    published = PublishedStar(spark, str(tmp_path))
    unmatched_delete = make_change_message(
        3, "2024-01-01", "ghost", "baja", fecha="2023-02-01"
    )
    feeds = [
        frame(spark, CSV_LINES, []),
        frame(spark, ORDER_LINES, [{"id_venta": "new", "fecha": "2023-05-01"}] * 2),
        frame(spark, SALE_CHANGES, [*MOVE_AND_DELETE_CHANGES, unmatched_delete]),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        star = update_star(published, make_star(spark, FOUR_MONTHS_OF_SALES), *feeds)
    assert_same_rows(
        star.sales.select("id_venta", F.month("fecha")),
        [("s1", None), ("s2", 2), ("s4", 4), ("new", 5)],
    )
    assert get_unchanged_months(
        published.table("sales").version(1), published.table("sales").current()
    ) == {"2023-02", "2023-04"}
    assert looked_up_keys == [("s1",), ("s3",)]


def test_upsert_is_idempotent_and_quarantines_raw_text(spark, awkward_dir, tmp_path):
    first_run = rows(jobs.customer_dimension_upsert(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_run} == {"nuevo", "modificado", "igual"}
    assert_same_rows(
        jobs.customer_dimension_upsert(spark, awkward_dir, str(tmp_path)), first_run
    )
    quarantined = spark.read.parquet(
        f"{tmp_path}/cuarentena/dim_cliente.parquet"
    ).collect()
    assert quarantined and all(
        row.texto is not None and row.motivo for row in quarantined
    )


def test_upsert_preserves_earlier_deliveries_regardless_of_order(
    spark, awkward_dir, tmp_path
):
    customers = read_table(spark, awkward_dir, CUSTOMERS)
    lines = read_table(spark, awkward_dir, CSV_LINES)
    for remainder in (2, 0, 2, 1):
        delivery = lines.filter(col("id_linea") % 3 == remainder)
        upserted = upserts.upsert_deliveries(
            customers, delivery, CUSTOMERS, str(tmp_path)
        )
    _, expected = run_duckdb_sql(
        awkward_dir, get_equivalent_sql(jobs.customer_dimension_upsert)
    )
    assert_same_rows(
        upserts.with_change_status(upserted, customers, CUSTOMERS), expected
    )
    quarantined = spark.read.parquet(f"{tmp_path}/cuarentena/dim_cliente.parquet")
    assert_same_rows(quarantined, conform_records(lines, CUSTOMERS)[1])


def test_maintained_star_includes_updated_and_unchanged_tables(
    spark, awkward_dir, tmp_path
):
    merged = jobs.sales_change_merge(spark, awkward_dir, str(tmp_path))
    upserted = jobs.customer_dimension_upsert(spark, awkward_dir, str(tmp_path))
    star = read_maintained_star(spark, awkward_dir, str(tmp_path))
    assert_same_rows(star.sales, merged)
    assert_same_rows(star.customers, upserted.drop("accion"))
    assert_same_rows(star.agents, read_table(spark, awkward_dir, AGENTS))
