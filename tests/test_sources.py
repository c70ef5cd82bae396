"""Test CSV, Parquet, catalog and database round trips, and raw record validation."""

from __future__ import annotations

import codecs
import csv
from datetime import date
from decimal import Decimal as D

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when, year

from starkpi import read_star, write_star
from starkpi.operators.conformance import conform
from starkpi.plans.preparation.dimensions import build_dimension
from starkpi.schema import AGENTS, CSV_LINES, PRODUCTS, SALES, STAR_TABLES
from starkpi.sources import catalog
from starkpi.sources.csv_files import export_csv, read_csv
from starkpi.sources.csv_lines import parse_records
from starkpi.sources.files import create_text_file, read_text
from starkpi.sources.versioned import VersionedTable
from starkpi.workspace import resolve_output_folder
from tests.support import assert_same_rows, frame

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def assert_same_star(actual, expected):
    for name, table in expected.tables().items():
        assert actual.table(name).dtypes == table.dtypes
        assert_same_rows(actual.table(name), table)


def test_partition_discovery_does_not_add_or_reorder_columns(
    spark, awkward_dir, tmp_path
):
    sales = read_star(spark, awkward_dir).sales
    sales.withColumn("anio", year("fecha")).write.partitionBy(
        "anio", "cantidad"
    ).parquet(f"{tmp_path}/{SALES.name}.parquet")
    stored = read_star(spark, str(tmp_path)).sales
    assert stored.dtypes == sales.dtypes
    assert_same_rows(stored, sales)


def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, awkward_dir, tmp_path
):
    star = read_star(spark, awkward_dir)
    star = star.with_column("agents", "gerente", concat("gerente", lit('\r\n#\\"\r')))
    export_csv(star.replace(sales=star.sales.repartition(3)), str(tmp_path))
    expected = star.replace(
        **{name: table.replace("", None) for name, table in star.tables().items()}
    )
    assert_same_star(read_csv(spark, str(tmp_path)), expected)

    for name, table in STAR_TABLES.items():
        records = []
        for file in (tmp_path / f"{table.name}.csv").glob("*.csv"):
            assert file.read_bytes().startswith(
                codecs.BOM_UTF8 + ",".join(table.columns).encode() + b"\n"
            )
            with file.open(encoding="utf-8-sig", newline="") as handle:
                records += list(csv.reader(handle, strict=True))[1:]
        assert_same_rows(
            records,
            [
                ["" if v is None else str(v) for v in row]
                for row in star.table(name).collect()
            ],
        )


def test_reads_spreadsheet_csv_with_custom_file_name(spark, tmp_path):
    text = (
        ",".join(PRODUCTS.columns)
        + '\r\nP1,"Pantalla 27"", curva",Tecnología,,1800,1040.5\r\n'
    )
    (tmp_path / "Productos.csv").write_bytes(text.encode("utf-8-sig"))
    products = read_csv(spark, str(tmp_path), {"products": "Productos"}).products
    assert_same_rows(
        products,
        [("P1", 'Pantalla 27", curva', "Tecnología", None, 1800, D("1040.50"))],
    )


@pytest.mark.parametrize(
    "text",
    [
        # Synthetic test files, deliberately malformed.
        "id_producto,nombre,categoria,subcategoria,costo,precio_lista\nP1,a,b,c,1,2\n",
        ",".join(PRODUCTS.columns) + "\nP1,a,b,c,caro,2\n",
        ",".join(PRODUCTS.columns) + "\nP1,a,b\n",
    ],
)
def test_read_csv_fails_on_header_mismatch_or_malformed_record(spark, tmp_path, text):
    (tmp_path / "dim_producto.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path)).products.collect()


def test_parse_records_reports_rejection_reasons(spark):
    # Synthetic test lines, deliberately malformed.
    expected = {
        'A1,"Ana ""la, jefa""",,"",1.005,2024-02-29': (
            None,
            None,
            'Ana "la, jefa"',
            D("1.01"),
        ),
        "A1, Ana\\ ,z,g,-007,": (None, None, " Ana\\ ", D("-7")),
        'A1,"' + 'x""' * 100_000 + '",z,g,1,': ("largo", "nombre", None, None),
        'A1,"' + "x" * 100_000 + ",z,g,1,": ("formato", None, None, None),
        'A1,An"a,z,g,1,': ("formato", None, None, None),
        "A1,Ana,z,g,1,,": ("formato", None, None, None),
        "": ("formato", None, None, None),
        '"",Ana,z,g,uno,': ("clave", "id_agente", None, None),
        "A1234567,Ana,z,g,1e3,2023-02-29": ("tipo", "target_mensual", None, None),
        "A1,Ana,z,g,9999999999.995,": ("tipo", "target_mensual", None, None),
        "A1,Ana,z,g,1,2023-02-28 ": ("tipo", "fecha_ingreso", None, None),
    }
    lines = frame(
        spark,
        CSV_LINES,
        [{"tabla": AGENTS.name, "nro_linea": 2, "texto": text} for text in expected],
    )
    parsed = parse_records(lines, AGENTS).select(
        "texto", "motivo", "columna", "nombre", "target_mensual"
    )
    assert {row[0]: row[1:] for row in parsed.collect()} == expected


def test_conform_typed_rows(spark):
    values = [
        ("V1", 2.0),
        ("V2", 2.5),
        ("V3", 40000.0),
        (None, 1.0),
        ("V123456789", 1.0),
    ]
    sales = spark.createDataFrame(values, "id_venta string, cantidad double")
    sales = sales.unionByName(frame(spark, SALES, []), allowMissingColumns=True).select(
        *SALES.columns
    )
    valid, rejects = conform(sales, SALES)
    assert dict(valid.dtypes) == SALES.types
    assert_same_rows(valid.select("id_venta", "cantidad"), [("V1", 2)])
    assert_same_rows(
        rejects.select("cantidad", "motivo"),
        [(2.5, "tipo"), (40000.0, "tipo"), (1.0, "clave"), (1.0, "largo")],
    )
    assert conform(sales, SALES.with_widths(id_venta=10)).valid.count() == 2


def test_build_dimension_applies_schema_to_records(spark):
    records = [
        ("A1", "Ana", "NOA", "Gala", 1000, "2021-03-01"),
        ("A2", "Beto", "NEA", "Gala", 900, "ayer"),
    ]
    valid, rejects = build_dimension(spark.createDataFrame(records), AGENTS)
    assert_same_rows(valid, [("A1", "Ana", "NOA", "Gala", 1000, date(2021, 3, 1))])
    assert_same_rows(
        rejects.select("fecha_ingreso", "columna"), [("ayer", "fecha_ingreso")]
    )


def test_catalog_round_trip_and_width_enforcement(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    location = str(tmp_path / "o'star")
    namespace = catalog.derive_namespace(location)
    catalog.create_star(spark, namespace, location, enforce_widths=False)
    catalog.load_star(star, namespace)
    catalog.create_star(spark, namespace, location)
    assert_same_star(catalog.read_namespace(spark, namespace), star)
    assert_same_star(read_star(spark, location), star)

    catalog.create_star(spark, namespace, location, replace=True)
    with pytest.raises(SPARK_ERRORS, match="EXCEED_LIMIT_LENGTH"):
        catalog.load_star(star, namespace)


def test_versioned_table_overwrites_partitions_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    partition_expr = expr("id div 10").cast("string")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0, 30, 5), partition_expr)
    first_snapshot = table.read()

    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("stop")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df, partition_expr)
    assert_same_rows(table.read(), first_snapshot)

    table.replace(spark.range(11, 12), partition_expr, replacing=["1", "2"])
    assert_same_rows(table.read(), [(0,), (5,), (11,)])
    assert first_snapshot.count() == 6
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )


def test_create_text_file_does_not_overwrite(spark, tmp_path):
    create_text_file(spark, f"{tmp_path}/note", "año")
    with pytest.raises(FileExistsError):
        create_text_file(spark, f"{tmp_path}/note", "other")
    assert read_text(spark, f"{tmp_path}/note") == "año"


def test_writers_reject_overwriting_source_tables(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    location = f"{tmp_path}/año 1"
    stored = write_star(star, location)
    export_csv(stored, location)
    for write, source in [
        (write_star, stored),
        (export_csv, read_csv(spark, location)),
    ]:
        with pytest.raises(ValueError, match="computed from it"):
            write(source, location)
        assert source.agents.count() == star.agents.count()


def test_output_path_must_differ_from_input_path(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        resolve_output_folder(spark, str(tmp_path), f"file:{tmp_path}/")


def test_single_partition_write_avoids_partition_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.DataFrameWriter.partitionBy",
        lambda *_: pytest.fail("sorted by a constant"),
    )
    table = VersionedTable(spark, f"{tmp_path}/numbers")
    table.replace(spark.range(2).union(spark.range(2, 3)))
    table.replace(spark.range(0), replacing=[])
    assert list(table.current().parts) == ["all"]
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(spark.range(0))
    assert table.current().parts == {} and table.read().isEmpty()
