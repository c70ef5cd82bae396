from __future__ import annotations

from pathlib import Path

import pytest

from starkpi import read_star
from starkpi.plans.loading.dashboard_files import export_dashboard_files
from starkpi.sources.csv_files import DASHBOARD_FILE_NAMES, export_csv, read_csv
from starkpi.sources.single_file import write_single_file
from tests.support import assert_same_rows, settings, make_star

pytestmark = pytest.mark.side_by_side


def test_export_overwrites_with_one_splittable_csv_per_table(
    spark, data_root, tmp_path
):
    star = read_star(spark, str(data_root / "sf0.001"))
    export_dashboard_files(make_star(spark, []), str(tmp_path))
    assert (tmp_path / "DimAgente.csv").read_bytes() == (
        b"\xef\xbb\xbfid_agente,nombre,zona,gerente,target_mensual,fecha_ingreso\n"
    )
    export_dashboard_files(star.replace(sales=star.sales.repartition(3)), str(tmp_path))
    assert {file.name for file in tmp_path.iterdir()} == {
        f"{name}.csv" for name in DASHBOARD_FILE_NAMES.values()
    }
    text = (tmp_path / "FactVentas.csv").read_text(encoding="utf-8")
    assert (
        text.startswith("﻿id_venta,") and text.count("﻿") == text.count("id_venta") == 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        loaded_df = read_csv(spark, str(tmp_path), DASHBOARD_FILE_NAMES).sales
        assert loaded_df.rdd.getNumPartitions() > 1
        assert_same_rows(loaded_df, star.sales)


def test_failed_write_preserves_existing_file(spark, tmp_path):
    def write_then_fail(staging_dir):
        spark.range(5).write.csv(staging_dir)
        raise RuntimeError("stopped by the test")

    Path(tmp_path, "a.csv").write_text("earlier")
    with pytest.raises(RuntimeError, match="stopped"):
        write_single_file(spark, f"{tmp_path}/a.csv", b"id\n", write_then_fail)
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("a.csv", "earlier")
    ]


def test_export_csv_supports_custom_directory_names(spark, tmp_path):
    star = make_star(spark, [{"monto_total": 5}])
    names = {"sales": "Ventas"}
    export_csv(star, str(tmp_path), names=names)
    assert (tmp_path / "Ventas.csv").is_dir()
    assert_same_rows(read_csv(spark, str(tmp_path), names).sales, star.sales)
