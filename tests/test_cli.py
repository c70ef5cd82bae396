from __future__ import annotations

import inspect
import json
import re
from pathlib import Path

import pytest

from starkpi import Between, evaluate, for_role, read_star
from starkpi.cli import main
from starkpi.plans.reports.trends import summarise_sales
from starkpi.sources.csv_files import export_csv
from tests.support import assert_same_rows


def test_evaluate_parses_filter_arguments(spark, awkward_dir, tmp_path):
    filter_args = [
        "--filter",
        "calendar.anio=2023,2024",
        "--filter",
        "calendar.mes=..10",
        "--role",
        "AMBA",
    ]
    main(
        [
            "evaluate",
            "unidades",
            "--by",
            "agents.zona",
            *filter_args,
            "--data",
            awkward_dir,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    filters = {"calendar.anio": [2023, 2024], "calendar.mes": Between(high=10)}
    expected_df = evaluate(
        for_role(read_star(spark, awkward_dir), "AMBA"),
        ["unidades"],
        ["agents.zona"],
        filters,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)


def test_sql_exposes_role_filtered_sales_under_custom_view_name(
    spark, awkward_dir, tmp_path
):
    query = "SELECT id_venta, anio FROM Ventas JOIN dim_calendario USING (fecha)"
    options = [
        "--name",
        "sales=Ventas",
        "--role",
        "Centro",
        "--data",
        awkward_dir,
        "--save",
        f"{tmp_path}/out",
    ]
    main(["sql", query, *options])
    star = for_role(read_star(spark, awkward_dir), "Centro")
    expected_df = star.sales.join(star.calendar, "fecha").select("id_venta", "anio")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)


def test_load_csv_round_trips_exported_tables(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    export_csv(star, f"{tmp_path}/csv")
    main(["load-csv", f"{tmp_path}/csv", "--output", f"{tmp_path}/star"])
    for name, loaded_df in read_star(spark, f"{tmp_path}/star").tables().items():
        assert_same_rows(loaded_df, star.table(name).replace("", None))
