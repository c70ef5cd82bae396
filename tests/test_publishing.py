"""Test the output of loads and refreshes, and that reruns overwrite it."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, least, lit, nullif

from starkpi import for_role, read_star
from starkpi.plans.dashboard import access, pages, refresh
from starkpi.plans.loading import constrained_load
from starkpi.plans.preparation.jobs import sales_fact_build
from starkpi.plans.quality.keys import IntegrityError
from starkpi.plans.reports.jobs import analysis_report_run
from starkpi.roles import ROLE_ZONES
from starkpi.schema import CSV_LINES, SALES, STAR_TABLES
from starkpi.session import run_in_parallel
from starkpi.sources.parquet import read_table
from tests.support import assert_same_rows


def test_refresh_matches_pages_computed_per_role(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    stored = refresh.refresh_dashboard(star, str(tmp_path))
    assert len(stored) == 18

    def check_page(name):
        partition_dirs = {
            folder.name for folder in (tmp_path / f"{name}.parquet").glob("rol=*")
        }
        assert partition_dirs == {f"rol={role}" for role in ROLE_ZONES}
        for role in ["NOA_NEA", "Patagonia_Cuyo"]:
            expected = getattr(pages, name)(for_role(star, role))
            assert_same_rows(
                stored[name].filter(col("rol") == role).drop("rol"), expected
            )

    run_in_parallel(spark, check_page, stored)


def test_refresh_with_partial_calendar_years(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    star = star.replace(
        calendar=star.calendar.filter("fecha BETWEEN '2023-02-10' AND '2024-09-15'")
    )
    stored = refresh.refresh_dashboard(star, str(tmp_path), {"Todos": None})
    assert_same_rows(stored["yearly_summary"].drop("rol"), pages.yearly_summary(star))


@pytest.mark.parametrize(
    "spoil, message",
    [
        (
            lambda s: s.replace(agents=s.agents.union(s.agents.limit(1))),
            "dim_agente has 2 rows",
        ),
        (
            lambda s: s.with_column(
                "products", "id_producto", nullif("id_producto", lit("P1"))
            ),
            "key None",
        ),
        (
            lambda s: s.replace(calendar=s.calendar.filter("anio_mes <> '2024-02'")),
            "lacks 29 days",
        ),
        (
            lambda s: s.with_column("calendar", "dia", least("dia", lit(30))),
            "do not give fecha",
        ),
    ],
)
def test_refresh_writes_nothing_on_integrity_error(
    spark, awkward_dir, tmp_path, spoil, message
):
    with pytest.raises(IntegrityError, match=message):
        refresh.refresh_dashboard(spoil(read_star(spark, awkward_dir)), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_role_extracts_use_custom_rules(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    rules = {"Norte": ["NOA"], "Nadie": []}
    access.write_role_extracts(star, str(tmp_path))
    with pytest.raises(ValueError, match="unknown role"):
        access.write_role_extracts(star, str(tmp_path), ["AMBA"], rules)
    access.write_role_extracts(star, str(tmp_path), rules=rules)
    extracts = {
        folder.name: spark.read.parquet(str(folder))
        for folder in tmp_path.glob("*/rol=*")
    }
    assert {name: extract.columns for name, extract in extracts.items()} == {
        f"rol={r}": SALES.columns for r in rules
    }
    assert_same_rows(extracts["rol=Norte"], star.sales.filter("zona = 'NOA'"))
    assert extracts["rol=Nadie"].isEmpty()


def test_constrained_load_rejects_duplicate_keys(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    with pytest.raises(IntegrityError, match="fact_ventas"):
        constrained_load.load_with_constraints(
            star.replace(sales=star.sales.union(star.sales)), str(tmp_path), "refused"
        )
    assert not spark.catalog.databaseExists("refused")
