"""Tests for behaviour that matters on a cluster: scans, shuffles and task retries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, udf

import starkpi
from starkpi import evaluate, for_role, read_star
from starkpi.operators.joins import join_dimensions
from starkpi.operators.ordering import with_row_number
from starkpi.operators.sampling import weighted_sample
from starkpi.plans.dashboard import drilldowns, pages
from starkpi.plans.models.cancellations import cancellation_risk
from tests.support import assert_same_rows, settings, make_star


@pytest.fixture
def star(spark, awkward_dir):
    return read_star(spark, awkward_dir)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def test_prunes_tables_and_columns_and_pushes_down_filters(star, plan):
    plan_text = plan(pages.sales_by_category(for_role(star, "Centro")))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == [
        "id_producto:string,categoria:string",
        "id_producto:string,zona:string,monto_total:decimal(14,2),estado:string",
    ]
    assert (
        "EqualTo(estado,Completada)" in plan_text
        and "EqualTo(zona,Centro)" in plan_text
    )


@pytest.mark.parametrize(
    "measure, first_day", [("total_ventas", "2024-03-01"), ("var_yoy", "2023-03-01")]
)
def test_calendar_slicer_is_pushed_down_as_date_range(star, plan, measure, first_day):
    plan_text = plan(
        evaluate(star, [measure], filters={"calendar.anio_mes": "2024-03"})
    )
    assert (
        f"GreaterThanOrEqual(fecha,{first_day})" in plan_text
        and "LessThanOrEqual(fecha,2024-03-31)" in plan_text
    )


def test_period_measures_scan_sales_once(star, plan):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*monto_total",
                plan(drilldowns.compute_daily_period_to_date(star)),
            )
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(star, plan):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*, 10, Partial",
        plan(pages.best_sellers(star)),
    )


def test_small_lookups_are_broadcast_when_only_agents_exceed_threshold(spark, plan):
    sales = [
        {
            "fecha": f"2024-{n % 12 + 1:02d}-01",
            "id_agente": f"{n * 7919 % 10**6:x}",
            "tipo_pago": f"p{n % 4}",
        }
        | ({"estado": "Anulada"} if n % 7 == 0 else {})
        for n in range(6000)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        shuffle_keys = set(
            re.findall(
                r"hashpartitioning\((\w+)",
                plan(cancellation_risk(make_star(spark, sales))),
            )
        )
    assert "id_agente" in shuffle_keys and not shuffle_keys & {
        "pago",
        "segmento",
        "categoria",
    }


def test_results_are_deterministic_across_task_retries(spark, as_if_large):
    @udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return True

    def build_pipeline(ids_df, inject_failure):
        sampled_df = inject_failure(
            weighted_sample(inject_failure(ids_df), "id", col("id") % 7, 1000, seed=3)
        )
        numbered_df = inject_failure(
            with_row_number(inject_failure(ids_df), [desc("id")], "place")
        )
        return inject_failure(join_dimensions(sampled_df, {"id": numbered_df}))

    ids_df = spark.range(400, numPartitions=4)
    assert_same_rows(
        build_pipeline(ids_df, lambda df: df.filter(fail_on_first_attempt("id"))),
        build_pipeline(ids_df, lambda df: df),
    )


def test_readme_examples_run(spark, data_root):
    readme = (Path(starkpi.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    exec("\n".join(examples), {"spark": spark, "data_dir": str(data_root / "sf0.001")})
