from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@pytest.fixture(scope="module")
def jvm_only(spark: SparkSession) -> Iterator[None]:
    """Fail if a written or collected plan runs Python on the executors or uses a cross or nested loop join."""

    def add_plan_check(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
            assert not any(
                node in plan
                for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    with pytest.MonkeyPatch.context() as monkeypatch:
        add_plan_check(DataFrameWriter, "parquet", lambda writer: writer._df)
        add_plan_check(type(spark.range(0)), "collect", lambda df: df)
        yield
