from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from starkpi.schema import CALENDAR, SALES
from starkpi.session import build_session
from starkpi.sources.versioned import VersionedTable
from tests import awkward_tables, side_by_side
from tests.support import LARGE_DATA_CONF, settings


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if outcome := side_by_side.get_test_outcome(pyfuncitem):
        outcome.result()
        return True
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries a failed task once, with the JVM tuned for many short queries."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starkpi-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with nulls, ties, gaps, orphaned foreign keys and malformed lines."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table except the calendar is empty."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), {CALENDAR.name: awkward_tables.calendar()}
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(
    params=[{}, {"spark.sql.autoBroadcastJoinThreshold": "-1"}],
    ids=["broadcast", "shuffled"],
)
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with automatic broadcast joins enabled, and again with them disabled."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def files_read(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Track the input files of every versioned table read during the test."""
    input_files = set()
    original_read = VersionedTable.read

    def read_and_track_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(VersionedTable, "read", read_and_track_files)
    return input_files


@pytest.fixture
def sales_read(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator counting the rows read from versioned sales tables during the test."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = VersionedTable.read
    count_row_udf = udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count_rows(*args, **kwargs):
        df = original_read(*args, **kwargs)
        return df.filter(count_row_udf()) if SALES.key in df.columns else df

    monkeypatch.setattr(VersionedTable, "read", read_and_count_rows)
    return row_count
