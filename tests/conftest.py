from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from offerlens.primitives import dealing
from offerlens.session import build_session
from tests import markets
from tests.compare import get_physical_plan

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with a half-hour offset and DST to verify that results are still in UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start outside the repository so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to two days of realistic market data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return markets.write_edge_case_market(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return markets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def busy_dir(tmp_path_factory) -> str:
    return markets.write_high_volume_market(tmp_path_factory.mktemp("busy"))


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower ``ROWS_PER_TASK`` so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def started_cases():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run ``check`` concurrently for all selected cases of a test, and return this case's result.

    Query planning dominates on small data, so several concurrent jobs take little longer than one.
    """
    pool, futures = started_cases

    def run_concurrently(check):
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(check, **item.callspec.params)
        return futures[request.node].result()

    return run_concurrently
