"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blocktime.plans.dataset import Dataset, Workspace
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST, to catch timezone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=1,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    return write_dirty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def medium_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the medium dataset with edge-case rows added."""
    return write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("medium"))


@pytest.fixture(scope="session")
def medium(spark, medium_dir) -> Dataset:
    return Dataset(spark, medium_dir)


@pytest.fixture
def work(spark, small_dir) -> Workspace:
    return Workspace(spark, small_dir)


@pytest.fixture(scope="module")
def side_by_side(spark, request):
    """Yield a function that returns ``run_case(session, case)``. Only one test per module may use this fixture.

    A single small job leaves most cores idle, so the first call submits all of the test's selected cases to
    a thread pool, each with its own Spark session.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def get_result(run_case, case: str):
        if not futures:
            tests = (
                item for item in request.session.items if item.module is request.module
            )
            cases = [
                item.callspec.params["case"]
                for item in tests
                if "side_by_side" in item.fixturenames
            ]
            futures.update(
                {
                    name: pool.submit(run_case, spark.newSession(), name)
                    for name in cases
                }
            )
        return futures[case].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
