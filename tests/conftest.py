import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugeworks.session import build_session
from gaugeworks.workspace import Workspace
from tests.awkward import create_edge_case_folder
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST gap on 2025-03-09, which must not shift any wall-clock timestamp.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Tests run a lot of code on few rows, so the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample tables at their three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def data(tmp_path):
    """Return a data folder whose input tables are initially empty."""
    return DataFolder(tmp_path / "data")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path of a data folder populated with edge-case rows."""
    return create_edge_case_folder(tmp_path_factory.mktemp("awkward")).path


@pytest.fixture(scope="session")
def started_checks(spark):
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_checks):
    """Return a decorator that runs `check(spark, name)` and re-raises its errors, for tests parametrized by `name`.

    A job on a few rows mostly waits for Spark's scheduler, so the first case submits the checks for all
    of the test's cases to run concurrently, each in its own session.
    """
    pool, futures = started_checks

    def run_check(check):
        for item in request.session.items:
            if item.function is request.node.function and item not in futures:
                futures[item] = pool.submit(
                    check, spark.newSession(), item.callspec.params["name"]
                )
        futures[request.node].result()

    return run_check
