from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfcast.jobs import JOBS
from shelfcast.session import get_spark
from shelfcast.settings import Settings
from shelfcast.sources.warehouse import Warehouse
from tests.odd_data import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing", "tests.guarantees")


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the jobs on the largest and the untidy samples",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = get_spark("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory, supplied) -> dict[str, str]:
    return {
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "sf0.01": str(supplied / "sf0.01"),
        "sf0.1": str(supplied / "sf0.1"),
        "untidy": str(supplied / "odd"),
    }


@pytest.fixture(scope="session")
def odd_dir(data_dirs) -> str:
    return data_dirs["odd"]


@pytest.fixture(scope="session")
def job_rows(request, spark, data_dirs):
    """Provide a function that returns a job's cached output for a dataset.

    Small jobs leave most cores idle, so the jobs for all selected tests are submitted up front and run concurrently.
    """
    executor, futures = ThreadPoolExecutor(6), {}

    def submit_job(job: str, dataset: str):
        if (job, dataset) not in futures:
            futures[job, dataset] = executor.submit(
                lambda: JOBS[job](spark, data_dirs[dataset]).toArrow()
            )
        return futures[job, dataset]

    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if {"job", "data"} <= params.keys():
            submit_job(params["job"], params["data"])
    yield lambda job, dataset: submit_job(job, dataset).result()
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(warehouse_dir=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, settings) -> Warehouse:
    return Warehouse.open(spark, settings)
