"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from rollbook.session import get_or_create_session
from tests import made_up
from tests.support import LARGE_DATA_CONF, DATASET_NAMES, assert_matches_sql, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths on small inputs: no broadcast joins, salted keys and many partitions."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATASET_NAMES)
def data_dir(request) -> str:
    """Parametrize over the dataset directories. The edge-case ("awkward") dataset also enables `LARGE_DATA_CONF`."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def sql_comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run `assert_matches_sql` concurrently for the module's selected cases, since each mostly waits on small jobs.

    Yields futures keyed by query and folder. The edge-case ("awkward") dataset uses a session with `LARGE_DATA_CONF`.
    """
    large_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_session.conf.set(key, value)
    paths = {
        folder: request.getfixturevalue(f"{folder}_dir") for folder in DATASET_NAMES
    }

    def compare(query, statement, folder):
        assert_matches_sql(
            query(large_session if folder == "awkward" else spark, paths[folder]),
            paths[folder],
            statement,
        )

    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        item.callspec.params
        for item in dependent_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
