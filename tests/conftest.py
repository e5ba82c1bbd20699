import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from staycast import cli
from staycast.session import build_session
from staycast.sources.inputs import Inputs
from staycast.sources.store import Store
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


def get_test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def running_reports(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the reports for the module's selected tests concurrently, since a single report leaves most cores idle."""

    def run_report(name: str, data_dir: str) -> pa.Table:
        return cli.discover_reports()[name](spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(6), {}
    for test in request.session.items:
        if test.module is request.module and "report_rows" in test.fixturenames:
            name, data_fixture = (
                test.callspec.params["name"],
                test.callspec.params["tables"],
            )
            futures[test.nodeid] = pool.submit(
                run_report, name, request.getfixturevalue(data_fixture)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def report_rows(
    request: pytest.FixtureRequest, running_reports: dict[str, Future]
) -> pa.Table:
    """Return the report output for the current test's ``name`` and ``tables`` parameters."""
    return running_reports.pop(request.node.nodeid).result()


@pytest.fixture
def odd_inputs(spark: SparkSession, odd_dir: str) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
