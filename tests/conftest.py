import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopsignal.operators.timeline import MIN_BLOCK_ROWS_SETTING
from shopsignal.session import build_session
from shopsignal.sources.catalog import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shopsignal tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a parametrized test's selected cases in threads, as small Spark jobs are mostly idle.

    ``side_by_side(check, request)`` returns the result of ``check(**parameters)`` for this case.
    """
    futures = {}

    def get_result(check, case_request):
        if case_request.node not in futures:
            for item in request.session.items:
                if item.function is case_request.function:
                    futures[item] = pool.submit(check, **item.callspec.params)
        return futures[case_request.node].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tiny_blocks(spark):
    """Lower the hot-key threshold, so that small test inputs exercise skew handling."""
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: "5"}):
        yield


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def shop_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    """Provide the sample dataset, then the edge-case tables with hot keys split into blocks."""
    if request.param == "awkward_dir":
        request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue(request.param)
