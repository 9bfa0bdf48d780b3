"""Shared fixtures for the Spark session and input table directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.session import build_session
from riskloom.settings import BROADCAST_THRESHOLD_BYTES, SKEW_THRESHOLD_ROWS
from tests.odd_tables import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark):
    """Lower the skew and broadcast thresholds so tiny inputs exercise group splitting, salting and shuffle joins."""
    thresholds = {
        SKEW_THRESHOLD_ROWS.key: "40",
        BROADCAST_THRESHOLD_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, thresholds):
        yield


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def side_by_side(request, finished_queries):
    """Provide a function that returns `job(name)` for the current test's `name` parameter.

    The first case runs the jobs for all cases in a thread pool and caches the results. Query planning dominates
    runtime on tiny tables, so this saves minutes; each case still passes or fails independently.
    """

    def get_result(job):
        if request.function not in finished_queries:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                names = [case.callspec.params["name"] for case in cases]
                finished_queries[request.function] = {
                    name: pool.submit(job, name) for name in names
                }
        return finished_queries[request.function][
            request.node.callspec.params["name"]
        ].result()

    return get_result
