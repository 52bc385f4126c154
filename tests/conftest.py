import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from modelframe.plans.matching import BLOCK_ELEMENTS_KEY
from modelframe.session import build_session
from tests.fakes import CallLog
from tests.support import NO_BROADCAST_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    # A time zone with a DST transition in March exposes accidental timestamp conversions.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def nothing_fits(spark):
    """Force large-table query plans by disabling broadcasts and using a small block size."""
    with settings(spark, NO_BROADCAST_SETTINGS | {BLOCK_ELEMENTS_KEY: 8000}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(request):
    """Run a test with both broadcast (small-table) and shuffle (large-table) plans."""
    if request.param == "shuffle":
        request.getfixturevalue("nothing_fits")


@pytest.fixture
def log(tmp_path) -> CallLog:
    return CallLog(tmp_path)


@pytest.fixture(scope="module")
def background():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, background, name):
    """Run ``check(name)`` concurrently for this test's selected cases and await the current one.

    Jobs on tiny tables are dominated by Spark overhead, so several can share the session.
    """
    (pool, futures), test_name = background, request.node.originalname

    def run(check):
        if test_name not in futures:
            cases = [
                item for item in request.session.items if item.originalname == test_name
            ]
            case_names = [case.callspec.params["name"] for case in cases]
            futures[test_name] = {
                case_name: pool.submit(check, case_name) for case_name in case_names
            }
        futures[test_name][name].result()

    return run
