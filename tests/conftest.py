from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tellsign.session import build_session
from tests.hostile import generate_adversarial_tables
from tests.support import LARGE_DATA_CONF, write_tables

_MAX_CONCURRENCY = 6


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tellsign-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes timestamp arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces small inputs through the large-data code paths."""
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", params=["small", "large"])
def any_spark(request, spark, large_spark):
    return large_spark if request.param == "large" else spark


@pytest.fixture(scope="session")
def hostile():
    return generate_adversarial_tables(seed=1)


@pytest.fixture(scope="session")
def hostile_dir(spark, hostile, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), **hostile)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def _case_runner(spark):
    pool = ThreadPoolExecutor(_MAX_CONCURRENCY)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _case_runner):
    """Run a check on this case's parameter while the test's other cases run concurrently.

    On small inputs Spark's runtime is mostly overhead, so this makes a parametrized test several
    times faster. Each case still passes or fails independently.
    """
    pool, futures_by_test = _case_runner

    def run_case(check, case):
        if request.function not in futures_by_test:
            items = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            cases = [value for item in items for value in item.callspec.params.values()]
            futures_by_test[request.function] = {
                param: pool.submit(check, param) for param in cases
            }
        future: Future = futures_by_test[request.function][case]
        return future.result()

    return run_case
