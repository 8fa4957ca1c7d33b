import os

import pytest

from tests.awkward import build_edge_case_tables
from tests.building import write_tables
from vitalgrid.session import build_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving to verify that results don't depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def no_deaths(tmp_path_factory) -> str:
    """Return a dataset in which only the cause list, state and county tables are populated."""
    return write_tables(tmp_path_factory.mktemp("no_deaths"))


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_option(spark):
    """Yield a function that sets a Spark session option for the rest of the test."""
    overridden_keys = set()

    def set_conf(name: str, value: object) -> None:
        overridden_keys.add(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)
