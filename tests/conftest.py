"""Shared fixtures: a local Spark session, the sample tables and a small synthetic country with edge cases."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from carereach.runtime import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from carereach.session import build_session
from tests import country as made_up
from tests import strip


def _sample_data_dir(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{dataset_name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def country(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("country"), **made_up.TABLES)


@pytest.fixture(scope="session")
def strip_data(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("strip"), **strip.TABLES)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def beyond_broadcast(configure) -> None:
    """Disable broadcasting and lower the task size limit, so small inputs exercise the large-scale code paths."""
    configure(BROADCAST_ROWS_KEY, 0)
    configure(TASK_ROWS_KEY, 25)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def both_strategies(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("beyond_broadcast")


@pytest.fixture(params=["country", "sample_data"])
def any_data(request) -> str:
    """Parametrize a test over the synthetic edge-case dataset and the sample tables."""
    return request.getfixturevalue(request.param)
