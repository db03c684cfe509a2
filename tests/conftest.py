import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from staylens.session import get_spark_session
from tests.awkward import generate_edge_case_tables
from tests.support import SqlOracle, append_table_files


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_spark_session(
        "staylens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with DST, far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root) -> SqlOracle:
    """Return a SQL oracle over the sample tables at scale factor 0.01."""
    return SqlOracle(os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> SqlOracle:
    """Return a SQL oracle over small tables in which most rows are edge cases."""
    return SqlOracle(
        append_table_files(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> SqlOracle:
    return request.getfixturevalue(request.param)
