import os
from pathlib import Path

import pytest

from slipwatch.operators.hot_keys import HOT_KEY_ROWS_CONF
from slipwatch.session import build_session
from tests.hospital import Hospital, generate_dense_hospital


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests rarely run long enough to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """A session with a low hot-key threshold, so small inputs trigger skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def crowded(tmp_path_factory):
    return generate_dense_hospital(seed=1).write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Hospital().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
