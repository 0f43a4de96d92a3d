import os
import time

import pytest

from logloom.session import build_session

# Collected timestamps are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]", app_name="logloom-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def lines(spark):
    def make(values, extra=None):
        if extra is None:
            return spark.createDataFrame([(v,) for v in values], "value string")
        return spark.createDataFrame(values, extra)
    return make
