import os
from pathlib import Path

import pytest

from tests.dense_logs import write_dense_logs
from tests.support import write_tables
from tripline.operators import slicing
from tripline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        # The suite runs thousands of tiny jobs, so compiling code and opening files dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Results must not depend on the time zone, so use one far from UTC with a DST change in the data's range.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def sliced(monkeypatch):
    """Sample every row so that even small inputs have hot keys that trigger slicing."""
    monkeypatch.setattr(slicing, "SAMPLE_EVERY", 1)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def company_logs(sample_data):
    """Path to five weeks of logs from a few hundred hosts."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def dense_logs(tmp_path_factory):
    """Path to synthetic logs from a few hosts, with events concentrated at window boundaries."""
    return write_dense_logs(tmp_path_factory.mktemp("dense"))


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
