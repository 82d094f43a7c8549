import os
import time
from pathlib import Path

import pytest

from shipseal.session import build_session
from tests import awkward_data
from tests.support import Dataset, Keyring


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone to catch time zone dependence. Collected timestamps are in UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # The remaining settings only speed up the many small jobs in a test run.
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def keyring(tmp_path_factory):
    return Keyring(tmp_path_factory.mktemp("keys"))


@pytest.fixture(scope="session")
def sample(spark):
    """Return the shared sample dataset."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, keyring, tmp_path_factory):
    """Build a small dataset of edge cases."""
    return Dataset.of(
        spark, tmp_path_factory.mktemp("awkward"), **awkward_data.make_tables(keyring)
    )


@pytest.fixture(params=["awkward", "sample"])
def dataset(request):
    return request.getfixturevalue(request.param)
