"""Shared Spark session and dataset fixtures."""

import os

import pytest

from meterlake.session import build_session
from meterlake.sources.warehouse import Warehouse
from tests.support.odd_data import write_edge_case_dataset
from tests.support.plans import assert_scalable, recorded_plans

# Force large-table query plans on tiny inputs, and use a time zone with a fractional-hour UTC offset.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Skipping checksum files halves the system calls for the tests' many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def cluster_like(configure):
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def scalable_plans(spark, tmp_path_factory):
    """Fail the test if any executed plan cannot scale. Yields a function listing the plan nodes recorded so far."""
    with recorded_plans(spark, tmp_path_factory.mktemp("events")) as get_plan_nodes:
        yield get_plan_nodes
        assert_scalable(get_plan_nodes())


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
