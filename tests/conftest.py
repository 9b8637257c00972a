"""Shared fixtures: a session-scoped Spark session and sample tables, and a per-test store."""

import os
from pathlib import Path

import pytest

from logloom.operators.skew import HOT_KEY_SETTING
from logloom.session import build_session
from logloom.store import Store
from tests.sample_tables import SampleTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with daylight saving time to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir, tmp_path_factory):
    """Return the sample tables at the TEST_SCALE scale factor, with edge-case rows added."""
    source_dir = data_dir / os.environ.get("TEST_SCALE", "sf0.001")
    return SampleTables.with_odd_rows(source_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_tasks(configure):
    """Set the hot-key threshold to 12 rows and stop AQE from coalescing the split partitions."""
    configure(
        {
            HOT_KEY_SETTING: "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
