"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tests import shop
from tillstar.operators.frames import small_frame
from tillstar.session import build_session


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillstar tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The JVM's optimising JIT compiler is not worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with daylight saving exposes code that treats timezone-naive timestamps as local time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """``frame(rows, schema)`` builds a small DataFrame."""
    return partial(small_frame, spark)


@pytest.fixture
def folder(tmp_path):
    """``folder(name)`` returns a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def configure(spark):
    """``configure(settings)`` overrides session settings for one test."""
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
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so that tiny tables are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory):
    return shop.write(
        shop.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return shop.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_shop", "awkward_shop", "empty_shop"])
def any_shop(request):
    """Run a test against the regular, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
