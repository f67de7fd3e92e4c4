"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ordermill.plans.warehouse import Warehouse, rebuild_gold_tables, store_silver
from ordermill.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ordermill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(settings):
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(originals.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def tables_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward tables"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small_shop(spark, tmp_path_factory):
    """Build a shared warehouse from `samples.SAMPLE_LINES`. Tests must treat it as read-only."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("small_shop"))
    store_silver(warehouse, samples.bronze(spark, samples.SAMPLE_LINES))
    rebuild_gold_tables(warehouse)
    return warehouse
