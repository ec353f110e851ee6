from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from starloom.session import build_session, run_concurrently
from starloom.sources.warehouse import Warehouse
from starloom.storage import ScratchSpace
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), parts=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_input(spark, sample_dir, awkward_dir, empty_dir):
    """Run a check concurrently against the sample, edge-case and empty data directories."""
    return lambda check: run_concurrently(
        spark, *(partial(check, path) for path in (sample_dir, awkward_dir, empty_dir))
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    return ScratchSpace(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic query plans for large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
