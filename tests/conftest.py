"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import generate_messy_tables, write_tables
from tieout import build_session
from tieout.operators.groups import MAX_GROUP_ROWS_SETTING
from tieout.workspace import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the sample data for each scale factor."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with collisions on nearly every key and edge cases in every column."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_messy_tables(seed=7)
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_groups(set_conf) -> None:
    """Force skew handling by treating any group of more than four rows as too large for one task."""
    set_conf(MAX_GROUP_ROWS_SETTING, 4)


@pytest.fixture(params=["calm", "hot"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default group size limit, and with skew handling forced."""
    if request.param == "hot":
        request.getfixturevalue("hot_groups")
