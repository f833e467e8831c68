import os
from pathlib import Path

import pytest

from sensorloom.operators.skew import MAX_GROUP_ROWS_SETTING
from sensorloom.session import build_session
from sensorloom.sources.topics import FolderTopics
from sensorloom.sources.warehouse import Warehouse
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topics(tmp_path) -> FolderTopics:
    return FolderTopics(str(tmp_path / "topics"))


@pytest.fixture
def hot_keys(spark):
    """Exercise large-data code paths on small inputs by forcing hot-key splitting and disabling auto-broadcast joins."""
    settings = {
        MAX_GROUP_ROWS_SETTING: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
