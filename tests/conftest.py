from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftgate.session import build_session
from tests.hostile import build_adversarial_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return build_adversarial_warehouse(seed=1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
