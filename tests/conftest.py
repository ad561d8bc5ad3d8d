from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from auditweir.session import build_session
from tests.builders import write_tables
from tests.crowded_fleet import DenseFleetGenerator
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a half-hour offset and daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def crowded_tables() -> dict[str, list[dict]]:
    return DenseFleetGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def crowded_dir(
    spark: SparkSession, crowded_tables: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("crowded"), crowded_tables)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
