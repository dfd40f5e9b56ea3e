"""Shared fixtures: the Spark session and the archives used in report tests."""

import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from logwarden import build_session
from logwarden.operators import ordering
from tests.hostile_archive import write_archive, write_hostile_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so full JIT optimization would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("logwarden-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def tiny_blocks() -> Iterator[None]:
    """Reduce the block size so that even short test files span multiple blocks."""
    with mock.patch.object(ordering, "POSITIONS_PER_BLOCK", 4):
        yield


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_hostile_archive(str(tmp_path_factory.mktemp("hostile")))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def archive(request: pytest.FixtureRequest) -> str:
    """Return the archive selected by indirect parametrization: small, medium, hostile or empty."""
    return request.getfixturevalue(f"{request.param}_archive")
