import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditlake.session import build_session
from creditlake.sources.lake import Lake
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def rough_tables(sample_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write_dirty_tables(
        sample_tables, tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty_tables(sample_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write_empty_tables(
        sample_tables, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create a lake whose path requires percent-encoding."""
    return Lake(spark, str(tmp_path / "the lake+1"))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles run as multiple tasks, as they would at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
