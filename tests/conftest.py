from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from tests.odd_rows import with_edge_case_rows
from tests.support import SCHEMAS, DataFolder

# Each example runs a Spark job over many values, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local SparkSession with a large UTC offset, to catch jobs that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root: Path) -> DataFolder:
    """Sample tables large enough for model training."""
    return DataFolder(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_parts(data_root: Path) -> list[dict[str, pa.Table]]:
    """The smallest sample tables with edge-case rows and hot keys added, split into three batches."""
    return with_edge_case_rows(data_root / "sf0.001", parts=3)


@pytest.fixture(scope="session")
def odd_data(
    odd_parts: list[dict[str, pa.Table]], tmp_path_factory: pytest.TempPathFactory
) -> DataFolder:
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    for batch in odd_parts:
        folder.add(**batch)
    return folder


@pytest.fixture
def data(tmp_path: Path) -> DataFolder:
    """Empty tables for a test to populate."""
    folder = DataFolder(tmp_path / "data")
    folder.add(**{table: [] for table in SCHEMAS})
    return folder


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
