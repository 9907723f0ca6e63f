"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.tables import Source
from tallyhouse.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    SourceFolder,
    get_sample_folder,
    settings,
)

# The tests run thousands of tiny jobs, which don't benefit from large memory pages or the optimising JIT compiler.
TEST_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    catalog_folder = str(tmp_path_factory.mktemp("catalog"))
    session = build_session(
        "local[*]", {**TEST_SESSION_SETTINGS, "spark.sql.warehouse.dir": catalog_folder}
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(tmp_path: Path) -> SourceFolder:
    return SourceFolder(tmp_path / "source")


@pytest.fixture
def source(spark: SparkSession, folder: SourceFolder) -> Source:
    return Source(spark, folder.path)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def inputs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the paths of the sample, edge-case and empty source folders."""
    return {
        "sample": get_sample_folder(),
        "awkward": SourceFolder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ).path,
        "empty": SourceFolder(tmp_path_factory.mktemp("empty")).path,
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_input(request: pytest.FixtureRequest, inputs: dict[str, str]) -> str:
    return inputs[request.param]


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
