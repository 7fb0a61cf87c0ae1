"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from annuary.model import COUNTRIES_SCHEMA
from annuary.session import session_builder
from annuary.storage.filesystem import Location
from tests import bodies
from tests.messy_tables import generate_messy_tables
from tests.support import make_df, write_tables

TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.01,messy-1").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("annuary-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(root / "shared"))
        .config("spark.sql.warehouse.dir", str(root / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def countries(spark: SparkSession) -> DataFrame:
    return make_df(spark, bodies.COUNTRIES, COUNTRIES_SCHEMA)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a dataset's input folder: a TEST_DATA_DIR subfolder, ``messy-<seed>`` or ``empty``."""
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if request.param.startswith("messy-"):
        tables = generate_messy_tables(int(request.param.removeprefix("messy-")))
        return write_tables(tmp_path_factory.mktemp("messy"), **tables)
    return str(data_root / request.param)
