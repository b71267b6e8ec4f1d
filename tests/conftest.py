from __future__ import annotations

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from pedalcast.session import build_session
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from tests.builders import write_folder
from tests.compare import connect_duckdb
from tests.messy import write_messy_folder


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="what whole queries run on: a folder under TEST_DATA_DIR, or the generated `messy` or `empty`",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST so that any result that depends on the session time zone fails its test.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test tables are tiny, so file I/O, checksums and plan descriptions dominate run time. Reduce that overhead.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    dataset = request.config.getoption("--data-set")
    if write_dataset := {"messy": write_messy_folder, "empty": write_folder}.get(
        dataset
    ):
        return write_dataset(tmp_path_factory.mktemp(dataset))
    return os.path.join(request.getfixturevalue("tables_dir"), dataset)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data_dir)


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate production-sized tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uncoalesced(spark: SparkSession, without_broadcasts: None) -> Iterator[None]:
    """Disable AQE partition coalescing as well as automatic broadcast joins so that tests can check for skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
