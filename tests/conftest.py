import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from tests.support import with_read_counter
from tieout.settings import BROADCAST_BYTES, HOT_KEY_ROWS, open_session, overridden
from tieout.sources.staged import StagedTable
from tieout.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset with ties, skewed keys, boundary values and unusual text."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def staged_reads(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator that counts the rows scanned from staged table files."""
    counter = spark.sparkContext.accumulator(0)
    for name in ("_scan", "_scan_buckets"):
        scan = getattr(StagedTable, name)
        monkeypatch.setattr(
            StagedTable,
            name,
            lambda *args, scan=scan: with_read_counter(scan(*args), counter),
        )
    return counter


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: lower the hot-key threshold and disable lookup broadcasts and partition coalescing."""
    overrides = {
        HOT_KEY_ROWS: "8",
        BROADCAST_BYTES: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default config and once with the ``as_on_a_cluster`` overrides."""
    if request.param == "hot":
        request.getfixturevalue("as_on_a_cluster")
