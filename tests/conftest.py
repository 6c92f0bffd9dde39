import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from placesieve.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables

# Tuned for thousands of tiny jobs that each compile generated code.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn384m -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session with a DST transition in the study period and an ASCII charset, since neither may affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables, at a scale factor that gives every model enough training data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
