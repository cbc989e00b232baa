import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from floorpulse.session import build_session, temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # A half-hour UTC offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}"
        ),
    }
    session = build_session("floorpulse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> Path:
    """Return the path to a copy of the sample data with nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR holds no folder named odd")
    return data_root / "odd"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir", "odd_dir"])
def data_dir(request) -> Path:
    """Run a test on edge-case data (ties, boundary values, nulls), sample data and dirty sample data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )
