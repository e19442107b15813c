import os
from pathlib import Path

import pytest

from adtally.session import create_local_session
from tests.awkward import write_edge_case_snapshot, write_empty_snapshot


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=8)
    session.sparkContext.setLogLevel("ERROR")
    # A half-hour offset with a DST transition in the data's range exposes time zone dependencies.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_empty_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_small_tasks(spark):
    """Disable AQE coalescing so small inputs use all shuffle partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
