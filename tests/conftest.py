import os
from pathlib import Path

import pytest

from tallyrisk.session import build_session
from tests import odd_tables
from tests.support import settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small shuffles into one task and hide partition boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory in which all tables are empty except the saved models that scoring needs at startup."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        risk_models=odd_tables.generate_all_tables()["risk_models"],
    )
