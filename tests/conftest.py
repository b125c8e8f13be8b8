from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from vendamart.runtime import build_session
from vendamart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use all cores and retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds a few thousand realistic orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a few hundred orders with nulls, duplicates, extreme values and out-of-order rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), ())
    )
