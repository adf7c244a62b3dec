from __future__ import annotations

import os
from pathlib import Path

import pytest

from closingbell.session import build_local_session
from closingbell.sources.warehouse import Warehouse
from tests.datasets import write_empty_copy, write_edge_case_copy
from tests.support import SMALL_PARTITION_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    derby_log = f"-Dderby.stream.error.file={temp_dir / 'derby.log'}"
    session = build_local_session(
        cores=8,
        memory="4g",
        settings={
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use a DST time zone far from the exchange's to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            # Skip the optimising JIT compiler: the suite's thousands of tiny jobs finish before it pays off.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {derby_log}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    return write_edge_case_copy(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    return write_empty_copy(small, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_tasks(spark):
    with settings(spark, SMALL_PARTITION_CONF):
        yield
