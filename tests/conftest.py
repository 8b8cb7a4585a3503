import os
from pathlib import Path

import pytest

from tablewright import Warehouse, start_session
from tests.odd_shop import generate_edge_case_tables, write_shop_tables
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tablewright-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd_shop_dir(spark, tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("odd_shop"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def shop_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
