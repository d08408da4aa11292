import os
from pathlib import Path

import pytest

from barloom.session import build_session
from barloom.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Test tables are tiny, so compiling generated code dominates the runtime; limit JIT compilation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone far from UTC to catch logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def warehouse(spark):
    return Warehouse.empty(spark)


@pytest.fixture
def tune(spark):
    """Override tuning settings for the duration of one test."""
    overridden_keys = []

    def set_conf(setting, value):
        overridden_keys.append(setting.name)
        spark.conf.set(setting.name, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
