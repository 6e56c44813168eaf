from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from plotmill.session import build_session
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import SCHEMAS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples) -> str:
    """Return the sample data directory. Set ``TEST_TABLES`` to use another subdirectory of ``TEST_DATA_DIR``."""
    return str(samples / os.environ.get("TEST_TABLES", "sf0.01"))


@pytest.fixture(scope="session")
def duck(data_dir, tmp_path_factory):
    """Return a DuckDB connection with a view for each sample table."""
    connection = duckdb.connect(
        config={"temp_directory": str(tmp_path_factory.mktemp("duck"))}
    )
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
