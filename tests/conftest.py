"""Shared fixtures, including a session-scoped local SparkSession and a fresh store per test."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from motelake.session import get_session
from motelake.store import SensorStore, Table

# On small test inputs, compilation and memory allocation cost more than the queries themselves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session("motelake-tests", "local[*]", **SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path) -> SensorStore:
    return SensorStore.create(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_before_publishing(monkeypatch):
    """Return a context manager that crashes a job after it writes a table's files but before it commits them."""

    @contextmanager
    def crash_before_commit(table_name: str):
        original_advance = Table._advance

        def failing_advance(table, change):
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedCrash("stopped on purpose")
            original_advance(table, change)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "_advance", failing_advance)
            yield

    return crash_before_commit
