"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from civitally.session import build_session
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which contains one directory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, which must not affect any result."""
    project_root = str(Path(__file__).resolve().parents[1])
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("PYTHONPATH", project_root, prepend=os.pathsep)
        session = build_session(
            "local[*]",
            {
                "spark.driver.memory": "6g",
                # On small inputs the optimising JIT compiler costs more time than it saves.
                "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
                "spark.sql.shuffle.partitions": "8",
                "spark.sql.session.timeZone": "America/New_York",
                "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
                "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            },
        )
        session.sparkContext.setLogLevel("ERROR")
        yield session
        session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Provide an empty, isolated warehouse for each test."""
    return Warehouse(spark, str(tmp_path / "warehouse"), Views.private(spark))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session configs, and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
