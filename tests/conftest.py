import os
from contextlib import contextmanager

import pytest

from pagetide import storage
from pagetide.operators import skew
from pagetide.session import build_session
from pagetide.sources.tables import SCHEMAS
from tests import samples


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task to mimic retries on a cluster.
    session = build_session("pagetide tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_slices(monkeypatch):
    """Force the operators to split hot keys even in tables with only a few rows."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects and expects a crash just before or after a publish.

    Only publishes into the given folder are affected.
    """
    original_publish = storage.publish_once

    @contextmanager
    def inject_crash(folder_name: str, when: str):
        def publish_with_crash(spark, parent, name, write):
            def write_then_crash(folder):
                write(folder)
                raise RuntimeError("made-up crash")

            if not parent.endswith(f"/{folder_name}"):
                return original_publish(spark, parent, name, write)
            original_publish(
                spark, parent, name, write if when == "after" else write_then_crash
            )
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(storage, "publish_once", publish_with_crash)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with ties, nulls, duplicates, hot keys and malformed text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
