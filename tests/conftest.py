"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import ExitStack, contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from paddock.operators.slicing import SLICE_ROWS_SETTING
from paddock.sources.files import Location
from tests.odd_tables import write_edge_case_tables
from tests.support import Crash


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one with a half-hour offset and daylight saving.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the rest of the test."""
    with ExitStack() as cleanup:

        def set_conf(key, value):
            spark.conf.set(key, str(value))
            cleanup.callback(spark.conf.unset, key)

        yield set_conf


@pytest.fixture
def slice_rows(configure):
    """Return a function that sets the number of rows per slice for the rest of the test."""
    return partial(configure, SLICE_ROWS_SETTING)


@pytest.fixture
def places(tmp_path):
    """Return a job's input, output and state paths; ``feeder`` lists the path arguments for a feeder job."""
    paths = {
        name: str(tmp_path / name)
        for name in ("parcels", "animals", "output", "state", "totals", "dump")
    }
    return SimpleNamespace(**paths, feeder=list(paths.values())[:4])


@pytest.fixture
def crash_before(monkeypatch):
    """Return a context manager that fails a job just before it publishes a batch to the named directory."""

    @contextmanager
    def inject_crash(dir_name):
        def publish_or_crash(staged, target, publish=Location.publish_as):
            if f"/{dir_name}/batch=" in target.path:
                raise Crash(target.path)
            return publish(staged, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_as", publish_or_crash)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture(scope="session")
def registry_path(odd_dir):
    return f"{odd_dir}/schema_registry.parquet"
