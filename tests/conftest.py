"""Shared fixtures, including a local Spark session and test data directories."""

from contextlib import contextmanager

import pytest

from basketindex.session import get_session
from basketindex.sources.folders import Folder
from tests import odd_tables
from tests.support import SimulatedCrash, data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and force the large-data code paths on small inputs."""
    configure(
        {
            "spark.basketindex.broadcastBytes": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Inject a crash between a table's data write and its commit marker, and expect a failure."""

    @contextmanager
    def inject_crash(table_name, after=0, raises=SimulatedCrash):
        original_touch, written_markers = Folder.touch, []

        def failing_touch(folder, name):
            if folder.path.endswith(table_name):
                if len(written_markers) >= after:
                    raise SimulatedCrash(table_name)
                written_markers.append(name)
            original_touch(folder, name)

        with monkeypatch.context() as patch, pytest.raises(raises):
            patch.setattr(Folder, "touch", failing_touch)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
