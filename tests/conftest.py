"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from presslake.session import build_session
from presslake.site import NOW_ENV_VAR
from presslake.sources.schemas import EXPORT_SCHEMAS
from presslake.sources.store import Store
from tests.support.awkward import generate_edge_case_exports
from tests.support.exports import AS_OF, write_exports

os.environ[NOW_ENV_VAR] = AS_OF.isoformat()

# Disable partition coalescing and automatic broadcast joins so small data runs like large data.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a UTC offset and DST, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("presslake-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(setting):
    for key, value in FORCE_SHUFFLE_CONF.items():
        setting(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_exports(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EXPORT_SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over each dataset. The edge-case data is also spread across many tasks."""
    if request.param == "awkward":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out_dir):
    """Return a function that reads a table from ``out_dir`` through a fresh ``Store``."""
    return lambda table_name: Store(spark, out_dir).table(table_name).read()
