from __future__ import annotations

import os
from pathlib import Path

import pytest

from pledgelake import build_session
from tests.awkward import generate_edge_case_site
from tests.support import write_site


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving so that zone-dependent jobs fail.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a function mapping a scale factor to its sample data path: sample("sf0.01")."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale_factor: str(root / scale_factor)


@pytest.fixture(scope="session")
def make_site(tmp_path_factory):
    """Return a factory that writes tables to a temporary directory; omitted tables are empty."""
    return lambda **tables: write_site(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture(scope="session")
def awkward(make_site):
    return make_site(**generate_edge_case_site(seed=1))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
