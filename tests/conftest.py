"""Shared fixtures for the Spark session and the raw test data directories."""

import os

import pytest

from gazeframe.session import build_session
from gazeframe.sources.scratch import CHECKPOINT_SETTING
from tests.odd_study import write_corrupted_study
from tests.support import LARGE_DATA_CONF, ReferenceTables, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(params=["small", "as_if_huge"])
def at_either_scale(request, spark):
    """Run a test twice: once with the small-data query plans and once with the large-data plans."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_huge" else {}):
        yield


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_study():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def study():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_study(study, tmp_path_factory):
    return write_corrupted_study(study, tmp_path_factory.mktemp("odd_study"))


@pytest.fixture(scope="session")
def tiny_plain(tiny_study):
    return ReferenceTables(tiny_study)


@pytest.fixture(scope="session")
def plain(study):
    return ReferenceTables(study)


@pytest.fixture(scope="session")
def odd_plain(odd_study):
    return ReferenceTables(odd_study)
