import os

import pytest

from pagesift import build_session
from pagesift.operators.ranking import DIRECT_PAIRS_SETTING
from pagesift.scratch import create_scratch_database
from tests import odd_tables
from tests.brute_force.search import ReferenceJobs
from tests.builders import write_data_folder


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("pagesift-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces the large-table join and ranking strategies."""
    session = spark.newSession()
    for key in (DIRECT_PAIRS_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(key, "-1")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset with brute-force reference implementations of the jobs."""
    return ReferenceJobs(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    """Return a dataset large enough to evaluate the trained models."""
    return ReferenceJobs(data_folder("sf0.1"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return ReferenceJobs(
        write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return ReferenceJobs(write_data_folder(tmp_path_factory.mktemp("empty")))
