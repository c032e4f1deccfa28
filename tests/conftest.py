import os

import pytest

from starcast.session import build_session
from tests import samples
from tests.support import LARGE_DATA_CONF, session_settings, write_tables

# The tests run thousands of tiny Spark jobs, so JIT compilation time matters more than peak throughput.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Return a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the service tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with skewed keys, duplicates, nulls and synthetic preference patterns."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.build_dirty_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="class")
def selected_names(request):
    """Return the ``name`` parameter of each selected test in the requesting class."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
