import os
import tempfile

import pytest

from loglens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="loglens-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loglens-test-")


def lines_df(spark, values, log_file="/data/accesslog/h1/access.log.2017-05-02-00"):
    """A line table from literal lines, numbered from 1."""
    rows = [(log_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_file STRING, line_no BIGINT, value STRING")
