import os

import pytest

from bourse.session import build_session


@pytest.fixture(scope="session")
def spark():
    # spark.checkpoint.dir is taken from the environment's Spark settings;
    # where none is set, the library gives a local session a fresh folder.
    session = build_session(
        master="local[4]", app_name="bourse-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
