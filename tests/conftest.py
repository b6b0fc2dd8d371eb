import os

import pytest

from tagtally.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # A zone with a half-hour offset and daylight saving, so any leak of
        # the session zone into dates or hours shows up.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", shuffle_partitions=8, **conf)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
