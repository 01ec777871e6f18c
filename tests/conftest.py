import os
import tempfile

import pytest

from tourlake.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[4]",
        app_name="tourlake-tests",
        conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tourlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
