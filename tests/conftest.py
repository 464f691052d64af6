import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from crease.session import build_session, ensure_shared_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "crease-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_shared_root(session, tempfile.mkdtemp(prefix="crease-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir(tmp_path):
    return str(tmp_path)
