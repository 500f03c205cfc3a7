import os
import tempfile

import pytest

from galeframe.session import OUTPUT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folders = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="galeframe-ckpt-"),
               OUTPUT_DIR_KEY: tempfile.mkdtemp(prefix="galeframe-out-")}
    session = build_session(master="local[4]", shuffle_partitions=8, extra=folders)
    yield session
    session.stop()
