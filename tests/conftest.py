import os
import tempfile

import pytest

from prodlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="prodlens-test-ckpt-"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="prodlens-test-")
