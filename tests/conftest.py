import os
import shutil
import tempfile

import pytest

from contractlens.session import build_session

# Folder holding the sf0.001, sf0.01, sf0.1 and odd snapshots.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="contractlens-test-")
    session = build_session("local[8]", 8, extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")
