import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A test-data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    from ledgerwise.session import build_session

    s = build_session(master="local[4]", shuffle_partitions=8, spark__driver__memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lw-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
