import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
HERE = os.path.dirname(os.path.abspath(__file__))
for p in (ROOT, HERE):
    if p not in sys.path:
        sys.path.insert(0, p)

import helpers


@pytest.fixture(scope="session")
def spark():
    from edupanel.session import build_session

    s = build_session("local[4]", shuffle_partitions=4, app="edupanel-tests")
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir"):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edupanel-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(helpers.data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny():
    return os.path.join(helpers.data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(helpers.data_root(), "odd")
