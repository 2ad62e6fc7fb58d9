import os
import tempfile

import pytest

from mallpulse.session import build_session
from mallpulse.sources import load_tables


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mallpulse-tests-")
    s = build_session("local[*]", app="mallpulse-tests",
                      conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables(spark, sf_dir):
    return load_tables(spark, sf_dir)


@pytest.fixture(scope="session")
def duck(sf_dir):
    from tests.oracle import duck_connection
    return duck_connection(sf_dir)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="mallpulse-case-")
