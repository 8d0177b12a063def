import os
import tempfile

import pytest

from pairfold.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("pairfold-tests", master="local[8]", shuffle_partitions=8,
                    **{"spark.driver.memory": "16g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pairfold-tests-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
