import os
import tempfile

import pytest

from gaugeline.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale's tables; TEST_DATA_DIR names their parent."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "gaugeline-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
