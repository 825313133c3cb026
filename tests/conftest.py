import os
import tempfile

import pytest

from tillwatch.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tillwatch-test-")
    session = build_session(
        "local[4]", app_name="tillwatch-tests", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false", "spark.checkpoint.dir": ckpt,
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
