import os
import tempfile

import pytest

from gaugeflow.session import local_session

# Cut tables into many small buckets so the carried-prefix path of every scan is exercised.
SMALL_BUCKETS = "500"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugeflow-tests-")
    session = local_session("gaugeflow-tests", cores=8, shuffle_partitions=8, checkpoint_dir=scratch)
    session.conf.set("gaugeflow.scan.rowsPerBucket", SMALL_BUCKETS)
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="gaugeflow-case-")
