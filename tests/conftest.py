import os
import tempfile

import pytest

from basketlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="basketlens-tests-")
    session = build_session("local[4]", app_name="basketlens-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="basketlens-test-")
