import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from newsriver.session import build_session

    extra = {}
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        # Tests keep their checkpoints in a private folder when the session names none.
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="newsriver-tests-")
    session = build_session("local[4]", shuffle_partitions=4, extra=extra)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
