import os
import tempfile

import pytest

from cadenza.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("cadenza-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="cadenza-test-ck-"),
                                   "spark.sql.ansi.enabled": "true"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    return os.environ["TEST_DATA_DIR"]
