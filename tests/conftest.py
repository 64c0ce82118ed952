import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tabsmith.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabsmith-tests-")
    session = build_session(
        app_name="tabsmith-tests", master="local[4]", checkpoint_dir=scratch,
        extra={"spark.sql.shuffle.partitions": "8",
               "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
