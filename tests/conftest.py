import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from quotaflow.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app_name="quotaflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders():
    base = data_dir()
    return {"small": str(base / "sf0.001"), "medium": str(base / "sf0.01"),
            "odd": str(base / "odd")}
