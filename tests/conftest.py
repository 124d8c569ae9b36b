import os
import tempfile

import pytest

from faultcast.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="faultcast-test-")
    session = build_session("local[8]", 8, app="faultcast-tests",
                            extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "8g"})
    yield session
    session.stop()
