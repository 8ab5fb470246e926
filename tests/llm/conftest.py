import os

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Return the path to a folder of realistic corpus tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
