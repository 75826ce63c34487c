from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Path to the sample data directory containing the corpus tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
