"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from taxlens.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="taxlens-tests",
                      checkpoint=tempfile.mkdtemp(prefix="taxlens-test-ckpt-"))
    checkpoint_dir(s)
    yield s
