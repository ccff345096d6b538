"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ledgerlens-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch_dir():
    with tempfile.TemporaryDirectory(prefix="ledgerlens-test-") as path:
        yield path
