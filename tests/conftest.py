"""Shared Spark session and data folders for the tests.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[*]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=f"{scratch}/checkpoints",
        spark__quarry__output__dir=f"{scratch}/out",
        spark__sql__warehouse__dir=f"{scratch}/warehouse",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
