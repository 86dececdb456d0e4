"""Shared fixtures: one local Spark session and the folder of landed test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from campusflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="campusflow-tests", extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="campusflow-test-ckpt-"),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """The smallest scale of the landed tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="campusflow-test-")


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples (of ``cols`` when given), for exact comparison."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
