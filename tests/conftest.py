"""Shared fixtures: one local Spark session and the folder of test tables.

Table-backed tests read the folder named by the ``TEST_DATA_DIR`` environment variable,
which holds one sub-folder per scale (``sf0.001``, ``sf0.01``, ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from claimsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimsmith-tests-")
    session = build_session("local[8]", app_name="claimsmith-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
