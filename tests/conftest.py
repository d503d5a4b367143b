"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session
    ck = tempfile.mkdtemp(prefix="tidemark-test-ck-")
    # tiny inputs: few partitions and no code generation keep per-query overhead low
    s = build_session("local[4]", 2, **{"spark.checkpoint.dir": ck, "spark.driver.memory": "4g",
                                        "spark.sql.codegen.wholeStage": "false",
                                        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2"})
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
