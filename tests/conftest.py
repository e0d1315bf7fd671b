"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live in the folder named by the TEST_DATA_DIR environment variable, which
holds sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy with NULLs and repeats).
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("candlewick-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def tables_tiny() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return f"{data_dir()}/odd"
