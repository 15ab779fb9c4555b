"""Shared fixtures: one local session and the folders of the catalogue tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from reelhouse.session import apply_recommended_conf


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    apply_recommended_conf(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def schema(spark, scratch) -> str:
    """A schema of the catalog for the tables of one test."""
    name = f"case_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{scratch}/{name}'")
    return name


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="reelhouse-case-")
