"""Shared fixtures: a local Spark session and the folders of sample tables.

The folder holding the samples (``sf0.001``, ``sf0.01``, ``sf0.1``) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from forgelens.schemas import SOURCE_SCHEMAS
from forgelens.sources import Sources

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("forgelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="forgelens-ckpt-"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="forgelens-test-")


def ts(text: str | None) -> datetime | None:
    """A wall time from ``YYYY-MM-DD[ HH:MM[:SS]]`` text."""
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(text)


def make_sources(spark, **tables) -> Sources:
    """In-memory sources: every table given as a list of tuples, the rest empty."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, schema)
    return Sources.of_frames(spark, frames)
