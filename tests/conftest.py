"""Shared fixtures: one local Spark session, the test table folders, fresh scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *filter(None, [os.environ.get("PYTHONPATH")])]
)


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeshift-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakeshift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    """Folder of the sf0.01 tables."""
    return os.path.join(_tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    """Folder of the sf0.001 tables."""
    return os.path.join(_tables_root(), "sf0.001")


@pytest.fixture()
def scratch() -> str:
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="lakeshift-test-")


# Person rows with the awkward values CSV and equality filters must handle; rows 9 and 11
# spell the same name in composed (NFC) and decomposed (NFD) form.
PEOPLE_EDGE = [
    (1, "Alice", 34),
    (2, "alice", 1),
    (3, " Alice ", 2),
    (4, None, 3),
    (5, "", 4),
    (6, "Alice", None),
    (7, 'a,"b"', 5),
    (8, "x\ny", 6),
    (9, "Zo\u00eb", 7),
    (10, "back\\slash", 8),
    (11, "Zoe\u0308", 9),
    (12, "\tAlice", 10),
]
PEOPLE_EDGE_SCHEMA = "id bigint, name string, age bigint"


@pytest.fixture()
def people_edge(spark):
    return spark.createDataFrame(PEOPLE_EDGE, PEOPLE_EDGE_SCHEMA)
