"""Shared Spark session, table folders and row builders for the tests.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table
folders (and ``odd``, small tables with nulls and repeats); tests that read them are skipped
without it.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("cohortflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def resource(rtype: str, rid: str, **fields) -> dict:
    return {"resourceType": rtype, "id": rid, **fields}


def ref(target: str) -> dict:
    return {"reference": target}


def records_df(spark, resources):
    """A ``(ref, resource_type, body)`` frame from resource dicts, as compact JSON."""
    rows = [(f"{r['resourceType']}/{r['id']}", r["resourceType"], json.dumps(r, separators=(",", ":")))
            for r in resources]
    return spark.createDataFrame(rows, "ref string, resource_type string, body string")


def lines_df(spark, rows):
    """A landed-lines frame from ``(export_seq, file_path, line_no, line)`` tuples."""
    return spark.createDataFrame(rows, "export_seq int, file_path string, line_no bigint, line string")
