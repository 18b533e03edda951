"""Plan shapes: no cartesian products, no row-at-a-time Python, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from cohortflow.plans import exports, extraction, selection


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(selection.select_types(spark, sf001))
    scan = [line for line in plan.splitlines() if "server_records" in line and "FileScan" in line]
    assert scan and all("body" not in line for line in scan)


def test_export_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(extraction.recrawl_previous_cohort(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "export_lines" in line and "FileScan" in line]
    assert scan and "EqualTo(export_seq,6)" in scan[0]
    assert "ReadSchema: struct<export_seq:int,file_path:string,line:string>" in scan[0]


def test_earlier_patients_are_read_from_one_export(spark, tmp_path):
    """Lines of other exports are left out by the scan, before anything parses them."""
    path = str(tmp_path / "lines")
    spark.createDataFrame([(1, "Patient", "a"), (2, "Patient", "b"), (2, "Device", "c"), (3, "Patient", "d")],
                          "export_seq int, resource_type string, id string").write.parquet(path)
    ledger = spark.createDataFrame([(1, "Patient", True), (2, "Patient", True), (3, "Patient", False)],
                                   "export_seq int, resource_type string, is_full boolean")
    found = exports._previous_patients(spark.read.parquet(path), ledger, 4)
    assert [r["id"] for r in found.collect()] == ["b"]
    assert re.search(r"export_seq#\d+ = 2\)", _plan(found))
    assert exports._previous_patients(spark.read.parquet(path), ledger, 1).count() == 0
