"""Refresh jobs leave a finished export behind, and note texts are read in their own charset."""

from __future__ import annotations

import base64
import os

import pytest
from cohortflow.plans import refresh
from tests.conftest import ref


def _files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names)


def test_resumed_export_fetches_each_type_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "resumed")
    first = sorted(refresh.resume_interrupted_export(spark, root, out=out).collect())
    assert {r["source"] for r in first} == {"landed", "fetched"}
    files = _files(out)
    assert sorted(refresh.resume_interrupted_export(spark, root, out=out).collect()) == first
    assert _files(out) == files


@pytest.mark.parametrize("other", [
    {"types": ["Condition"]}, {"since": "2020-01-01T00:00:00Z"}, {"filters": {"Condition": ["category=problem-list-item"]}}])
def test_resume_with_other_settings_is_refused(spark, data_dir, tmp_path, other):
    with pytest.raises(ValueError, match="was started with other"):
        refresh.resume_interrupted_export(spark, os.path.join(data_dir, "sf0.001"), out=str(tmp_path / "x"), **other)


def test_roster_refresh_writes_what_it_reports(spark, data_dir, tmp_path):
    out = str(tmp_path / "roster")
    rows = refresh.roster_refresh_export(spark, os.path.join(data_dir, "sf0.001"), out=out).collect()
    removed = sum(r["reason"] == "removed" for r in rows)
    assert spark.read.text(f"{out}/resources").count() == len(rows) - removed
    assert spark.read.text(f"{out}/tombstones").count() == removed
    new = {r["patient_id"] for r in spark.read.parquet(f"{out}/new_patients").collect()}
    assert {r["patient_id"] for r in rows if r["reason"] == "history"} <= new
