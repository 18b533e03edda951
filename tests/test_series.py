"""Each Group continues its own series of exports, and only its own."""

from __future__ import annotations

import json
import os

import pytest

from cohortflow.plans import refresh
from tests.conftest import records_df, ref, resource


@pytest.fixture()
def tables(spark, tmp_path):
    """Two made-up Groups that share patient b; Group one was exported before with b and x."""
    group = lambda gid, *ids: resource("Group", gid, member=[{"entity": ref(f"Patient/{i}")} for i in ids])
    done = {"resourceType": "Condition", "subject": ref("Patient/b")}
    root = tmp_path / "tables"
    records_df(spark, [
        group("one", "a", "b", "missing"), group("two", "b"), resource("Patient", "a"), resource("Patient", "b"), resource("Patient", "x"),
        done | {"id": "old", "meta": {"lastUpdated": "2023-01-01T00:00:00Z"}}, done | {"id": "new", "meta": {"lastUpdated": "2024-03-01T00:00:00Z"}},
    ]).write.parquet(f"{root}/server_records.parquet")
    url = "https://files.example.net/Patient.ndjson"
    lines = [(4, "004.one/Patient.000.ndjson", n, json.dumps(resource("Patient", i)), url) for n, i in enumerate("bxy")]
    spark.createDataFrame(lines, "export_seq int, file_path string, line_no long, line string, source_url string").write.parquet(
        f"{root}/export_lines.parquet")
    context = {"done": {"Patient": "2024-01-01T00:00:00Z", "Condition": "2024-01-01T00:00:00Z"}, "complete": True}
    spark.createDataFrame([(4, "004.one", json.dumps(context))], "export_seq int, folder string, context string").write.parquet(
        f"{root}/export_contexts.parquet")
    manifest = {"request": "https://ehr.example.net/Group/one/$export", "output": [{"type": "Patient", "url": url}]}
    spark.createDataFrame([("m", 4, json.dumps(manifest))], "manifest_url string, export_seq int, body string").write.parquet(
        f"{root}/bulk_manifests.parquet")
    return str(root)


def test_each_series_gets_its_own_records_and_deletions(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    states = refresh.refresh_group_series(spark, tables, out).collect()
    assert sorted(map(tuple, states)) == [
        ("one", "a", "new", 1), ("one", "b", "known", 2), ("one", "x", "removed", 0), ("one", "y", "gone", 0), ("two", "b", "new", 3)]
    written = spark.read.text(f"{out}/resources").collect()
    assert sorted((r["series"], json.loads(r["value"])["id"]) for r in written) == [
        ("one", "a"), ("one", "b"), ("one", "new"), ("two", "b"), ("two", "new"), ("two", "old")]
    bundles = spark.read.text(f"{out}/tombstones").collect()
    assert sorted((r["series"], json.loads(r["value"])["entry"][0]["request"]["url"]) for r in bundles) == [
        ("one", "Patient/x"), ("one", "Patient/y")]


def test_a_series_never_changes_hands(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    names = lambda *rows: spark.createDataFrame(rows, "group_id string, series string")
    refresh.refresh_group_series(spark, tables, out, names(("one", "heart"), ("two", "lung")))
    files = {f for _, _, found in os.walk(out) for f in found}
    for taken in (names(("two", "heart")), names(("one", "new"), ("two", "new"))):
        with pytest.raises(ValueError, match="can't belong to both"):
            refresh.refresh_group_series(spark, tables, out, taken)
    assert {f for _, _, found in os.walk(out) for f in found} == files
    refresh.refresh_group_series(spark, tables, out, names(("one", "heart")))
