"""Reading an archive of export folders from disk."""

from __future__ import annotations

import gzip
import json
import os

from cohortflow.sources import lines as L


def _write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines)
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write(data)
    else:
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(data)


def test_archive_folders(spark, tmp_path):
    root = str(tmp_path / "archive")
    # Made-up landed files: data, a hydrated file, an error file, a deletion Bundle, a log and
    # a leftover temporary file.
    _write(f"{root}/001.first/Patient.000.ndjson.gz",
           [json.dumps({"resourceType": "Patient", "id": f"p{i}"}) for i in range(3)], compress=True)
    _write(f"{root}/001.first/Organization.referenced.000.ndjson", [json.dumps({"resourceType": "Organization", "id": "o"})])
    _write(f"{root}/001.first/error/OperationOutcome.000.ndjson",
           [json.dumps({"resourceType": "OperationOutcome", "issue": [{"severity": "error", "code": "x"}]})])
    _write(f"{root}/002.second/deleted/Patient.000.ndjson",
           [json.dumps({"resourceType": "Bundle", "entry": [{"request": {"method": "DELETE", "url": "Patient/p1"}}]})])
    _write(f"{root}/002.second/log.000.ndjson", [json.dumps({"eventId": "kickoff"})])
    _write(f"{root}/002.second/Patient.000.ndjson.gz.tmp", ["{\"resourceType\":\"Patient\",\"id\":\"tmp\"}"])
    lines = L.read_ndjson_folder(spark, root)
    got = sorted((r["export_seq"], r["file_path"], r["line_no"]) for r in lines.collect())
    assert (1, "001.first/Patient.000.ndjson.gz", 3) in got
    assert all(not p.endswith(".tmp") for _, p, _ in got) and len(got) == 7
    resources = sorted((r["resource_type"], r["id"], r["origin"]) for r in L.resource_lines(lines).collect())
    assert resources == [("Organization", "o", "referenced"), ("Patient", "p0", "export"),
                         ("Patient", "p1", "export"), ("Patient", "p2", "export")]
    deletions = [(r["export_seq"], r["url"]) for r in L.deletion_entries(lines).collect()]
    assert deletions == [(2, "Patient/p1")]


def test_archive_without_subfolders(spark, tmp_path):
    root = str(tmp_path / "flat")
    _write(f"{root}/001.only/Condition.000.ndjson", [json.dumps({"resourceType": "Condition", "id": "c"}), ""])
    lines = L.read_ndjson_folder(spark, root)
    assert sorted((r["file_path"], r["line_no"], r["line"]) for r in lines.collect()) == [
        ("001.only/Condition.000.ndjson", 1, json.dumps({"resourceType": "Condition", "id": "c"})),
        ("001.only/Condition.000.ndjson", 2, ""),
    ]
