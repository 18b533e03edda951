"""Export history: tombstones, active exports, automatic cutoffs and patient changes, on
small made-up export histories."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import cohorts as co
from cohortflow.operators import history as H
from tests.conftest import lines_df


def _context(done_types, filters=None, since=None, mode=None, incremental=(), done_at="2020-01-01T00:00:00Z"):
    return json.dumps({
        "kind": "output", "timestamp": done_at, "version": "2", "complete": True,
        "done": {t: done_at for t in done_types}, "filters": filters or {}, "since": since,
        "sinceMode": mode, "sinceResources": list(incremental),
    })


def _contexts(spark, rows):
    return spark.createDataFrame(
        [(seq, f"{seq:03d}.x", ctx) for seq, ctx in rows], "export_seq int, folder string, context string"
    )


def _resource_lines(spark, rows):
    """``(export_seq, resource_type, id)`` from ``(seq, type, id, origin)``."""
    return spark.createDataFrame([(s, t, i) for s, t, i, _ in rows], "export_seq int, resource_type string, id string")


def test_tombstones_follow_the_last_full_export(spark):
    both = ["Immunization", "Observation"]
    contexts = _contexts(spark, [
        (1, _context(both)), (2, _context(both)),
        (3, _context(["Observation"], since="2020-01-01T00:00:00Z", mode="updated", incremental=["Observation"])),
        (4, _context(both)),
    ])
    rows = (
        [(1, "Immunization", i, "export") for i in ("imm1", "imm2", "imm3")]
        + [(s, "Observation", o, "export") for s in (1, 2) for o in ("obs1", "obs2")]
        + [(s, "Observation", f"{o}.1", "members") for s in (1, 2) for o in ("obs1", "obs2")]
        + [(2, "Immunization", i, "export") for i in ("imm1", "imm2")]
        + [(3, "Observation", "obs3", "export"), (3, "Observation", "obs3.1", "members")]
        + [(4, "Immunization", "imm2", "export"), (4, "Observation", "obs1", "export"),
           (4, "Observation", "obs1.1", "members")]
    )
    lines = _resource_lines(spark, rows)
    ledger = H.ledger(contexts)

    def tombs(seq):
        return sorted((r["resource_type"], r["id"]) for r in H.deleted_resources(lines, ledger, seq).collect())

    assert tombs(2) == [("Immunization", "imm3")]
    assert tombs(4) == [("Immunization", "imm1"), ("Observation", "obs2"), ("Observation", "obs2.1"),
                        ("Observation", "obs3"), ("Observation", "obs3.1")]


@pytest.mark.parametrize("upto,active", [
    (1, [1]), (2, [1, 2]), (3, [1, 2, 3]), (4, [1, 3, 4]), (5, [5]),
])
def test_active_exports(spark, upto, active):
    history = [
        (1, _context(["Condition"], {"Condition": ["code=1234"]})),
        (2, _context(["Condition"], {"Condition": ["severity=abcd"]})),
        (3, _context(["Condition"], {"Condition": ["code=1234"]}, since="2020-01-01T00:00:00Z", mode="updated",
                     incremental=["Condition"])),
        (4, _context(["Condition"], {"Condition": ["severity=abcd"]})),
        (5, _context(["Condition"])),
    ]
    ledger = H.ledger(_contexts(spark, history[:upto]))
    assert sorted(r["export_seq"] for r in H.active_exports(ledger).collect()) == active


def _auto(spark, history, types, filters, mode):
    ledger = H.ledger(_contexts(spark, history))
    req = H.request_table(spark, types, filters)
    return {r["resource_type"]: r["cutoff"] for r in H.auto_since(ledger, req, mode).collect()}


def test_automatic_cutoffs(spark):
    history = [
        (1, _context(["Condition"], done_at="2001-01-01T00:00:00Z")),
        (2, _context(["Condition"], {"Condition": ["A"]}, done_at="2002-02-02T00:00:00Z")),
        (3, _context(["Condition"], {"Condition": ["A", "B"]}, done_at="2003-03-03T00:00:00Z")),
    ]
    assert _auto(spark, history, ["Condition"], {"Condition": ["A"]}, "updated")["Condition"] == "2003-03-03T00:00:00Z"
    assert _auto(spark, history, ["Condition"], {"Condition": ["B"]}, "updated")["Condition"] == "2003-03-03T00:00:00Z"
    assert _auto(spark, history, ["Condition"], {}, "updated")["Condition"] == "2001-01-01T00:00:00Z"
    history.append((4, _context(["Condition"], since="2001-01-01T00:00:00Z", mode="updated",
                                incremental=["Condition"], done_at="2004-04-04T00:00:00Z")))
    assert _auto(spark, history, ["Condition"], {}, "updated")["Condition"] == "2004-04-04T00:00:00Z"
    assert _auto(spark, history, ["Condition"], {}, "created")["Condition"] == "2001-01-01T00:00:00Z"
    both = _auto(spark, history, ["Condition", "Device"], {}, "updated")
    assert both["Device"] is None and both["*"] is None


def test_no_match_at_all_fails(spark):
    history = [(1, _context(["Condition"], {"Condition": ["A"]}))]
    with pytest.raises(Exception, match="No earlier export matches"):
        _auto(spark, history, ["Condition"], {}, "updated")


def _patients(spark, seq, pts):
    rows = []
    for n, (pid, replaces) in enumerate(pts):
        body = {"resourceType": "Patient", "id": pid}
        if replaces:
            body["link"] = [{"type": "replaces", "other": {"reference": f"Patient/{replaces}"}}]
        rows.append((seq, f"{seq:03d}.x/Patient.000.ndjson", n + 1, json.dumps(body)))
    return lines_df(spark, rows).withColumn("resource_type", F.lit("Patient")).withColumn(
        "id", F.get_json_object("line", "$.id")
    )


def test_patient_changes(spark):
    first = _patients(spark, 1, [("1", None)])
    second = _patients(spark, 2, [("1", None), ("2", None), ("3", None)])
    third = _patients(spark, 3, [("2", "1"), ("3", None), ("4", None)])
    got = sorted(tuple(r) for r in co.cohort_changes(first, second).collect())
    assert got == [("2", "new"), ("3", "new")]
    got = sorted(tuple(r) for r in co.cohort_changes(second, third).collect())
    assert got == [("1", "deleted"), ("2", "merged"), ("2", "new"), ("4", "new")]


def test_active_resources_keep_hydrated_rows_through_the_rule_graph(spark):
    from cohortflow.operators.rules import producer_pairs

    # Made-up archive: export 1 is full for Condition and Immunization; export 2 is full for
    # Condition only, so export 1 stays active for Immunization alone.
    contexts = _contexts(spark, [
        (1, _context(["Condition", "Immunization"])),
        (2, _context(["Condition"])),
    ])
    lines = spark.createDataFrame([
        (1, "Condition", "c1", "export"),
        (1, "Immunization", "i1", "export"),
        (1, "Organization", "o1", "referenced"),     # Immunization can name an Organization
        (1, "Medication", "m1", "referenced"),       # only requests and dispenses name Medications
        (1, "PractitionerRole", "r1", "searched"),   # Immunization -> Practitioner -> roles
        (2, "Condition", "c2", "export"),
        (2, "Location", "l1", "referenced"),         # Condition -> Practitioner(Role) -> Location
        (2, "Observation", "ob1", "members"),         # nothing exported in 2 produces Observations
    ], "export_seq int, resource_type string, id string, origin string")
    producers = spark.createDataFrame(producer_pairs(), "producer string, produced string")
    active = H.active_exports(H.ledger(contexts))
    got = sorted((r["export_seq"], r["id"]) for r in H.active_resources(lines, active, producers).collect())
    assert got == [(1, "i1"), (1, "o1"), (1, "r1"), (2, "c2"), (2, "l1")]


def test_newest_version_by_numbers_of_any_size(spark):
    # Made-up versions of one record, the newest first.
    versions = ["1" + "0" * 40, "9" * 40, "0012", "11.5", "11", "9", "0", "draft", None]
    rows = [(v, json.dumps({"meta": {"versionId": v}})) for v in versions]
    for i in range(len(versions) - 1):
        lines = spark.createDataFrame(
            [("Patient", "p", line) for _, line in rows[i:i + 2]] * 2, "resource_type string, id string, line string")
        kept = H.union_dedup(lines).collect()
        assert [(r["n_copies"], json.loads(r["line"])["meta"]["versionId"]) for r in kept] in (
            [[(4, versions[i])]] if versions[i] != "draft" else [[(4, "draft")], [(4, None)]])
