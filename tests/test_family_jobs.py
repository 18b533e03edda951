"""Family hydration jobs: what is added, by reference and by role search, and what is written."""

from __future__ import annotations

import json

from cohortflow.plans import hydration
from tests.conftest import lines_df, records_df, ref, resource


def _landed(spark, folder, records, lines=(), failed=()):
    """Made-up landed tables."""
    records_df(spark, records).write.parquet(f"{folder}/server_records.parquet")
    lines_df(spark, [(seq, path, i, json.dumps(r)) for i, (seq, path, r) in enumerate(lines)]).write.parquet(
        f"{folder}/export_lines.parquet")
    spark.createDataFrame(list(failed), "reference string, retryable boolean").write.parquet(
        f"{folder}/fetch_failures.parquet")
    return str(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _written(spark, out):
    return sorted((r["origin"], json.loads(r["value"])["id"]) for r in spark.read.text(str(out)).collect())


def test_practitioners_by_reference_and_roles_by_search(spark, tmp_path):
    def role(rid, practitioner):
        return resource("PractitionerRole", rid, practitioner=ref(f"Practitioner/{practitioner}"))

    held, searched = resource("Practitioner", "held"), resource("Practitioner", "searched")
    encounter = resource("Encounter", "e", participant=[
        {"individual": ref("Practitioner/new")}, {"individual": ref("PractitionerRole/both")},
        {"individual": ref("Practitioner/held")}, {"individual": ref("Practitioner/gone")}])
    root = _landed(
        spark, tmp_path / "landed",
        [held, searched, resource("Practitioner", "new"), resource("Practitioner", "far"),
         role("both", "new"), role("found", "held"), role("old", "searched"), role("other", "far")],
        [(1, "001.a/Encounter.001.ndjson", encounter), (2, "002.b/Encounter.001.ndjson", encounter),
         (1, "001.a/Practitioner.001.ndjson", held), (2, "002.b/Practitioner.001.ndjson", searched),
         (2, "002.b/PractitionerRole.searched.001.ndjson", role("old", "searched"))],
    )
    out = tmp_path / "out"
    assert _rows(hydration.hydrate_practitioners(spark, root, str(out))) == [
        ("Practitioner/gone", "referenced", "fatal_error", 1),
        ("Practitioner/held", "referenced", "already_done", 2),
        ("Practitioner/new", "referenced", "newly_done", 2),
        ("Practitioner/searched", "referenced", "already_done", 1),
        ("PractitionerRole/both", "referenced", "newly_done", 1),
        ("PractitionerRole/both", "searched", "newly_done", 1),
        ("PractitionerRole/found", "searched", "newly_done", 1),
    ]
    assert _written(spark, out) == [
        ("referenced", "both"), ("referenced", "new"), ("searched", "both"), ("searched", "found")]


def test_organizations_and_their_ancestors(spark, tmp_path):
    root = _landed(
        spark, tmp_path / "landed",
        [resource("Patient", "p", managingOrganization=ref("Organization/ward")),
         resource("Encounter", "e", serviceProvider=ref("Organization/ward")),
         resource("Device", "d", owner=ref("Organization/later")),
         resource("Organization", "ward", partOf=ref("Organization/top")), resource("Organization", "top"),
         resource("Organization", "unnamed")],
        failed=[("Organization/later", True)],
    )
    out = tmp_path / "out"
    assert _rows(hydration.hydrate_organizations(spark, root, str(out))) == [
        ("Organization/later", "referenced", "retry_error", 1),
        ("Organization/top", "referenced", "newly_done", 1),
        ("Organization/ward", "referenced", "newly_done", 2),
    ]
    assert _written(spark, out) == [("referenced", "top"), ("referenced", "ward")]
