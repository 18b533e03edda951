"""Writers round-trip: NDJSON folders by type, replace mode, deletion Bundles, collections."""

from __future__ import annotations

import glob
import gzip
import json
import os

from pyspark.sql import functions as F

from cohortflow.operators.collections import bundle_collections
from cohortflow.operators.extract import with_patient_link
from cohortflow.sources import sinks
from tests.conftest import records_df, ref, resource


def _read_back(folder):
    bodies = []
    for path in glob.glob(os.path.join(folder, "**", "*.gz"), recursive=True):
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            bodies.extend(line.rstrip("\n") for line in fh)
    return bodies


def test_ndjson_round_trip_and_replace(spark, tmp_path):
    # Made-up records; numbers and unknown fields must come back exactly as written.
    first = records_df(spark, [
        resource("Patient", "p1", extra={"n": 1.50}),
        resource("Condition", "c1", subject=ref("Patient/p1"), note="naïve ✓"),
    ])
    folder = str(tmp_path / "out")
    sinks.write_ndjson(first, folder, mode="overwrite", by=("resource_type",))
    assert sorted(_read_back(folder)) == sorted(r["body"] for r in first.collect())
    assert sorted(d for d in os.listdir(folder) if d.startswith("resource_type=")) == [
        "resource_type=Condition", "resource_type=Patient"]

    second = records_df(spark, [resource("Observation", "o1")])
    sinks.write_ndjson(second, folder, mode="overwrite", by=("resource_type",))
    assert _read_back(folder) == [second.first()["body"]]
    assert "resource_type=Patient" not in os.listdir(folder)


def test_tombstone_bundles(spark, tmp_path):
    rows = spark.createDataFrame([(4, "Encounter/e1"), (4, "Encounter/e1"), (5, "Patient/p1")],
                                 "export_seq int, url string")
    folder = str(tmp_path / "tombs")
    written = sinks.write_tombstones(rows, folder)
    assert written.count() == 2
    texts = []
    for path in glob.glob(os.path.join(folder, "export_seq=*", "part-*")):
        with open(path, encoding="utf-8") as fh:
            texts.extend(json.loads(line) for line in fh if line.strip())
    urls = sorted(t["entry"][0]["request"]["url"] for t in texts)
    assert urls == ["Encounter/e1", "Patient/p1"]
    assert all(t["type"] == "transaction" and t["entry"][0]["request"]["method"] == "DELETE" for t in texts)


def test_collection_bundles_hold_every_linked_record(spark):
    # A made-up patient owning many records, which fill several Bundles.
    recs = [resource("Patient", "p1")] + [
        resource("Observation", f"o{i}", subject=ref("Patient/p1" if i % 5 else "Patient/p2/_history/2"))
        for i in range(300)
    ] + [resource("Organization", "org")]
    df = with_patient_link(records_df(spark, recs)).filter("patient_id is not null").repartition(7)
    out = {(r["patient_id"], r["part"]): r for r in bundle_collections(df, "2024-07-01T00:00:00Z", entries=50).collect()}
    assert sorted(out) == [("p1", n) for n in range(1, 6)] + [("p2", 1), ("p2", 2)]
    for pid in ("p1", "p2"):
        rows = [out[k] for k in sorted(out) if k[0] == pid]
        bundles = [json.loads(r["bundle"]) for r in rows]
        assert all(b["type"] == "collection" and b["timestamp"] == "2024-07-01T00:00:00Z" for b in bundles)
        assert [r["n_entries"] for r in rows] == [len(b["entry"]) for b in bundles]
        assert all(r["n_entries"] == 50 for r in rows[:-1])
        refs = [f"{e['resource']['resourceType']}/{e['resource']['id']}" for b in bundles for e in b["entry"]]
        assert refs == sorted(f"{r['resourceType']}/{r['id']}" for r in recs if r["resourceType"] != "Organization" and (
            (r["resourceType"] == "Patient" and r["id"] == pid)
            or r.get("subject", {}).get("reference", "").split("/")[1:2] == [pid]))


def test_files_are_few_and_of_bounded_size(spark, tmp_path):
    """A large type is split. Small ones don't leave a file for each of the 16 tasks, but one that is
    dealt to the same tasks as the large one can have as many files."""
    text = F.concat(*(F.sha2(F.concat("id", F.lit(str(i))), 512) for i in range(8)))
    rows = spark.range(20_000, numPartitions=16).select(
        F.when(F.col("id") % 100 == 0, F.concat(F.lit("T"), F.col("id") % 300)).otherwise("Observation").alias("resource_type"), text.alias("body"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        sinks.write_ndjson(rows, str(tmp_path / "out"), compress=False, by=("resource_type",))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    sizes = {d.name: [f.stat().st_size for f in d.glob("part-*")] for d in (tmp_path / "out").iterdir() if d.is_dir()}
    large = sizes.pop("resource_type=Observation")
    assert len(large) >= 5 and max(large) < 8 << 20
    assert sorted(len(files) for files in sizes.values())[:2] == [1, 1]
