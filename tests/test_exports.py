"""Managed exports end to end on the smallest tables: full, rerun, incremental, resume checks."""

from __future__ import annotations

import dataclasses
import json
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import exports


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs)


def test_full_then_rerun_then_incremental(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    report = exports.managed_full_export(spark, sf0001, out=out)
    first = sorted(tuple(r) for r in report.select("resource_type", "origin", "n_rows").collect())
    ledger = spark.read.parquet(f"{out}/ledger")
    seq = ledger.agg(F.max("export_seq")).first()[0]
    done = {r["resource_type"] for r in ledger.filter(F.col("export_seq") == seq).collect()}
    assert "Patient" in done and "Device" not in done and len(done) == 13
    assert all(r["is_full"] for r in ledger.collect())
    # Every record written is a record of the source, written once per origin.
    written = spark.read.text(f"{out}/resources")
    assert written.groupBy("value", "origin").count().filter("count > 1").count() == 0

    files = _files(out)
    again = sorted(tuple(r) for r in exports.managed_full_export(spark, sf0001, out=out)
                   .select("resource_type", "origin", "n_rows").collect())
    assert again == first and _files(out) == files

    exports.managed_incremental_export(spark, sf0001, out=out)
    ledger = spark.read.parquet(f"{out}/ledger")
    inc = {r["resource_type"]: r for r in ledger.filter(F.col("export_seq") == seq + 1).collect()}
    full = {r["resource_type"]: r for r in ledger.filter(F.col("export_seq") == seq).collect()}
    assert inc["Patient"]["is_full"] and not inc["Condition"]["is_full"]
    assert inc["Condition"]["since"] == full["Condition"]["done_text"]


def test_resume_with_other_filters_fails(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    request = dataclasses.replace(exports.FULL_REQUEST, types=["Patient", "Condition"], hydrate=False)
    exports.managed_export(spark, sf0001, request, out)
    other = dataclasses.replace(request, filters={"Condition": [{"category": ["problem-list-item"]}]})
    with pytest.raises(ValueError, match="other filters"):
        exports.managed_export(spark, sf0001, other, out)


def test_hydrating_an_export_folder_reaches_a_fixpoint(spark, sf0001, tmp_path):
    from cohortflow.operators import hydrate as Hy
    from cohortflow.operators.rules import RULES
    from cohortflow.plans.common import records, resource_lines

    out = str(tmp_path / "hydrated")
    stats = {(r["task"], r["status"]): r["items"] for r in exports.hydrate_export_folder(spark, sf0001, out=out).collect()}
    assert {t for t, _ in stats} >= {"doc-inline", "dxr-inline", "medreq-med", "enc-loc", "pat-org"}
    added = spark.read.text(f"{out}/added")
    assert added.groupBy("value", "origin").count().filter("count > 1").count() == 0
    # Running the rules again over the export plus everything added finds nothing new.
    lines = resource_lines(spark, sf0001).filter(F.col("export_seq") == 6)
    sources = lines.select(F.concat_ws("/", "resource_type", "id").alias("ref"), "resource_type",
                           F.col("line").alias("body")).unionByName(
        added.select(F.concat_ws("/", "resource_type", F.get_json_object("value", "$.id")).alias("ref"),
                     "resource_type", F.col("value").alias("body")))
    searched = added.filter(F.col("resource_type") == "Practitioner").select(
        F.concat_ws("/", "resource_type", F.get_json_object("value", "$.id")).alias("ref"))
    again, _ = Hy.hydrate(sources, records(spark, sf0001), RULES, reverse=False, searched=searched)
    assert again.count() == 0


SMALL = dataclasses.replace(exports.FULL_REQUEST, types=["Patient", "Encounter"])


def _rows(spark, out, seq=None):
    rows = spark.read.text(f"{out}/resources")
    return sorted((r["resource_type"], r["origin"], r["value"]) for r in rows.collect() if seq in (None, r["export_seq"]))


def _texts(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect()) if os.path.isdir(path) else []


def test_adding_a_type_keeps_hydrated_rows_and_deletes_nothing_live(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    exports.managed_export(spark, sf0001, SMALL, out)
    before, gone = _rows(spark, out), _texts(spark, f"{out}/tombstones")
    more = dataclasses.replace(SMALL, types=["Patient", "Encounter", "Condition"])
    exports.managed_export(spark, sf0001, more, out)
    after = _rows(spark, out)
    assert set(before) < set(after) and len(set(after)) == len(after)
    live = {f"{json.loads(v)['resourceType']}/{json.loads(v)['id']}" for _, _, v in after}
    deleted = [e["request"]["url"] for b in _texts(spark, f"{out}/tombstones") for e in json.loads(b)["entry"]]
    assert set(gone) <= set(_texts(spark, f"{out}/tombstones")) and not live & set(deleted)


def test_an_interrupted_export_resumes_to_the_same_rows(spark, sf0001, tmp_path, monkeypatch):
    whole, parted = str(tmp_path / "whole"), str(tmp_path / "parted")
    exports.managed_export(spark, sf0001, SMALL, whole)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(exports.Hy, "hydrate", stop)
        with pytest.raises(InterruptedError):
            exports.managed_export(spark, sf0001, SMALL, parted)
    later = dataclasses.replace(SMALL, started_at="2024-07-09T00:00:00Z")
    exports.managed_export(spark, sf0001, later, parted)
    assert _rows(spark, parted) == _rows(spark, whole)
    for name, column in (("new_patients", "patient_id"), ("ledger", "resource_type")):
        held = [sorted(r[0] for r in spark.read.schema(f"{column} string").parquet(f"{out}/{name}").collect())
                for out in (whole, parted)]
        assert held[0] == held[1]


def test_the_next_week_is_a_new_export_and_created_mode_takes_undated_types_whole(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    week = dataclasses.replace(exports.INCREMENTAL_REQUEST, types=["Patient", "Condition", "Encounter"], hydrate=False,
                               since="2023-01-01T00:00:00Z", since_mode="created")
    exports.managed_export(spark, sf0001, week, out)
    exports.managed_export(spark, sf0001, dataclasses.replace(week, started_at="2024-07-15T00:00:00Z"), out)
    ledger = spark.read.parquet(f"{out}/ledger").collect()
    first, second = sorted({r["export_seq"] for r in ledger})
    full = {r["resource_type"]: r["is_full"] for r in ledger if r["export_seq"] == first}
    assert full == {"Patient": True, "Condition": False, "Encounter": True}
    assert _rows(spark, out, first) == _rows(spark, out, second)
    every = str(tmp_path / "every")
    exports.managed_export(spark, sf0001, dataclasses.replace(week, since=None), every)
    encounters = lambda rows: [r for r in rows if r[0] == "Encounter"]
    assert encounters(_rows(spark, out, first)) == encounters(_rows(spark, every))
    assert len(_rows(spark, out, first)) < len(_rows(spark, every))


def test_any_cohort_can_be_exported(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    patients = exports.co.patients(exports.records(spark, sf0001)).select("patient_id").orderBy("patient_id").limit(3)
    request = dataclasses.replace(SMALL, types=["Patient"], hydrate=False)
    exports.managed_export(spark, sf0001, request, out, cohort=patients)
    assert [json.loads(v)["id"] for *_, v in _rows(spark, out)] == sorted(r[0] for r in patients.collect())


def _deleted(spark, out, seq):
    path = f"{out}/tombstones/export_seq={seq}"
    return {e["request"]["url"] for b in _texts(spark, path) for e in json.loads(b)["entry"]}


def test_cohorts_in_one_folder_delete_only_their_own_records(spark, sf0001, tmp_path):
    out = str(tmp_path / "exports")
    recs = exports.records(spark, sf0001)
    everyone = [r[0] for r in exports.co.patients(recs).select("patient_id").orderBy("patient_id").collect()]
    few = lambda ids: spark.createDataFrame([(i,) for i in ids], "patient_id string")
    full = dataclasses.replace(SMALL, hydrate=False)
    roster = dataclasses.replace(full, nickname="roster")
    suffix = exports.co.group_members(recs).agg(F.min("group_id")).first()[0][-3:]
    group = dataclasses.replace(full, nickname="group", group_suffix=suffix)
    exports.managed_export(spark, sf0001, full, out)
    first = spark.read.parquet(f"{out}/ledger").agg(F.max("export_seq")).first()[0]
    live = {f"{t}/{json.loads(v)['id']}" for t, _, v in _rows(spark, out)}
    exports.managed_export(spark, sf0001, roster, out, cohort=few(everyone[:3]))
    exports.managed_export(spark, sf0001, group, out)
    assert not live & (_deleted(spark, out, first + 1) | _deleted(spark, out, first + 2))

    with pytest.raises(ValueError, match="other patients"):
        exports.managed_export(spark, sf0001, roster, out, cohort=few(everyone[:2]))
    with pytest.raises(ValueError, match="another cohort"):
        exports.managed_export(spark, sf0001, dataclasses.replace(group, nickname="roster"), out)
    # The roster's next export lacks one patient: gone from this series, and only here.
    later = dataclasses.replace(roster, started_at="2024-07-15T00:00:00Z")
    exports.managed_export(spark, sf0001, later, out, cohort=few(everyone[1:3]))
    gone = _deleted(spark, out, first + 3)
    assert f"Patient/{everyone[0]}" in gone and not gone & {f"Patient/{i}" for i in everyone[1:]}
