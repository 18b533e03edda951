"""Series of exports that belong to one Group each.

A cutoff, a new patient or a deletion only makes sense between exports of the same people. So each
Group continues its own series, compares with nothing but its own previous export, and a series never
changes hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.cohorts import replaces_links
from cohortflow.session import path_exists

NEW, MERGED, KNOWN, REMOVED, GONE = "new", "merged", "known", "removed", "gone"
_MANIFEST = "request string, output array<struct<type:string, url:string>>"


def previous_exports(manifests: DataFrame) -> DataFrame:
    """``group_id, export_seq, source_url`` of the files of each Group's latest export with Patients."""
    j = F.from_json("body", _MANIFEST)
    found = manifests.select(
        "export_seq", F.regexp_extract(j["request"], r"/Group/([^/]+)/\$export$", 1).alias("group_id"), j["output"].alias("output")
    ).filter((F.col("group_id") != "") & F.exists("output", lambda o: o["type"] == "Patient"))
    latest = found.groupBy("group_id").agg(F.max("export_seq").alias("export_seq"))
    return found.join(latest, ["group_id", "export_seq"]).select(
        "group_id", "export_seq", F.explode("output.url").alias("source_url")).distinct()


def member_states(members: DataFrame, patients: DataFrame, previous: DataFrame) -> DataFrame:
    """``group_id, patient_id, state`` for each member and each patient of the previous export.

    ``members (group_id, patient_id)`` are held by the source, as are ``patients (patient_id, body)``;
    ``previous (group_id, id, line)`` are the Patient lines of each Group's previous export. Members are
    ``new``, ``merged`` if they replace a patient they didn't replace in their previous lines, or
    ``known``. Former members are ``removed`` while the source holds them, else ``gone``.
    """
    key = ["group_id", "patient_id"]
    before = previous.select("group_id", F.col("id").alias("patient_id"), F.lit(True).alias("before")).distinct()
    replaced = replaces_links(previous, "line", carry=["group_id"])
    gained = replaces_links(patients, "body").join(members, "patient_id").join(
        replaced, [*key, "replaced_id"], "left_anti").select(*key, F.lit(True).alias("gained")).distinct()
    held = patients.select("patient_id", F.lit(True).alias("held")).distinct()
    state = (
        F.when(F.col("member") & F.col("before").isNull(), NEW).when(F.col("member") & F.col("gained"), MERGED)
        .when(F.col("member"), KNOWN).when(F.col("held"), REMOVED).otherwise(GONE))
    return members.select(*key, F.lit(True).alias("member")).join(before, key, "full_outer").join(gained, key, "left").join(
        held, "patient_id", "left").select(*key, state.alias("state"))


def records_to_fetch(records: DataFrame, states: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The ``records (resource_type, patient_id, updated_at, ...)`` that each Group needs, with ``group_id``.

    New and merged patients need all of theirs, known ones their Patient and what was updated after the
    Group's cutoff for the type. ``cutoffs (group_id, resource_type, done_at)`` has a row for each type
    that the previous export finished, so it is bounded by Groups and types; other types come whole.
    """
    wanted = states.filter(F.col("state").isin(NEW, MERGED, KNOWN))
    found = records.join(wanted, "patient_id").join(
        cutoffs.withColumn("done", F.lit(True)), ["group_id", "resource_type"], "left")
    whole = (F.col("state") != KNOWN) | (F.col("resource_type") == "Patient") | F.col("done").isNull()
    return found.filter(whole | (F.col("updated_at") > F.col("done_at"))).drop("state", "done", "done_at")


def claim_series(spark: SparkSession, out: str, names: DataFrame) -> None:
    """Note in ``out/owners`` which Group owns which series; ``names`` is ``(group_id, series)``.

    Fails if a series belongs to another Group, before anything is written.
    """
    path = f"{out}/owners"
    owned = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "group_id string, series string")
    clash = names.unionByName(owned).groupBy("series").agg(F.countDistinct("group_id").alias("n"), F.min("group_id"), F.max("group_id"))
    first = clash.filter("n > 1").first()
    if first is not None:
        raise ValueError(f"Series {first[0]} can't belong to both Group {first[2]} and Group {first[3]}")
    names.join(owned, ["group_id", "series"], "left_anti").write.mode("append").parquet(path)
