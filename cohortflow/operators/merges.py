"""Merged patients as one person, however many merges followed each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.fhir import PATIENT_ELEMENT_TYPES
from cohortflow.functions.jsonedit import json_editor
from cohortflow.session import checkpointed


def _pairs(a, b):
    return F.explode(F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(b).alias("a"), F.col(a).alias("b"))))


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links (a, b)``; the root is the smallest node it is connected to.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node around
    it. Links are only replaced, never multiplied, and a chain shrinks to a fraction of its length in
    each round, so long chains and large groups take few rounds.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).filter("node is not null").distinct()
    edges, before = checkpointed(links.filter("a != b").distinct()), None
    while True:
        both = edges.select(_pairs("a", "b").alias("p")).select("p.*")
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpointed(edges.join(smallest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return nodes.join(edges.withColumnsRenamed({"a": "node", "b": "root"}), "node", "left").select(
                "node", F.coalesce("root", "node").alias("root"))
        before = now


def survivors(links: DataFrame, held: DataFrame) -> DataFrame:
    """``patient_id, survivor_id`` for each patient merged into another one.

    ``links (patient_id, replaced_id)`` are merges; patients connected by them in any direction are one
    person. The survivor is a patient in ``held (patient_id)`` if there is one, preferably one that no
    other patient replaces, and of these the one with the smallest id.
    """
    groups = checkpointed(connected(links.select(F.col("patient_id").alias("a"), F.col("replaced_id").alias("b"))))
    replaced = links.filter("patient_id != replaced_id").select(F.col("replaced_id").alias("node"), F.lit(1).alias("replaced")).distinct()
    present = held.select(F.col("patient_id").alias("node"), F.lit(0).alias("absent")).distinct()
    order = F.struct(F.coalesce("absent", F.lit(1)), F.coalesce("replaced", F.lit(0)), F.col("node").alias("id"))
    first = groups.join(replaced, "node", "left").join(present, "node", "left").groupBy("root").agg(F.min(order)["id"].alias("survivor_id"))
    return groups.join(first, "root").filter("node != survivor_id").select(F.col("node").alias("patient_id"), "survivor_id")


def _renamed_udf():
    def rename(record, survivor):
        kind = record["resourceType"]
        if kind == "Patient":
            record["id"] = survivor
        else:
            record["patient" if kind in elements else "subject"]["reference"] = f"Patient/{survivor}"

    elements = set(PATIENT_ELEMENT_TYPES)
    return json_editor(rename)


def name_survivors(records: DataFrame, merged: DataFrame) -> DataFrame:
    """``records`` with a ``survivor_id`` after their ``patient_id``, which their ``body`` names too.

    A merged patient's own record takes the survivor's id. All else in the text stays, and texts of
    other patients aren't touched.
    """
    found = records.join(merged, "patient_id", "left")
    kept = found.filter("survivor_id is null").withColumn("survivor_id", F.col("patient_id"))
    changed = found.filter("survivor_id is not null").withColumn("body", _renamed_udf()(F.col("body"), F.col("survivor_id")))
    return kept.unionByName(changed)
