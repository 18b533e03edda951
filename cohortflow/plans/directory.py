"""The provider directory of every export: who treated its patients, where and for whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.directory import complete_exports
from cohortflow.operators.rules import rules_for
from cohortflow.plans.common import records, resource_lines
from cohortflow.session import checkpointed, path_exists, scratch_path
from cohortflow.sources import sinks

FAMILIES = ("practitioner", "location", "organization")


def complete_provider_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete each export with the practitioners, roles, locations and organizations that its records
    lead to: ``export_seq, resource_type, id, origin`` of every record this run added.

    The records are added as gzipped NDJSON under ``out/export_seq=N/resource_type=T/origin=O`` (in the
    shared checkpoint area by default). Records found there from an earlier run belong to the exports,
    so running again adds nothing.
    """
    target = (out or scratch_path(spark, "provider-directory")).rstrip("/")
    exports = resource_lines(spark, root).select(
        "export_seq", "resource_type", "id", "origin", F.col("line").alias("body"))
    if path_exists(spark, target):
        exports = exports.unionByName(spark.read.text(target).select(
            "export_seq", "resource_type", F.get_json_object("value", "$.id").alias("id"), "origin",
            F.col("value").alias("body")))
    store = records(spark, root)
    added = checkpointed(complete_exports(exports, store, rules_for(families=FAMILIES)))
    found = added.join(store, "ref").select("export_seq", "resource_type", "origin", "body")
    sinks.write_ndjson(found, target, by=("export_seq", "resource_type", "origin"))
    part = F.split("ref", "/", 2)
    return added.select("export_seq", part[0].alias("resource_type"), part[1].alias("id"), "origin")
