"""Jobs that follow references: edges, missing targets, one-hop and closure hydration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.fhir import ALREADY_DONE, NEWLY_DONE
from cohortflow.functions.refs import typed_key
from cohortflow.operators import hydrate as H
from cohortflow.operators.rules import RULES, Rule, rules_for
from cohortflow.plans.common import export_lines, failures, records, resource_lines
from cohortflow.session import scratch_path
from cohortflow.sources import lines as L
from cohortflow.sources import sinks

EPISODE_TASKS = ("docref-epofcare", "enc-epofcare", "meddisp-epofcare")
MED_TASKS = ("meddisp-med", "medreq-med")


def _held(rows: DataFrame, rtype: str) -> DataFrame:
    return rows.filter(F.col("resource_type") == rtype).select("ref")


def reference_edges(spark: SparkSession, root: str) -> DataFrame:
    """References at the medication (``med``) and episode (``episode``) rule paths."""
    rules = rules_for(tasks=MED_TASKS + EPISODE_TASKS)
    edges = H.reference_edges(records(spark, root), rules, path_prefix=True)
    task = F.when(F.col("task").isin(*MED_TASKS), F.lit("med")).otherwise(F.lit("episode"))
    return edges.select(task.alias("task"), "source_ref", "path", "pos", "reference")


def missing_medications(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    edges = H.reference_edges(recs, rules_for(tasks=MED_TASKS)).filter(F.col("target_key").isNotNull())
    missing = H.missing_references(edges, _held(recs, "Medication"))
    return (
        edges.join(missing, "target_key", "left_semi")
        .groupBy(F.col("target_key").alias("target_ref"))
        .agg(F.countDistinct("source_ref").alias("n_sources"))
    )


def _export_sources(spark: SparkSession, root: str, export_seq: int) -> DataFrame:
    """Resource lines of one export as ``(ref, resource_type, body)``; repeats are kept."""
    lines = L.resource_lines(export_lines(spark, root).filter(F.col("export_seq") == export_seq))
    return lines.select(F.concat_ws("/", "resource_type", "id").alias("ref"), "resource_type",
                        F.col("line").alias("body"))


def hydrate_medications(spark: SparkSession, root: str, export_seq: int = 6,
                        out: str | None = None) -> DataFrame:
    """Medications named by one export's requests and dispenses, once each, with a status.

    Newly found Medications are appended to the export folder as a ``Medication.referenced``
    gzipped NDJSON file under ``out`` (a fresh folder in the shared checkpoint area by default).
    """
    src = _export_sources(spark, root, export_seq)
    recs = records(spark, root)
    rules = rules_for(tasks=MED_TASKS)
    edges = H.reference_edges(src.filter(F.col("resource_type").isin("MedicationRequest", "MedicationDispense")), rules)
    missing = H.missing_references(edges, _held(src, "Medication"))
    resolved = H.resolve_targets(missing, recs, failures(spark, root))
    found = resolved.filter(F.col("status") == NEWLY_DONE).join(
        recs.select(F.col("ref").alias("target_key"), "resource_type", "body"), "target_key"
    )
    target = out or scratch_path(spark, "hydrate-medications")
    sinks.write_ndjson(found.withColumn("origin", F.lit("referenced")), target, compress=True, mode="append")
    return resolved.select(F.col("target_key").alias("target_ref"), "status")


def _targets_with_sources(edges: DataFrame, store: DataFrame, count_name: str) -> DataFrame:
    followable = edges.filter(F.col("target_key").isNotNull())
    counted = followable.groupBy("target_key").agg(F.countDistinct("source_ref").alias(count_name))
    found = H.resolve_targets(counted.select("target_key"), store)
    return counted.join(found.select("target_key", "found"), "target_key").select(
        F.col("target_key").alias("target_ref"), "found", count_name
    )


def hydrate_episodes(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    edges = H.reference_edges(recs, rules_for(tasks=EPISODE_TASKS))
    return _targets_with_sources(edges, recs, "n_sources")


def practrole_practitioners(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    edges = H.reference_edges(recs, rules_for(tasks=("practrole-pract",)))
    return _targets_with_sources(edges, recs, "n_roles")


def report_results_hydration(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    edges = H.reference_edges(recs, rules_for(tasks=("dxr-results",)))
    return _targets_with_sources(edges, recs, "n_reports")


def _closure_edges(store: DataFrame, rule: Rule) -> DataFrame:
    edges = H.reference_edges(store.filter(F.col("resource_type") == rule.source), [rule])
    return edges.filter(F.col("target_key").isNotNull()).select(
        F.col("source_ref").alias("src"), F.col("target_key").alias("dst")
    ).distinct()


def observation_members_closure(spark: SparkSession, root: str) -> DataFrame:
    """Observations reached from report results through ``hasMember``, with fewest hops."""
    recs = records(spark, root)
    starts = (
        H.reference_edges(recs, rules_for(tasks=("dxr-results",)))
        .filter(F.col("target_key").isNotNull())
        .select(F.col("target_key").alias("node")).distinct()
    )
    member_rule = rules_for(tasks=("obs-members",))[0]
    reached = H.closure_depths(starts, _closure_edges(recs, member_rule))
    found = H.resolve_targets(reached.select(F.col("node").alias("target_key")), recs)
    return reached.join(found.withColumnRenamed("target_key", "node"), "node").select(
        F.col("node").alias("obs_ref"), F.col("found").alias("present"), F.col("depth").cast("int")
    )


def hydrate_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations named by the nine location rules, plus all their ``partOf`` ancestors."""
    recs = records(spark, root)
    direct_rules = [r for r in rules_for(families=("location",)) if not r.closure]
    direct = (
        H.reference_edges(recs, direct_rules).filter(F.col("target_key").isNotNull())
        .select(F.col("target_key").alias("node")).distinct()
    )
    part_of = rules_for(tasks=("loc-loc",))[0]
    reached = H.closure_depths(direct, _closure_edges(recs, part_of))
    found = H.resolve_targets(reached.select(F.col("node").alias("target_key")), recs)
    return (
        reached.join(found.withColumnRenamed("target_key", "node"), "node")
        .select(F.col("node").alias("target_ref"), "found", (F.col("depth") == 0).alias("direct"))
    )


def partof_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ``partOf`` ancestor of every Location and Organization, with fewest hops."""
    recs = records(spark, root)
    edges = _closure_edges(recs, rules_for(tasks=("loc-loc",))[0]).unionByName(
        _closure_edges(recs, rules_for(tasks=("org-org",))[0])
    )
    pairs = H.ancestor_pairs(edges)
    found = H.resolve_targets(pairs.select(F.col("ancestor").alias("target_key")).distinct(), recs)
    return pairs.join(found.withColumnRenamed("target_key", "ancestor"), "ancestor").select(
        F.col("node").alias("ref"), F.col("ancestor").alias("ancestor_ref"),
        F.col("depth").cast("int"), "found",
    )


def hydration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Medication-hydration outcomes per status: items and source rows with such an item."""
    recs = records(spark, root)
    edges = H.reference_edges(recs, rules_for(tasks=MED_TASKS))
    items = H.item_statuses(edges, recs, failures(spark, root))
    return items.groupBy("status").agg(
        F.count("*").alias("items"), F.countDistinct("source_ref").alias("source_rows")
    )


def hydration_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What each hydration task would find to do in each export, to choose which families to run.

    Returns ``export_seq, task, family`` and the numbers of distinct records one reference away that the
    export holds, that the source has, whose fetch can be tried again, and that are lost.
    """
    lines = resource_lines(spark, root).select("export_seq", "resource_type", "id", F.col("line").alias("body"))
    targets = lines.filter(F.col("resource_type").isin(*sorted({r.target for r in RULES})))
    gaps = H.reference_gaps(
        H.reference_edges(lines, RULES, carry=["export_seq"]),
        targets.select("export_seq", F.concat_ws("/", "resource_type", "id").alias("ref")),
        records(spark, root), failures(spark, root))
    # One row for each task.
    families = spark.createDataFrame([(r.task, r.family) for r in RULES], "task string, family string")
    return gaps.join(F.broadcast(families), "task").select(
        "export_seq", "task", "family", "n_held", "n_obtainable", "n_retry", "n_lost")


def roles_for_practitioners(spark: SparkSession, root: str) -> DataFrame:
    """Per export, store roles pointing at its held Practitioners not already searched there."""
    lines = resource_lines(spark, root, extra="practitioner struct<reference:string>")
    held = lines.filter(F.col("resource_type") == "Practitioner").select(
        "export_seq", F.col("id").alias("practitioner_id")
    ).distinct()
    searched = (
        lines.filter((F.col("resource_type") == "PractitionerRole") & (F.col("origin") == "searched"))
        .select("export_seq", F.regexp_extract(
            typed_key(F.col("j.practitioner.reference"), "Practitioner"), r"^Practitioner/(.*)$", 1
        ).alias("practitioner_id"))
        .filter(F.col("practitioner_id") != "")
        .distinct()
    )
    pending = held.join(searched, ["export_seq", "practitioner_id"], "left_anti")
    roles = records(spark, root).filter(F.col("resource_type") == "PractitionerRole").select(
        F.get_json_object("body", "$.id").alias("role_id"),
        F.regexp_extract(
            typed_key(F.get_json_object("body", "$.practitioner.reference"), "Practitioner"),
            r"^Practitioner/(.*)$", 1,
        ).alias("practitioner_id"),
    ).filter(F.col("practitioner_id") != "")
    return pending.join(roles, "practitioner_id").select("export_seq", "practitioner_id", "role_id")


def searched_practitioners(lines: DataFrame) -> DataFrame:
    """``ref`` of the Practitioners whose roles were searched before: those named by the lines
    of ``PractitionerRole.searched`` files. ``lines`` are landed lines of one export or many."""
    roles = L.resource_lines(lines.filter(L.origin_of() == "searched"), "practitioner struct<reference:string>")
    return roles.filter(F.col("resource_type") == "PractitionerRole").select(
        typed_key(F.col("j.practitioner.reference"), "Practitioner").alias("ref")
    ).filter(F.col("ref").isNotNull()).distinct()


def _complete(sources: DataFrame, store: DataFrame, rules: Sequence[Rule], failed: DataFrame, out: str,
              searched: DataFrame | None = None) -> DataFrame:
    """Follow ``rules`` from ``sources``, write the records that adds under ``out``, and report
    every key: ``target_ref, origin, status, n_sources``.

    A key named by references has one row with origin ``referenced``; its status is what became
    of its first mention, or ``already_done`` if it was held. With ``searched``, roles found by
    their practitioner have one row with origin ``searched``.
    """
    added, outcomes = H.hydrate(sources, store, rules, failures=failed, reverse=searched is not None,
                                searched=searched)
    sinks.write_ndjson(added, out, compress=True)
    resolution = F.max(F.when(F.col("status") != ALREADY_DONE, F.col("status")))
    named = outcomes.groupBy(F.col("target_key").alias("target_ref")).agg(
        F.coalesce(resolution, F.lit(ALREADY_DONE)).alias("status"), F.countDistinct("source_ref").alias("n_sources"))
    found = added.filter(F.col("origin") == "searched").select(
        F.col("ref").alias("target_ref"), F.lit(NEWLY_DONE).alias("status"), F.lit(1).cast("long").alias("n_sources"))
    rows = named.withColumn("origin", F.lit("referenced")).unionByName(found.withColumn("origin", F.lit("searched")))
    return rows.select("target_ref", "origin", "status", "n_sources")


def hydrate_organizations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Organizations named by the current records of fifteen types, and their ``partOf``
    ancestors: one row per Organization with its status and the number of records naming it.

    The Organizations found are written as gzipped NDJSON under ``out`` (a fresh folder in the
    shared checkpoint area by default).
    """
    recs = records(spark, root)
    return _complete(recs.filter(F.col("resource_type") != "Organization"), recs, rules_for(families=("organization",)),
                     failures(spark, root), out or scratch_path(spark, "hydrate-organizations"))


def hydrate_practitioners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Practitioners and roles that the archive's exports name but don't hold.

    Follows the references of thirteen types and of each role to its practitioner, and searches
    the roles of every held or added Practitioner not searched before. One row per key and
    origin with its status and the number of records naming it. The records found are written
    as gzipped NDJSON under ``out`` (a fresh folder in the shared checkpoint area by default).
    """
    rules = rules_for(families=("practitioner",))
    types = {r.source for r in rules} | {r.target for r in rules}
    held = resource_lines(spark, root).filter(F.col("resource_type").isin(*sorted(types))).select(
        F.concat_ws("/", "resource_type", "id").alias("ref"), "resource_type", F.col("line").alias("body"))
    return _complete(held, records(spark, root), rules, failures(spark, root),
                     out or scratch_path(spark, "hydrate-practitioners"),
                     searched_practitioners(export_lines(spark, root)))
