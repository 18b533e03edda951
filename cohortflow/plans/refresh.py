"""Refresh jobs: records created since the last export, the patients of the landed rosters, and
an export that stopped early."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.fhir import CREATION_FIELDS, PATIENT_LINKED_TYPES
from cohortflow.functions.dates import utc_instant
from cohortflow.operators import cohorts as co
from cohortflow.operators import extract as ex
from cohortflow.operators import filters as flt
from cohortflow.operators import history as H
from cohortflow.operators import series
from cohortflow.plans.common import RECORD_NUMBER_SYSTEM, records, resource_lines
from cohortflow.session import checkpointed, path_exists, scratch_path
from cohortflow.sources import capabilities as caps
from cohortflow.sources import roster as ro
from cohortflow.sources import sinks
from cohortflow.sources import tables as T


def _search_parameters(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """The search parameters of each declared patient-linked type, from one small document."""
    declared: dict[str, set[str]] = {}
    for row in caps.capability_table(T.read_table(spark, root, T.SERVER_CAPABILITIES)).collect():
        if row["resource_type"] in PATIENT_LINKED_TYPES:
            declared.setdefault(row["resource_type"], set()).add(row["search_param"])
    return declared


def created_mode_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records created since each type's last matching export, for a source that doesn't track
    updates. Types whose creation date it can't search come whole.

    Writes gzipped NDJSON by type to ``out/resources`` and each type's cutoff to ``out/cutoffs``;
    ``out`` must be new. Returns ``(ref, resource_type, is_full)``. Fails if no type was ever
    exported without filters in this mode.
    """
    target = (out or scratch_path(spark, "created-refresh")).rstrip("/")
    declared = _search_parameters(spark, root)
    dated = [t for t, found in declared.items() if CREATION_FIELDS.get(t, (None, None))[1] in found - {None}]
    found = H.auto_since(H.ledger(T.read_table(spark, root, T.EXPORT_CONTEXTS)),
                         H.request_table(spark, sorted(declared)), "created")
    cutoffs = {r["resource_type"]: r["cutoff"] for r in found.collect() if r["resource_type"] in dated}
    chosen = records(spark, root).filter(F.col("resource_type").isin(*declared))
    kept = flt.since_per_type(chosen, cutoffs, "created")
    sinks.write_ndjson(kept, f"{target}/resources", mode="error", by=("resource_type",))
    spark.createDataFrame(
        [(t, cutoffs.get(t), t not in dated) for t in sorted(declared)],
        "resource_type string, cutoff string, is_full boolean").write.parquet(f"{target}/cutoffs")
    written = spark.read.text(f"{target}/resources").select(
        F.from_json("value", "resourceType string, id string").alias("j"))
    return written.select(F.concat_ws("/", "j.resourceType", "j.id").alias("ref"), F.col("j.resourceType").alias("resource_type"),
                          (~F.col("j.resourceType").isin(*dated)).alias("is_full"))


def roster_refresh_export(spark: SparkSession, root: str, previous: int = 6, since: str = "2024-02-12T09:10:00Z",
                          out: str | None = None) -> DataFrame:
    """What changed for the patients whose record numbers the CSV rosters list.

    ``(resource_type, id, patient_id, reason)``: ``patient`` for their Patient records, ``history``
    for all other records of those that export ``previous`` didn't hold or that have replaced
    another patient since, ``updated`` for the others' records updated after ``since``, and
    ``removed`` for patients of that export who are off the rosters. Fails if the rosters name
    no patient.

    Writes gzipped NDJSON to ``out/resources``, deletion Bundles to ``out/tombstones`` and the new
    patients to ``out/new_patients``; ``out`` must be new.
    """
    target = (out or scratch_path(spark, "roster-refresh")).rstrip("/")
    recs = records(spark, root)
    cells = ro.roster_cells(T.read_table(spark, root, T.ROSTER_LINES))
    cohort = checkpointed(co.cohort_by_identifier(recs, cells, RECORD_NUMBER_SYSTEM).select("patient_id"))
    if cohort.isEmpty():
        raise ValueError("The rosters name no patient")
    held = checkpointed(resource_lines(spark, root).filter(
        (F.col("export_seq") == previous) & (F.col("resource_type") == "Patient")).select("resource_type", "id", "line"))
    held_ids = held.select(F.col("id").alias("patient_id")).distinct()
    merged = co.patient_merges(recs).join(co.replaces_links(held, "line"), ["patient_id", "replaced_id"], "left_anti")
    new = checkpointed(cohort.join(held_ids, "patient_id", "left_anti").unionByName(
        cohort.join(merged, "patient_id", "left_semi")).distinct())

    chosen = recs.filter(F.col("resource_type").isin(*_search_parameters(spark, root)))
    linked = ex.with_patient_link(chosen).join(cohort, "patient_id", "left_semi").join(
        new.withColumn("is_new", F.lit(True)), "patient_id", "left")
    reason = (
        F.when(F.col("resource_type") == "Patient", F.lit("patient"))
        .when(F.col("is_new"), F.lit("history"))
        .when(flt.updated_instant() > utc_instant(since), F.lit("updated")))
    kept = checkpointed(linked.withColumn("reason", reason).filter("reason is not null").select(
        "resource_type", flt.field_text("body", "id").alias("id"), "patient_id", "reason", "body"))
    removed = held_ids.join(cohort, "patient_id", "left_anti")

    sinks.write_ndjson(kept, f"{target}/resources", mode="error", by=("resource_type",))
    sinks.write_tombstones(removed.select(
        F.lit(previous + 1).alias("export_seq"), F.concat(F.lit("Patient/"), "patient_id").alias("url")), f"{target}/tombstones", "error")
    new.write.parquet(f"{target}/new_patients")
    return kept.drop("body").unionByName(removed.select(
        F.lit("Patient").alias("resource_type"), F.col("patient_id").alias("id"), "patient_id", F.lit("removed").alias("reason")))


def refresh_group_series(spark: SparkSession, root: str, out: str | None = None,
                         names: DataFrame | None = None) -> DataFrame:
    """Refresh every Group's own series of exports, untouched by those of other Groups.

    Writes gzipped NDJSON to ``out/resources`` and deletion Bundles for patients who left to
    ``out/tombstones``, both by series and run. ``names (group_id, series)`` may name the series; by
    default each has the id of its Group. A series that belongs to another Group is refused. Returns
    ``group_id, patient_id, state, n_records`` for each member and each patient of the previous export.
    """
    target = (out or scratch_path(spark, "group-series")).rstrip("/")
    recs = records(spark, root)
    members = co.cohort_by_group(recs, everyone_key=None)
    files = checkpointed(series.previous_exports(T.read_table(spark, root, T.BULK_MANIFESTS)))
    previous = resource_lines(spark, root).filter("resource_type = 'Patient'").join(
        files.select("group_id", "source_url"), "source_url").select("group_id", "id", "line")
    patients = recs.filter("resource_type = 'Patient'").select(flt.field_text("body", "id").alias("patient_id"), "body")
    states = checkpointed(series.member_states(members, patients, previous))

    groups = states.select("group_id").distinct()
    names = checkpointed(groups.select("group_id", F.col("group_id").alias("series")) if names is None
                         else names.select("group_id", "series").join(groups, "group_id", "left_semi").distinct())
    series.claim_series(spark, target, names)
    ledger = H.ledger(T.read_table(spark, root, T.EXPORT_CONTEXTS)).select("export_seq", "resource_type", "done_at")
    cutoffs = files.select("group_id", "export_seq").distinct().join(ledger, "export_seq").drop("export_seq")
    linked = ex.with_patient_link(recs).filter("patient_id is not null").withColumn("updated_at", flt.updated_instant())
    run = F.lit(uuid.uuid4().hex).alias("run")
    fetched = checkpointed(series.records_to_fetch(linked, states, cutoffs).select("group_id", "patient_id", "resource_type", "body"))
    sinks.write_ndjson(fetched.join(names, "group_id").select("series", run, "resource_type", "body"),
                       f"{target}/resources", by=("series", "run", "resource_type"))
    left = states.filter(F.col("state").isin(series.REMOVED, series.GONE)).join(names, "group_id").select(
        "series", run, F.concat(F.lit("Patient/"), "patient_id").alias("url"))
    sinks.write_ndjson(left.withColumn("body", sinks.tombstone_bundle()), f"{target}/tombstones", by=("series", "run"))
    counts = fetched.groupBy("group_id", "patient_id").agg(F.count("*").alias("n_records"))
    return states.join(counts, ["group_id", "patient_id"], "left").fillna(0, ["n_records"])


def resume_interrupted_export(spark: SparkSession, root: str, export_seq: int = 7, out: str | None = None,
                              types: Sequence[str] | None = None, filters: Mapping[str, Sequence[str]] | None = None,
                              since: str | None = None) -> DataFrame:
    """Finish an export that stopped early: ``(resource_type, id, source)`` of all it holds then.

    Records of finished types are kept as ``landed``; those of unfinished types are ``fetched``
    again for the landed patients: all of them for patients new in this export, else those updated
    after its cutoff. ``types`` (the unfinished ones), ``filters`` and ``since`` may be given to
    state what is expected; a resume that differs from the export's own context fails.

    Each type is written to a folder of its own under ``out/resources`` and then noted in
    ``out/finished``. A rerun with the same ``out`` fetches only types that aren't noted yet.
    """
    target = (out or scratch_path(spark, "resumed-export")).rstrip("/")
    context = H.parsed_contexts(T.read_table(spark, root, T.EXPORT_CONTEXTS)).filter(
        F.col("export_seq") == export_seq).first()["c"]
    unfinished = sorted(set(context["sinceResources"] or ()) - set(context["done"] or ()))
    for name, given, own in (
            ("types", types and sorted(types), unfinished), ("cutoff", since, context["since"]),
            ("filters", filters and {t: sorted(f) for t, f in filters.items()},
             {t: sorted(f) for t, f in (context["filters"] or {}).items()})):
        if given is not None and given != own:
            raise ValueError(f"Export {export_seq} was started with other {name}: {own}, not {given}")

    landed = resource_lines(spark, root).filter(
        (F.col("export_seq") == export_seq) & ~F.col("resource_type").isin(*unfinished)
    ).select("resource_type", "id").distinct()
    patients = checkpointed(landed.filter("resource_type = 'Patient'").select(F.col("id").alias("patient_id")))
    new = T.read_table(spark, root, T.EXPORT_NEW_PATIENTS).filter(F.col("export_seq") == export_seq).select(
        "patient_id", F.lit(True).alias("is_new")).distinct()
    changed = F.lit(True) if context["since"] is None else flt.updated_instant() > utc_instant(context["since"])

    log = f"{target}/finished"
    schema = "resource_type string, path string"
    # One row per resource type.
    finished = {r["resource_type"]: r["path"] for r in spark.read.schema(schema).parquet(log).collect()} if path_exists(
        spark, log) else {}
    for rtype in unfinished:
        if rtype not in finished:
            linked = ex.with_patient_link(records(spark, root).filter(F.col("resource_type") == rtype))
            fetched = linked.join(patients, "patient_id", "left_semi").join(new, "patient_id", "left").filter(
                F.coalesce("is_new", F.lit(False)) | changed)
            # A folder of its own, so that what a failed run left behind is never read.
            finished[rtype] = f"{target}/resources/{rtype}-{uuid.uuid4().hex}"
            fetched.select(F.col("body").alias("value")).write.option("compression", "gzip").text(finished[rtype])
            spark.createDataFrame([(rtype, finished[rtype])], schema).write.mode("append").parquet(log)
    out_rows = landed.withColumn("source", F.lit("landed"))
    if not unfinished:
        return out_rows
    j = F.from_json("value", "resourceType string, id string")
    return out_rows.unionByName(spark.read.text([finished[t] for t in unfinished]).select(
        j["resourceType"].alias("resource_type"), j["id"].alias("id"), F.lit("fetched").alias("source")).distinct())
