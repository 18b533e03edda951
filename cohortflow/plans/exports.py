"""Managed exports: one full or incremental export of a cohort, end to end, and completing an
existing export folder.

A managed export writes into an output folder of its own::

    out/resources/export_seq=N/resource_type=T/origin=O/   gzipped NDJSON records
    out/tombstones/export_seq=N/resource_type=T/           deletion Bundles
    out/log/export_seq=N/                                  bulk-style log events
    out/new_patients/export_seq=N/                         patients first seen
    out/requests/                                          what each run was asked for
    out/ledger/                                            one row per export and finished type

The steps are DataFrame jobs: cutoffs from the ledger, the cohort, patient changes, one
extraction join, watermarks, the hydration loop, note inlining, tombstones and the summary.
The ledger rows are appended last, so readers that trust the ledger never see a half-written
export. Each type is marked done only when its rows are written. A run continues the newest
export of its nickname if that is unfinished or was started at the same instant: it skips
finished types, writes the others again from the start and adds to the hydrated records. Otherwise
it is a new export. Continuing with other filters, other patients or another since setting fails.

Exports of different cohorts can share an output folder. Each nickname belongs to one cohort: all
Patients, the members of some Groups, or patients that the caller names. Cutoffs, new patients and
deletions come only from exports of the same cohort, so an export of a few patients deletes nobody
else's records.

The driver only reads the ledger (bounded by exports x resource types) and the per-type
cutoffs; records never leave the executors.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.fhir import CREATION_FIELDS, resolve_types
from cohortflow.operators import attachments as A
from cohortflow.operators import cohorts as co
from cohortflow.operators import extract as ex
from cohortflow.operators import filters as flt
from cohortflow.operators import history as H
from cohortflow.operators import hydrate as Hy
from cohortflow.operators.rules import INLINE_FAMILY, RULES, chosen_families, rules_for
from cohortflow.plans.common import export_lines, failures, records, resource_lines
from cohortflow.plans.hydration import searched_practitioners
from cohortflow.plans.notes import blobs
from cohortflow.session import checkpointed, path_exists, scratch_path
from cohortflow.sources import capabilities as caps
from cohortflow.sources import lines as L
from cohortflow.sources import sinks
from cohortflow.sources import tables as T

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "export_seq int, folder string, nickname string, resource_type string, filters array<string>, "
    "since string, since_mode string, is_full boolean, done_text string, done_at timestamp, complete boolean, "
    "cohort string"
)
REQUEST_SCHEMA = (
    "export_seq int, nickname string, started_at string, settings string, types array<string>, "
    "filters array<array<string>>, cohort string"
)


@dataclass(frozen=True)
class ExportRequest:
    """What one managed export asks for.

    ``since`` is ``None`` for a full export, ``"auto"`` for per-type cutoffs from matching
    earlier exports, or an instant. ``group_suffix`` picks the Groups whose id ends with it;
    ``None`` exports every Patient. Observations without a user filter keep the default
    categories. ``since_mode`` compares the cutoffs with ``updated`` or ``created`` dates; ``auto``
    takes the one that the source can search.
    """

    nickname: str
    started_at: str
    now: str
    types: Sequence[str] | str = "all"
    filters: Mapping[str, Sequence[Mapping[str, Sequence[str]]]] = field(default_factory=dict)
    since: str | None = None
    since_mode: str = "updated"
    group_suffix: str | None = None
    hydrate: bool = True


def _filter_texts(request: ExportRequest, rtype: str) -> list[str]:
    return sorted(flt.filter_key(alt) for alt in request.filters.get(rtype, []))


def _own_ledger(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out}/ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else None


def _settings(request: ExportRequest, cohort: DataFrame | None) -> str:
    """What must not change while an export is unfinished, as text."""
    patients = None if cohort is None else str(cohort.agg(
        F.concat_ws(":", F.count("*"), F.sum(F.xxhash64("patient_id").cast("decimal(38,0)")))).first()[0])
    return json.dumps([request.since, request.since_mode, request.group_suffix, patients])


def _cohort_name(request: ExportRequest, cohort: DataFrame | None) -> str | None:
    """What the exports of one cohort share: null for all Patients. Patients that the caller names
    go by the nickname, since a roster may change from one export to the next."""
    if cohort is not None:
        return f"patients:{request.nickname}"
    return None if request.group_suffix is None else f"group:{request.group_suffix}"


def _resume_point(spark: SparkSession, archive_ledger: DataFrame, own: DataFrame | None, request: ExportRequest,
                  settings: str, cohort: str | None, types: list[str], out: str) -> tuple[int, set[str]]:
    """The export number and the types already finished, noting what this run was asked for.

    The requests and the ledger have a row per export and type at most.
    """
    path = f"{out}/requests"
    asked = spark.read.schema(REQUEST_SCHEMA).parquet(path).collect() if path_exists(spark, path) else []
    finished = own.collect() if own is not None else []
    mine = [a for a in asked if a["nickname"] == request.nickname]
    seq, done, known = None, set(), {}
    if any(a["cohort"] != cohort for a in mine):
        raise ValueError(f"The exports named {request.nickname!r} belong to another cohort")
    if mine:
        last = max(a["export_seq"] for a in mine)
        runs = [a for a in mine if a["export_seq"] == last]
        known = {t: list(f) for a in runs for t, f in zip(a["types"], a["filters"])}
        done = {row["resource_type"] for row in finished if row["export_seq"] == last}
        if known.keys() - done or any(a["started_at"] == request.started_at for a in runs):
            seq = last
            for t in known.keys() & set(types):
                if known[t] != _filter_texts(request, t):
                    raise ValueError(f"Export {request.nickname!r} was started with other filters for {t}")
            if any(a["settings"] != settings for a in runs):
                raise ValueError(f"Export {request.nickname!r} was started with another since setting or other patients")
    if seq is None:
        last = archive_ledger.agg(F.max("export_seq")).first()[0]
        seq, done, known = max([last or 0, *(a["export_seq"] for a in asked)]) + 1, set(), {}
    new = [t for t in types if t not in known]
    if new:
        row = (seq, request.nickname, request.started_at, settings, new, [_filter_texts(request, t) for t in new], cohort)
        spark.createDataFrame([row], REQUEST_SCHEMA).write.mode("append").parquet(path)
    return seq, done


def _cutoffs(spark: SparkSession, ledger_rows: DataFrame, request: ExportRequest,
             types: list[str]) -> DataFrame:
    """``(resource_type, cutoff_text, cutoff)`` per type; Patient is always written in full."""
    if request.since is None:
        rows = [(t, None) for t in types]
    elif request.since == "auto":
        req = H.request_table(spark, types, {t: _filter_texts(request, t) for t in types})
        found = H.auto_since(ledger_rows, req, request.since_mode).filter(F.col("resource_type") != "*")
        # One row per requested type.
        rows = [(r["resource_type"], r["cutoff"]) for r in found.collect()]
    else:
        rows = [(t, request.since) for t in types]
    undated = {"Patient"}
    if request.since_mode == "created":
        undated |= {t for t in types if CREATION_FIELDS.get(t, (None, None))[1] is None}
    rows = [(t, None if t in undated else c) for t, c in rows]
    return spark.createDataFrame(rows, "resource_type string, cutoff_text string").withColumn(
        "cutoff", F.col("cutoff_text").try_cast("timestamp")
    )


def _cohort(recs: DataFrame, request: ExportRequest) -> DataFrame:
    if request.group_suffix is None:
        return co.patients(recs).select("patient_id").distinct()
    members = co.group_members(recs).filter(F.col("group_id").endswith(request.group_suffix))
    return members.select("patient_id").distinct()


def _previous_patients(lines: DataFrame, ledger_rows: DataFrame, before: int) -> DataFrame:
    """Patient lines of the latest earlier export that wrote Patient in full."""
    last = (
        ledger_rows.filter((F.col("resource_type") == "Patient") & F.col("is_full") & (F.col("export_seq") < before))
        .agg(F.max("export_seq")).first()[0]
    )
    # Given as a number, so that lines of other exports are left out before they are parsed.
    return lines.filter((F.col("resource_type") == "Patient") & (F.col("export_seq") == F.lit(last).cast("int")))


def _own_lines(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out}/resources"
    if not path_exists(spark, path):
        return None
    raw = spark.read.text(path)
    j = F.from_json("value", "resourceType string, id string")
    return raw.select(
        "export_seq", F.col("resource_type"), j["id"].alias("id"), F.col("value").alias("line"),
        F.col("origin"),
    )


def managed_export(spark: SparkSession, root: str, request: ExportRequest, out: str,
                   cohort: DataFrame | None = None) -> DataFrame:
    """Run one managed export of the landed source at ``root`` into ``out``.

    ``cohort`` (``patient_id``) names the patients, as from a roster, record numbers or an earlier
    export; without it the request's Groups do. Returns the rows written by type and origin, with
    each type's watermark. An incremental export with automatic cutoffs needs an earlier export of
    its cohort.
    """
    out = out.rstrip("/")
    started = time.perf_counter()
    recs = records(spark, root)
    contexts = T.read_table(spark, root, T.EXPORT_CONTEXTS)
    cohort = None if cohort is None else checkpointed(cohort.select("patient_id").distinct())
    cohort_name = _cohort_name(request, cohort)
    archive_ledger = H.ledger(contexts).withColumn("cohort", F.lit(None).cast("string"))
    own = _own_ledger(spark, out)
    # Only exports of the same cohort say what is new, changed or gone; landed exports hold all Patients.
    ledger_all = (archive_ledger if own is None else archive_ledger.unionByName(own)).filter(
        F.col("cohort").eqNullSafe(F.lit(cohort_name)))
    statements = T.read_table(spark, root, T.SERVER_CAPABILITIES)
    declared = caps.declared_types(statements)
    if request.since_mode == "auto":
        request = replace(request, since_mode=caps.capability_table(statements).agg(F.max("since_mode_auto")).first()[0])
    wanted = [r["resource_type"] for r in
              flt.select_types(spark.createDataFrame([(t,) for t in resolve_types(request.types)], "resource_type string"),
                               request.types, declared).collect()]
    seq, done = _resume_point(spark, archive_ledger, own, request, _settings(request, cohort), cohort_name, wanted, out)
    _step(started, "resume point")
    todo = [t for t in wanted if t not in done]
    if not todo:
        return _report(spark, out, seq)

    # Cutoffs, cohort and patient changes.
    cutoffs = _cutoffs(spark, ledger_all, request, todo)
    cohort = checkpointed(_cohort(recs, request)) if cohort is None else cohort
    _step(started, "cutoffs and cohort")
    archive = resource_lines(spark, root).select("export_seq", "resource_type", "id", "line", "origin")
    own_lines = _own_lines(spark, out)
    earlier = None
    if own_lines is not None:
        # What this export holds already: its finished types, and hydrated records of any type.
        earlier = own_lines.filter((F.col("export_seq") == seq) & (
            (F.col("origin") != "export") | F.col("resource_type").isin(*done))).select(
            F.concat_ws("/", "resource_type", "id").alias("ref"), "resource_type", F.col("line").alias("body"), "origin")
        archive = archive.unionByName(own_lines.filter(F.col("export_seq") != seq))
    current_patients = co.patients(recs).join(cohort, "patient_id", "left_semi").select(
        "resource_type", F.col("patient_id").alias("id"), F.col("body").alias("line")
    )
    changes = co.cohort_changes(_previous_patients(archive, ledger_all, seq), current_patients)
    # Read twice: for what they are owed, and to note them at the end.
    new_patients = checkpointed(changes.filter(F.col("change") == "new").select(
        F.lit(seq).alias("export_seq"), "patient_id"
    ).distinct())
    flagged = T.read_table(spark, root, T.EXPORT_NEW_PATIENTS).select("export_seq", "patient_id")
    if cohort_name is not None:
        flagged = flagged.limit(0)
    if path_exists(spark, f"{out}/new_patients"):
        flagged = flagged.unionByName(
            spark.read.schema("patient_id string, export_seq int").parquet(f"{out}/new_patients")
            .select("export_seq", "patient_id").join(F.broadcast(ledger_all.select("export_seq").distinct()), "export_seq", "left_semi"))
    owed = H.pending_backfill(ledger_all, flagged.unionByName(new_patients), todo, request.since_mode)
    _step(started, "changes")

    # One extraction join for every type.
    chosen = flt.select_types(recs, todo)
    if request.filters:
        chosen = flt.apply_type_filters(chosen, request.filters, todo)
    if "Observation" in todo and not request.filters.get("Observation"):
        chosen = flt.default_observations(chosen)
    linked = ex.with_patient_link(chosen).filter(F.col("patient_id").isNotNull())
    linked = linked.join(cohort, "patient_id", "left_semi")
    extracted = checkpointed(
        ex.extract_incremental(linked, cutoffs, owed, request.since_mode).select("ref", "resource_type", "body", "patient_id")
    )
    _step(started, "extraction")

    # Watermarks of the exported rows, taken before hydration.
    marks = H.transaction_times(extracted.select("resource_type", F.col("body").alias("line")),
                                todo, request.started_at, request.now).filter(F.col("resource_type") != "*")

    # Hydration to a fixpoint, then note inlining.
    written = extracted.select("ref", "resource_type", "body", F.lit("export").alias("origin"))
    if request.hydrate:
        added, _ = Hy.hydrate(
            extracted, recs, RULES, held=earlier, report=False,
            # Hydrated records are only written whole, so roles were searched for all of these.
            searched=None if earlier is None else earlier.filter("resource_type = 'Practitioner'").select("ref"))
        _step(started, "references followed")
        written = written.unionByName(added.select("ref", "resource_type", "body", "origin"))
        notes = written.filter(F.col("resource_type").isin(*A.NOTE_TYPES))
        resolved = A.resolve(A.classify(A.attachment_rows(notes)), blobs(spark, root), failures(spark, root))
        written = written.filter(~F.col("resource_type").isin(*A.NOTE_TYPES)).unionByName(
            A.inline(notes, resolved).drop("changed"))
    if earlier is not None:
        written = written.unionByName(earlier.filter("origin <> 'export'"))
    written = checkpointed(written.withColumn("export_seq", F.lit(seq)))
    _step(started, "hydration and inlining")
    (
        written.select("export_seq", "resource_type", "origin", F.col("body").alias("value"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip").partitionBy("export_seq", "resource_type", "origin")
        .text(f"{out}/resources")
    )
    _step(started, "resources written")

    # The ledger rows this export will append, used for tombstones before they are written.
    folder = f"{seq:03d}.{request.nickname}"
    new_rows = marks.join(cutoffs, "resource_type").select(
        F.lit(seq).alias("export_seq"), F.lit(folder).alias("folder"), F.lit(request.nickname).alias("nickname"),
        "resource_type",
        _filters_column(request, todo),
        F.col("cutoff_text").alias("since"),
        F.lit(None if request.since is None else request.since_mode).cast("string").alias("since_mode"),
        F.col("cutoff").isNull().alias("is_full"),
        F.date_format(F.to_utc_timestamp("watermark", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("done_text"),
        F.col("watermark").alias("done_at"),
        F.lit(True).alias("complete"),
        F.lit(cohort_name).cast("string").alias("cohort"),
    )
    new_rows = checkpointed(new_rows)
    _step(started, "watermarks")

    # Tombstones for the types that this run wrote in full.
    all_lines = archive.select("export_seq", "resource_type", "id").unionByName(
        written.select("export_seq", "resource_type", F.get_json_object("body", "$.id").alias("id"))
    )
    tombs = H.deleted_resources(all_lines, ledger_all.select(*new_rows.columns).filter(
        F.col("export_seq") != seq).unionByName(new_rows), seq)
    tombs.select(
        F.lit(seq).alias("export_seq"), "resource_type", F.concat_ws("/", "resource_type", "id").alias("url")
    ).distinct().select("export_seq", "resource_type", sinks.tombstone_bundle().alias("value")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_seq", "resource_type").text(
        f"{out}/tombstones")
    _step(started, "tombstones")

    # Summary log of the files just written.
    files = spark.read.text(f"{out}/resources").filter(F.col("export_seq") == seq).select(
        "export_seq", F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    events = L.summary_events(L.file_summary(files))
    events.select("export_seq", F.col("event").alias("value")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("export_seq").text(f"{out}/log")
    _step(started, "summary")

    # New patients, then the ledger rows, last.
    new_patients.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "export_seq").parquet(f"{out}/new_patients")
    new_rows.select(*[c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")]).write.mode("append").parquet(f"{out}/ledger")
    return _report(spark, out, seq)


def _step(started: float, label: str) -> None:
    log.info("managed export: %s after %.1fs", label, time.perf_counter() - started)


def _filters_column(request: ExportRequest, types: list[str]):
    mapping = F.create_map(*[x for t in types for x in (F.lit(t), F.array(*[F.lit(v) for v in _filter_texts(request, t)]).cast("array<string>"))])
    return F.coalesce(mapping[F.col("resource_type")], F.array().cast("array<string>")).alias("filters")


def _report(spark: SparkSession, out: str, seq: int) -> DataFrame:
    """Rows written per type and origin of export ``seq``, with the type's watermark."""
    written = spark.read.text(f"{out}/resources").filter(F.col("export_seq") == seq)
    counts = written.groupBy("export_seq", "resource_type", "origin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.octet_length("value") + 1).cast("long").alias("n_bytes")
    )
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger").filter(F.col("export_seq") == seq)
    return counts.join(
        ledger.select("export_seq", "resource_type", F.col("done_at").alias("watermark"), "is_full"),
        ["export_seq", "resource_type"], "left",
    )


# Defaults of the scheduled jobs: a full export of every Patient, and a weekly incremental one.
FULL_REQUEST = ExportRequest(nickname="full", started_at="2024-07-08T00:00:00Z", now="2024-07-08T06:00:00Z")
INCREMENTAL_REQUEST = ExportRequest(
    nickname="weekly", started_at="2024-07-08T00:00:00Z", now="2024-07-08T06:00:00Z", since="auto",
)


def managed_full_export(spark: SparkSession, root: str, out: str | None = None,
                        request: ExportRequest = FULL_REQUEST) -> DataFrame:
    """One complete managed export into ``out`` (a fresh folder in the shared checkpoint area
    by default)."""
    return managed_export(spark, root, request, out or scratch_path(spark, "managed-export"))


def managed_incremental_export(spark: SparkSession, root: str, out: str | None = None,
                               request: ExportRequest = INCREMENTAL_REQUEST) -> DataFrame:
    """One incremental managed export: per-type cutoffs from matching earlier exports, full
    history for new and merged patients, resumable into ``out``."""
    return managed_export(spark, root, request, out or scratch_path(spark, "managed-export"))


def hydrate_export_folder(spark: SparkSession, root: str, export_seq: int = 6,
                          out: str | None = None, families: Sequence[str] | None = None) -> DataFrame:
    """Complete one landed export: follow the rules to a fixpoint, inline note attachments.

    ``families`` of tasks can be chosen by name (``medication``, ``observation``, ``episodeofcare``,
    ``practitioner``, ``location``, ``organization``, ``inline``); all run by default. Added records go to
    ``out/added`` as gzipped NDJSON by type and origin, rewritten note records to ``out/inlined``; the
    landed export is never modified. Returns per task and status the items and the source rows with at
    least one such item.
    """
    chosen = chosen_families(families)
    target = (out or scratch_path(spark, "hydrate-export")).rstrip("/")
    landed = export_lines(spark, root).filter(F.col("export_seq") == export_seq)
    held = L.resource_lines(landed).select(
        F.concat_ws("/", "resource_type", "id").alias("ref"), "resource_type", F.col("line").alias("body")
    ).dropDuplicates(["ref", "body"])
    stats = []
    rules = rules_for(families=chosen)
    if rules:
        added, outcomes = Hy.hydrate(held, records(spark, root), rules, failures=failures(spark, root),
                                     searched=searched_practitioners(landed))
        sinks.write_ndjson(added, f"{target}/added", compress=True, mode="overwrite")
        held = held.unionByName(added.select("ref", "resource_type", "body"))
        stats.append(outcomes.groupBy("task", "status").agg(
            F.count(F.lit(1)).alias("items"), F.countDistinct("source_ref").alias("source_rows")))
    if INLINE_FAMILY in chosen:
        resolved = A.resolve(A.classify(A.attachment_rows(held, keep_empty=True)), blobs(spark, root),
                             failures(spark, root))
        sinks.write_ndjson(A.inline(held, resolved).filter("changed"), f"{target}/inlined", compress=True,
                           mode="overwrite", by=("resource_type",))
        stats.append(A.inline_stats(resolved))
    if not stats:
        return spark.createDataFrame([], "task string, status string, items long, source_rows long")
    return stats[0] if len(stats) == 1 else stats[0].unionByName(stats[1])
