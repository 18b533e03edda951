"""Export history: the ledger of past exports and the decisions taken from it.

A managed export keeps one context per export folder: which types finished (``done``), their
filters, the since cutoff and mode, and which types were exported incrementally. Flattened,
that is the ledger: one row per (export, finished type). Everything here is a small join or
window over the ledger plus, where rows are involved, a semi or anti join against resource
lines keyed by ``(resource_type, id)``.

The ledger is bounded by exports x resource types (it does not grow with patients), so the
few unpartitioned windows below run over a handful of rows.

**Matching export.** An earlier export matches a request for a type when the type is in its
``done`` map, its since mode equals the request's or either is null, and both filter lists are
empty or the request's is a non-empty subset of the earlier one's (compared as text). The same
test decides automatic cutoffs, patient changes, pending backfill and tombstones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import fhir_lo, utc_instant, utc_text
from cohortflow.session import checkpointed
from cohortflow.sources.lines import ANY_LENGTH
from cohortflow.sources.records import CREATION_FIELD_DDL, creation_text

CONTEXT_SCHEMA = (
    "kind string, timestamp string, version string, complete boolean, "
    "done map<string,string>, filters map<string,array<string>>, since string, "
    "sinceMode string, sinceResources array<string>"
)


def parsed_contexts(contexts: DataFrame) -> DataFrame:
    """``(export_seq, folder, c)`` with ``c`` the parsed context struct."""
    return contexts.select("export_seq", "folder", F.from_json("context", CONTEXT_SCHEMA).alias("c"))


def ledger(contexts: DataFrame) -> DataFrame:
    """One row per export and finished type.

    Columns: ``export_seq, folder, nickname, resource_type, filters`` (sorted texts, empty if
    none), ``since, since_mode, is_full`` (type not exported incrementally), ``done_text`` (as
    stored), ``done_at`` (UTC instant) and ``complete``.
    """
    c = parsed_contexts(contexts)
    done = c.select("export_seq", "folder", "c", F.explode("c.done").alias("resource_type", "done_text"))
    filters = F.coalesce(F.col("c.filters")[F.col("resource_type")], F.array().cast("array<string>"))
    incremental = F.coalesce(F.col("c.sinceResources"), F.array().cast("array<string>"))
    return done.select(
        "export_seq",
        "folder",
        F.regexp_extract("folder", r"^[^.]*\.(.*)$", 1).alias("nickname"),
        "resource_type",
        F.array_sort(filters).alias("filters"),
        F.col("c.since").alias("since"),
        F.col("c.sinceMode").alias("since_mode"),
        (~F.array_contains(incremental, F.col("resource_type"))).alias("is_full"),
        "done_text",
        fhir_lo(F.col("done_text")).alias("done_at"),
        F.col("c.complete").alias("complete"),
    )


def request_table(spark, types: Sequence[str], filters: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """A request as rows ``(resource_type, req_filters)``: filter texts per requested type."""
    filters = filters or {}
    rows = [(t, sorted(filters.get(t, []))) for t in types]
    return spark.createDataFrame(rows, "resource_type string, req_filters array<string>")


def matches(since_mode: str | None, req_filters: Column | None = None) -> Column:
    """The matching-export test on ledger rows (``since_mode``, ``filters``) for a request."""
    req = req_filters if req_filters is not None else F.array().cast("array<string>")
    mode_ok = (
        F.lit(True) if since_mode is None
        else F.col("since_mode").isNull() | (F.col("since_mode") == F.lit(since_mode))
    )
    both_empty = (F.size(F.col("filters")) == 0) & (F.size(req) == 0)
    subset = (F.size(req) > 0) & (F.size(F.array_except(req, F.col("filters"))) == 0)
    return mode_ok & (both_empty | subset)


def matching_exports(ledger_rows: DataFrame, since_mode: str | None = "updated") -> DataFrame:
    """For every ledger row: ``export_seq, resource_type, is_full, matches`` for an unfiltered request."""
    return ledger_rows.select(
        "export_seq", "resource_type", "is_full", matches(since_mode).alias("matches")
    )


def auto_since(ledger_rows: DataFrame, request: DataFrame, since_mode: str | None) -> DataFrame:
    """Per requested type, the greatest done time of matching exports (text as stored), else
    null; plus row ``'*'``: the earliest across types, null if any type has none.

    ``request`` is ``(resource_type, req_filters)``. If no type matches any export the job
    fails when evaluated.
    """
    joined = request.join(ledger_rows, "resource_type", "left").withColumn(
        "ok", F.coalesce(matches(since_mode, F.col("req_filters")), F.lit(False))
    )
    per_type = joined.groupBy("resource_type").agg(
        F.max_by(F.when(F.col("ok"), F.col("done_text")), F.when(F.col("ok"), F.col("done_at"))).alias("cutoff"),
        F.max(F.when(F.col("ok"), F.col("done_at"))).alias("cutoff_at"),
    )
    # One row per requested type: the unpartitioned window spans only the request.
    everything = Window.partitionBy()
    any_match = F.max(F.col("cutoff_at").isNotNull()).over(everything)
    checked = per_type.withColumn(
        "cutoff",
        F.when(any_match, F.col("cutoff")).otherwise(
            F.raise_error(F.lit("No earlier export matches the request")).cast("string")
        ),
    )
    star = checked.agg(
        F.when(F.count_if(F.col("cutoff").isNull()) > 0, F.lit(None).cast("string"))
        .otherwise(F.min_by("cutoff", "cutoff_at")).alias("cutoff")
    ).select(F.lit("*").alias("resource_type"), "cutoff")
    return checked.select("resource_type", "cutoff").unionByName(star)


def pending_backfill(ledger_rows: DataFrame, new_patients: DataFrame, types: Sequence[str],
                     since_mode: str | None = "updated") -> DataFrame:
    """Per requested (unfiltered) type, patients flagged new by any export after the type's
    last matching export; all flagged patients when the type was never exported.

    The range test runs between two tiny tables (requested types x distinct export numbers);
    the flagged-patient table then meets the resulting pairs in an equi-join on
    ``export_seq``.
    """
    spark = ledger_rows.sparkSession
    req = request_table(spark, types)
    last = (
        req.join(ledger_rows, "resource_type", "left")
        .groupBy("resource_type")
        .agg(F.max(F.when(matches(since_mode, F.col("req_filters")), F.col("export_seq"))).alias("last_seq"))
        .withColumn("last_seq", F.coalesce("last_seq", F.lit(-1)))
    )
    flagged = new_patients.select("export_seq", "patient_id")
    seqs = flagged.select("export_seq").distinct()
    owed = seqs.join(F.broadcast(last), seqs["export_seq"] > last["last_seq"]).select(
        "export_seq", "resource_type"
    )
    return (
        flagged.join(F.broadcast(owed), "export_seq")
        .select("resource_type", "patient_id")
        .distinct()
    )


def active_exports(ledger_rows: DataFrame) -> DataFrame:
    """``(export_seq, resource_type)`` pairs not superseded by newer full exports.

    Superseded for a type by a newer full, unfiltered export of it; or, for a filtered export,
    when its filter texts are all covered by the filters of newer full exports taken together.
    Incremental exports supersede nothing; filtered ones never supersede an unfiltered one.
    """
    newer = Window.partitionBy("resource_type").orderBy(F.desc("export_seq")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full = F.col("is_full")
    newer_unfiltered_full = F.coalesce(
        F.max(full & (F.size("filters") == 0)).over(newer), F.lit(False)
    )
    newer_full_filters = F.coalesce(
        F.array_distinct(F.flatten(F.collect_list(F.when(full, F.col("filters"))).over(newer))),
        F.array().cast("array<string>"),
    )
    covered = (F.size("filters") > 0) & (F.size(F.array_except("filters", newer_full_filters)) == 0)
    return (
        ledger_rows.withColumn("superseded", newer_unfiltered_full | covered)
        .filter(~F.col("superseded"))
        .select("export_seq", "resource_type")
    )


def deleted_resources(lines: DataFrame, ledger_rows: DataFrame, export_seq: int) -> DataFrame:
    """Tombstones for the types export ``export_seq`` wrote in full.

    Per type: the ids of matching earlier exports from the last full one on (all matching
    ones if none is full), hydrated rows included, minus the ids of the new export.
    ``narrowed`` marks ids that only narrower-filtered earlier exports held.
    ``lines`` are resource lines with ``export_seq, resource_type, id``.
    """
    new = ledger_rows.filter(F.col("export_seq") == export_seq)
    req = new.filter("is_full").select(
        "resource_type", F.col("filters").alias("req_filters"), F.col("since_mode").alias("req_mode")
    )
    earlier = ledger_rows.filter(F.col("export_seq") < export_seq).join(req, "resource_type")
    mode_ok = F.col("req_mode").isNull() | F.col("since_mode").isNull() | (F.col("since_mode") == F.col("req_mode"))
    both_empty = (F.size("filters") == 0) & (F.size("req_filters") == 0)
    subset = (F.size("req_filters") > 0) & (F.size(F.array_except("req_filters", "filters")) == 0)
    matching = earlier.filter(mode_ok & (both_empty | subset))
    last_full = matching.groupBy("resource_type").agg(
        F.max(F.when(F.col("is_full"), F.col("export_seq"))).alias("last_full")
    )
    chosen = (
        matching.join(last_full, "resource_type")
        .filter(F.col("last_full").isNull() | (F.col("export_seq") >= F.col("last_full")))
        .select(
            "export_seq", "resource_type",
            (F.array_sort("filters") != F.array_sort("req_filters")).alias("narrowed"),
        )
    )
    keyed = lines.select("export_seq", "resource_type", "id")
    # The chosen (export, type) pairs are a few ledger rows: a broadcast filter on the scan.
    earlier_ids = (
        keyed.join(F.broadcast(chosen), ["export_seq", "resource_type"])
        .groupBy("resource_type", "id")
        .agg(F.min("narrowed").alias("narrowed"))
    )
    current = keyed.filter(F.col("export_seq") == export_seq).select("resource_type", "id")
    return earlier_ids.join(current, ["resource_type", "id"], "left_anti")


def transaction_times(rows: DataFrame, types: Sequence[str], started_at: str, now: str) -> DataFrame:
    """Per type, the watermark ``least(started_at, latest usable date)``; ``'*'`` is the minimum.

    A usable date is ``lo`` of ``meta.lastUpdated`` or of the creation field that is not after
    ``now``. ``rows`` are resource lines with ``resource_type`` and the JSON text in ``line``.
    """
    spark = rows.sparkSession
    parsed = rows.select(
        "resource_type",
        F.from_json("line", "meta struct<lastUpdated:string>, " + CREATION_FIELD_DDL).alias("j"),
    )
    now_ts, start_ts = utc_instant(now), utc_instant(started_at)
    upd = fhir_lo(F.col("j.meta.lastUpdated"))
    cre = fhir_lo(creation_text())
    usable = F.greatest(F.when(upd <= now_ts, upd), F.when(cre <= now_ts, cre))
    latest = parsed.groupBy("resource_type").agg(F.max(usable).alias("latest"))
    wanted = spark.createDataFrame([(t,) for t in types], "resource_type string")
    per_type = wanted.join(latest, "resource_type", "left").select(
        "resource_type",
        F.coalesce(F.least(start_ts, F.col("latest")), start_ts).alias("watermark"),
    )
    star = per_type.agg(F.min("watermark").alias("watermark")).select(
        F.lit("*").alias("resource_type"), "watermark"
    )
    return per_type.unionByName(star)


def union_dedup(lines: DataFrame) -> DataFrame:
    """One row per ``(resource_type, id)`` from overlapping results: the newest version.

    Newest is the greatest ``lo(meta.lastUpdated)`` (missing lowest), then the greater
    ``meta.versionId`` as a number, then the greatest line text, so the winner never depends
    on arrival order. Copies are reduced by a map-side partial aggregate (``max_by`` over a
    sortable struct), so a key repeated millions of times never gathers in one sort.
    """
    meta = F.from_json("line", "meta struct<lastUpdated:string, versionId:string>")["meta"]
    # Numbers of any size, in order: those with more digits before the point, then by text.
    version = F.regexp_extract(F.coalesce(meta["versionId"], F.lit("")), r"^\s*0*([0-9]+(?:\.[0-9]+)?)\s*$", 1)
    ranked = lines.select(
        "resource_type", "id", "line",
        F.struct(
            F.coalesce(fhir_lo(meta["lastUpdated"]), F.lit("0001-01-01T00:00:00Z").cast("timestamp")).alias("u"),
            F.length(F.substring_index(version, ".", 1)).alias("digits"),
            version.alias("v"),
            F.col("line").alias("l"),
        ).alias("rank"),
    )
    return ranked.groupBy("resource_type", "id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.max("rank")["l"].alias("line"),
    )


# Where a chosen version lies. The digest tells apart lines that share a position.
POSITION = ("export_seq", "file_path", "line_no", "digest")


def newest_versions(lines: DataFrame) -> DataFrame:
    """The newest version of each record, told by its position instead of its text.

    ``lines``: resource lines ``(export_seq, file_path, line_no, resource_type, id, line)``. The newest
    version has the latest ``lo(meta.lastUpdated)`` (missing earliest), then the higher
    ``export_seq``, then the greatest line. Only dates, positions and digests are grouped; texts are
    compared for those few records where different ones tie. Returns ``resource_type, id, updated,
    version_id, n_bytes`` and :data:`POSITION`.
    """
    key = ["resource_type", "id"]
    meta = F.from_json("line", "meta struct<lastUpdated:string, versionId:string>", ANY_LENGTH)["meta"]
    updated = fhir_lo(meta["lastUpdated"])
    versions = lines.select(
        *key, "line",
        F.struct(F.coalesce(updated, F.lit("0001-01-01T00:00:00Z").cast("timestamp")).alias("u"), "export_seq").alias("rank"),
        F.struct(F.xxhash64("line").alias("digest"), "export_seq", "file_path", "line_no", updated.alias("updated"),
                 meta["versionId"].alias("version_id"), F.octet_length("line").cast("long").alias("n_bytes")).alias("at"))
    best = checkpointed(versions.groupBy(*key).agg(
        F.max(F.struct("rank", "at")).alias("best"),
        # The smallest digest of the same rank: another one if texts differ.
        F.max(F.struct("rank", F.bitwise_not("at.digest").alias("inverse"))).alias("other"),
    ).select(*key, "best.*", (F.bitwise_not("other.inverse") != F.col("best.at.digest")).alias("tied")))
    tied = best.filter("tied").select(*key, F.col("rank").alias("top"))
    by_text = [] if tied.isEmpty() else [versions.join(tied, key).filter(F.col("rank").eqNullSafe(F.col("top"))).groupBy(
        *key).agg(F.max(F.struct("line", "at"))["at"].alias("at"))]
    chosen = best.filter("not tied").select(*key, "at")
    for more in by_text:
        chosen = chosen.unionByName(more)
    return chosen.select(*key, "at.*")


def current_versions(lines: DataFrame, deletions: DataFrame) -> DataFrame:
    """:func:`newest_versions` less those deleted later.

    ``deletions``: ``(export_seq, resource_type, id)``; a record deleted in an export after that of its
    newest version is dropped.
    """
    last_deleted = deletions.groupBy("resource_type", "id").agg(F.max("export_seq").alias("deleted_seq"))
    return newest_versions(lines).join(last_deleted, ["resource_type", "id"], "left").filter(
        F.col("deleted_seq").isNull() | (F.col("deleted_seq") <= F.col("export_seq"))).drop("deleted_seq")


def with_lines(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the text in ``line`` to ``versions`` with :data:`POSITION`.

    A line that was landed twice at the same position comes twice.
    """
    texts = lines.select(
        "line", F.struct("export_seq", "file_path", "line_no", F.xxhash64("line").alias("digest")).alias("at"))
    same = [F.col(c).eqNullSafe(F.col(f"at.{c}")) for c in POSITION]
    return versions.join(texts, same).drop("at")


def active_resources(lines: DataFrame, active: DataFrame, producers: DataFrame) -> DataFrame:
    """Resource lines of the pooled dataset.

    Exported rows stay while their export is active for their type. Hydrated rows stay while
    their export is active for any type that can produce theirs through the rule graph
    (``producers``: ``(producer, produced)``). Repeats are kept.
    """
    hydrated_ok = (
        active.join(F.broadcast(producers), active["resource_type"] == producers["producer"])
        .select("export_seq", F.col("produced").alias("resource_type"))
        .distinct()
    )
    exported = lines.filter(F.col("origin") == "export").join(
        F.broadcast(active), ["export_seq", "resource_type"], "left_semi"
    )
    hydrated = lines.filter(F.col("origin") != "export").join(
        F.broadcast(hydrated_ok), ["export_seq", "resource_type"], "left_semi"
    )
    return exported.unionByName(hydrated)
