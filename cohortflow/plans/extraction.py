"""Cohort extraction jobs: record-number slices, Group and roster exports, re-crawls,
incremental extraction with backfill, and per-patient collection Bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.fhir import PATIENT_LINKED_TYPES
from cohortflow.functions.dates import utc_instant
from cohortflow.functions.refs import typed_key
from cohortflow.operators import cohorts as co
from cohortflow.operators import collections as col
from cohortflow.operators import extract as ex
from cohortflow.operators import filters as flt
from cohortflow.plans.common import RECORD_NUMBER_SYSTEM, records, resource_lines
from cohortflow.session import scratch_path
from cohortflow.sources import capabilities as caps
from cohortflow.sources import lines as L
from cohortflow.sources import roster as ro
from cohortflow.sources import sinks
from cohortflow.sources import tables as T


def _roster_lines(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.ROSTER_LINES)


def _declared(spark: SparkSession, root: str) -> DataFrame:
    return caps.declared_types(T.read_table(spark, root, T.SERVER_CAPABILITIES))


def record_number_slice(spark: SparkSession, root: str, since: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """For the record numbers on the CSV rosters: patients, their encounters and prescriptions
    updated since ``since``, and the medications those prescriptions name (held or dangling).

    Returns ``(resource_type, origin, n)``.
    """
    recs = records(spark, root)
    cohort = co.cohort_by_identifier(recs, ro.roster_cells(_roster_lines(spark, root), prefer=("mrn", "id")),
                                     RECORD_NUMBER_SYSTEM).select("patient_id")
    linked = ex.extract_cohort(recs, cohort, ["Patient", "Encounter", "MedicationRequest"])
    after = F.coalesce(flt.updated_instant() > utc_instant(since), F.lit(False))
    chosen = linked.filter((F.col("resource_type") == "Patient") | after)
    # One pre-aggregation serves both the counts and the named medications: its exchange is
    # shared by the two branches, so the chosen records are scanned once.
    med = typed_key(F.get_json_object("body", "$.medicationReference.reference"), "Medication")
    per_key = chosen.groupBy(
        "resource_type", F.when(F.col("resource_type") == "MedicationRequest", med).alias("ref")
    ).agg(F.count(F.lit(1)).alias("n"))
    exported = per_key.groupBy("resource_type").agg(F.sum("n").cast("long").alias("n")).select(
        "resource_type", F.lit("export").alias("origin"), "n"
    )
    meds = per_key.filter(F.col("ref").isNotNull()).select("ref").distinct()
    held = recs.filter(F.col("resource_type") == "Medication").select("ref", F.lit(True).alias("held"))
    named = meds.join(held, "ref", "left").groupBy(
        F.when(F.col("held").isNotNull(), F.lit("referenced")).otherwise(F.lit("dangling")).alias("origin")
    ).agg(F.count(F.lit(1)).alias("n"))
    return exported.unionByName(named.select(F.lit("Medication").alias("resource_type"), "origin", "n"))


def _group_cohort(recs: DataFrame, suffix: str) -> DataFrame:
    """Patient members of every Group whose id ends in ``suffix``."""
    return co.group_members(recs).filter(F.col("group_id").endswith(suffix)).select("patient_id").distinct()


def extract_cohort(spark: SparkSession, root: str, group_suffix: str = "00",
                   types=("Patient", "Condition", "Observation", "MedicationRequest"),
                   filters=None) -> DataFrame:
    """Records of ``types`` of the chosen Groups' patients that pass the filters (laboratory
    Observations by default). Members without a Patient record bring in nothing."""
    filters = filters if filters is not None else {"Observation": [{"category": ["laboratory"]}]}
    recs = records(spark, root)
    cohort = _group_cohort(recs, group_suffix).join(co.patients(recs).select("patient_id"), "patient_id", "left_semi")
    out = ex.extract_cohort(recs, cohort, list(types), filters)
    return out.select("ref", "resource_type", "patient_id")


def bulk_group_export(spark: SparkSession, root: str, group_suffix: str = "01",
                      since: str = "2023-01-01T00:00:00Z") -> DataFrame:
    """A Group's records of every declared patient-linked type, default Observation categories,
    created after ``since`` (types without a creation field pass whole)."""
    recs = records(spark, root)
    chosen = flt.select_types(recs, "all", _declared(spark, root))
    chosen = flt.default_observations(chosen)
    chosen = flt.created_since(chosen, since)
    out = ex.extract_cohort(chosen, _group_cohort(recs, group_suffix), PATIENT_LINKED_TYPES)
    return out.select("ref", "resource_type", "patient_id")


def recrawl_previous_cohort(spark: SparkSession, root: str, export_seq: int = 6,
                            since: str = "2024-02-12T09:10:00Z") -> DataFrame:
    """Records updated after ``since`` for the patients an earlier export held (their Patient
    rows always)."""
    cohort = co.cohort_from_export(resource_lines(spark, root).filter(F.col("export_seq") == export_seq))
    linked = ex.with_patient_link(records(spark, root)).filter(F.col("patient_id").isNotNull())
    after = F.coalesce(flt.updated_instant() > utc_instant(since), F.lit(False))
    kept = linked.filter((F.col("resource_type") == "Patient") | after)
    return kept.join(cohort.select("patient_id").distinct(), "patient_id", "left_semi").select(
        "ref", "resource_type", "patient_id"
    )


def roster_cohort(recs: DataFrame, lines: DataFrame, system: str = RECORD_NUMBER_SYSTEM) -> DataFrame:
    """Patients named by a text roster id or by a CSV record number, whether its column is headed
    ``MRN`` or ``id``."""
    pts = co.patients(recs).select("patient_id")
    by_id = pts.join(ro.roster_ids(lines).select(F.col("value").alias("patient_id")), "patient_id", "left_semi")
    by_mrn = co.cohort_by_identifier(recs, ro.roster_cells(lines, prefer=("mrn", "id")), system).select("patient_id")
    return by_id.unionByName(by_mrn).distinct()


def crawl_export_from_roster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export every declared patient-linked record of the roster patients, default Observation
    categories, as gzipped NDJSON by type.

    Writes under ``out`` (a fresh folder in the shared checkpoint area by default): resources
    in ``resources/resource_type=<T>/``, OperationOutcome rows in ``error/`` and a per-file
    row and byte log in ``log/``. Returns ``(resource_type, id, patient_id)`` of the export.
    """
    recs = records(spark, root)
    cohort = roster_cohort(recs, _roster_lines(spark, root))
    chosen = flt.default_observations(flt.select_types(recs, "all", _declared(spark, root)))
    extracted = ex.extract_cohort(chosen, cohort, PATIENT_LINKED_TYPES, require_cohort=False)
    target = (out or scratch_path(spark, "crawl-export")).rstrip("/")
    outcomes = recs.filter(F.col("resource_type") == "OperationOutcome")
    sinks.write_ndjson(extracted, f"{target}/resources", compress=True, mode="overwrite", by=("resource_type",))
    sinks.write_ndjson(outcomes, f"{target}/error", compress=True, mode="overwrite", by=("resource_type",))
    written = spark.read.text(f"{target}/resources").select(
        F.col("_metadata.file_path").alias("file_path"), F.lit(0).alias("export_seq"), F.col("value").alias("line")
    )
    L.file_summary(written).write.mode("overwrite").json(f"{target}/log")
    return extracted.select("resource_type", F.get_json_object("body", "$.id").alias("id"), "patient_id")


def extract_with_backfill(spark: SparkSession, root: str, since: str = "2023-04-03T04:30:00Z",
                          export_seq: int = 7,
                          types=("Condition", "Observation", "MedicationRequest")) -> DataFrame:
    """Rows updated after ``since``, plus the whole history of patients new in ``export_seq``."""
    flagged = T.read_table(spark, root, T.EXPORT_NEW_PATIENTS).filter(F.col("export_seq") == export_seq)
    out = ex.extract_with_backfill(records(spark, root), flagged, since, list(types))
    return out.select("ref", "patient_id", "backfill")


def bundle_patient_collections(spark: SparkSession, root: str,
                               timestamp: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Collection Bundles of every record linked to each patient, at most 1,000 records in one."""
    linked = ex.with_patient_link(records(spark, root)).filter(F.col("patient_id").isNotNull())
    return col.bundle_collections(linked, timestamp)
