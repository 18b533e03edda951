"""Cohort extraction: every record of the chosen types that belongs to a cohort patient.

One ``left_semi`` join on ``patient_id`` serves both per-patient search ("crawl") and bulk
export. The cohort side is a distinct id list; AQE broadcasts it when its measured size is
small and otherwise splits the skewed partitions of a patient that owns many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import utc_instant
from cohortflow.functions.dates import fhir_hi
from cohortflow.operators import filters as flt
from cohortflow.sources.records import linked_records


def with_patient_link(records: DataFrame) -> DataFrame:
    """Add ``patient_id`` (the record's patient, null if none) to ``(ref, resource_type, body)``."""
    return linked_records(records).drop("j")


def extract_cohort(records: DataFrame, cohort: DataFrame, types, filters=None,
                   require_cohort: bool = True) -> DataFrame:
    """Rows of ``types`` linked to a patient in ``cohort.patient_id`` that pass ``filters``.

    An empty cohort fails (checked with one cheap ``isEmpty`` action) unless
    ``require_cohort`` is false.
    """
    ids = cohort.select("patient_id").distinct()
    if require_cohort and ids.isEmpty():
        raise ValueError("The cohort is empty")
    chosen = records.filter(F.col("resource_type").isin(*types))
    if filters:
        chosen = flt.apply_type_filters(chosen, filters, types)
    linked = with_patient_link(chosen).filter(F.col("patient_id").isNotNull())
    return linked.join(ids, "patient_id", "left_semi")


def extract_with_backfill(records: DataFrame, new_patients: DataFrame, since: str, types,
                          filters=None) -> DataFrame:
    """Incremental rows: updated strictly after ``since``, or any row of a new patient.

    ``backfill`` is true for rows kept only because their patient is new. Rows without a
    patient link are kept by the cutoff alone.
    """
    chosen = records.filter(F.col("resource_type").isin(*types))
    if filters:
        chosen = flt.apply_type_filters(chosen, filters, types)
    linked = with_patient_link(chosen).withColumn("updated_at", flt.updated_instant())
    fresh = new_patients.select("patient_id").distinct().withColumn("is_new", F.lit(True))
    after = F.coalesce(F.col("updated_at") > utc_instant(since), F.lit(False))
    is_new = F.coalesce(F.col("is_new"), F.lit(False))
    return (
        linked.join(fresh, "patient_id", "left")
        .filter(after | is_new)
        .withColumn("backfill", is_new & ~after)
    )


def extract_incremental(linked: DataFrame, cutoffs: DataFrame, owed: DataFrame | None = None,
                        mode: str = "updated") -> DataFrame:
    """Per-type incremental rows: updated strictly after the type's cutoff, or owed to their
    patient.

    ``linked`` has ``resource_type``, ``patient_id`` and ``body``; ``cutoffs`` is
    ``(resource_type, cutoff timestamp)`` with a null cutoff meaning all history (a type absent
    from it keeps all history too). ``owed`` is ``(resource_type, patient_id)`` of patients
    still owed their history for that type. With ``mode`` ``created`` the type's creation date
    counts, and types without one come whole. Adds ``backfill``: kept only because owed.
    The cutoff table has one row per resource type, so it is broadcast.
    """
    if mode == "created":
        cutoffs = cutoffs.withColumn("cutoff", F.when(flt.has_creation_search(F.col("resource_type")), F.col("cutoff")))
    changed = flt.updated_instant() if mode == "updated" else fhir_hi(flt.creation_field_text())
    rows = linked.withColumn("updated_at", changed).join(
        F.broadcast(cutoffs.select("resource_type", "cutoff")), "resource_type", "left"
    )
    if owed is not None:
        rows = rows.join(
            owed.select("resource_type", "patient_id").distinct().withColumn("owed", F.lit(True)),
            ["resource_type", "patient_id"], "left",
        )
    else:
        rows = rows.withColumn("owed", F.lit(None).cast("boolean"))
    after = F.col("cutoff").isNull() | F.coalesce(F.col("updated_at") > F.col("cutoff"), F.lit(False))
    owed_col = F.coalesce(F.col("owed"), F.lit(False))
    return rows.filter(after | owed_col).withColumn("backfill", owed_col & ~after).drop("owed")
