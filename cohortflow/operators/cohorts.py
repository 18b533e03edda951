"""Cohorts: sets of patient ids chosen by roster, record number, Group or earlier export,
and the changes between two exports' patient lists (new, deleted, merged)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.jsonpath import field_text, identifiers
from cohortflow.functions.refs import patient_id_of_reference, strip_history

MEMBER_SCHEMA = "member array<struct<entity:struct<reference:string>>>"
LINK_SCHEMA = "link array<struct<type:string, other:struct<reference:string>>>"


def patients(records: DataFrame) -> DataFrame:
    """Patient rows with their ``patient_id`` (the resource id)."""
    return records.filter(F.col("resource_type") == "Patient").withColumn(
        "patient_id", field_text("body", "id")
    )


def cohort_by_id(records: DataFrame, ids: DataFrame, active_only: bool = True) -> DataFrame:
    """Patients whose id is in ``ids.value`` (and, by default, whose ``active`` is not false)."""
    pts = patients(records)
    if active_only:
        pts = pts.filter(F.coalesce(field_text("body", "active"), F.lit("true")) != "false")
    return (
        pts.join(ids.select(F.col("value").alias("patient_id")).distinct(), "patient_id", "left_semi")
        .select("patient_id")
        .distinct()
    )


def cohort_by_identifier(records: DataFrame, values: DataFrame, system: str) -> DataFrame:
    """Patients with an identifier of ``system`` whose value is in ``values.value``.

    Returns ``(patient_id, mrn)``; a patient matching several values keeps the smallest.
    """
    idents = patients(records).select(
        "patient_id", F.explode(identifiers("body")).alias("ident")
    ).filter(F.col("ident.system") == system)
    wanted = values.select(F.col("value").alias("mrn")).distinct()
    return (
        idents.select("patient_id", F.col("ident.value").alias("mrn"))
        .join(wanted, "mrn")
        .groupBy("patient_id")
        .agg(F.min("mrn").alias("mrn"))
    )


def group_members(records: DataFrame) -> DataFrame:
    """``(group_id, patient_id)`` for each Patient member reference of each Group."""
    groups = records.filter(F.col("resource_type") == "Group").withColumn(
        "j", F.from_json("body", "id string, " + MEMBER_SCHEMA)
    )
    return (
        groups.select(F.col("j.id").alias("group_id"), F.explode("j.member").alias("m"))
        .select("group_id", patient_id_of_reference(F.col("m.entity.reference")).alias("patient_id"))
        .filter(F.col("patient_id").isNotNull())
        .distinct()
    )


def cohort_by_group(records: DataFrame, group_ids=None, everyone_key: str | None = "*") -> DataFrame:
    """Held Patients per Group; ``everyone_key`` names an extra group holding every Patient.

    ``group_ids`` (a list) restricts the Groups. Members without a Patient row are dropped.
    """
    members = group_members(records)
    if group_ids is not None:
        members = members.filter(F.col("group_id").isin(*group_ids))
    held = patients(records).select("patient_id").distinct()
    out = members.join(held, "patient_id", "left_semi").select("group_id", "patient_id")
    if everyone_key is not None:
        out = out.unionByName(held.select(F.lit(everyone_key).alias("group_id"), "patient_id"))
    return out


def cohort_from_export(resource_lines: DataFrame) -> DataFrame:
    """Distinct ``(export_seq, patient_id)`` of Patient lines of earlier exports."""
    return (
        resource_lines.filter(F.col("resource_type") == "Patient")
        .select("export_seq", F.col("id").alias("patient_id"))
        .distinct()
    )


def replaces_links(patient_rows: DataFrame, json_col: str = "body", carry: Sequence[str] = ()) -> DataFrame:
    """``(patient_id, replaced_id)`` for each ``replaces`` link to a Patient (one hop), with ``carry`` columns."""
    parsed = patient_rows.withColumn("j", F.from_json(F.col(json_col), "id string, " + LINK_SCHEMA))
    links = parsed.select(*carry, F.col("j.id").alias("patient_id"), F.explode("j.link").alias("l"))
    other = F.col("l.other.reference")
    return (
        links.filter((F.col("l.type") == "replaces") & other.startswith("Patient/"))
        .select(*carry, "patient_id", F.regexp_extract(strip_history(other), "^Patient/(.*)$", 1).alias("replaced_id"))
        .distinct()
    )


def patient_merges(records: DataFrame) -> DataFrame:
    """Merge links of current Patients: ``(patient_id, replaced_id)``."""
    return replaces_links(records.filter(F.col("resource_type") == "Patient"))


def cohort_changes(previous_lines: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Classify patients between two exports' Patient lines: ``(patient_id, change)``.

    ``new`` is current minus previous, ``deleted`` previous minus current. ``merged`` is a
    patient in both whose current lines carry a ``replaces`` link to an id that no previous
    line replaced; a merged patient is also reported as ``new`` (it is owed its history).
    Inputs are resource lines with ``resource_type``, ``id`` and ``line``.
    """
    prev_pts = previous_lines.filter(F.col("resource_type") == "Patient")
    cur_pts = current_lines.filter(F.col("resource_type") == "Patient")
    prev_ids = prev_pts.select(F.col("id").alias("patient_id")).distinct()
    cur_ids = cur_pts.select(F.col("id").alias("patient_id")).distinct()
    both = (
        prev_ids.withColumn("in_prev", F.lit(True))
        .join(cur_ids.withColumn("in_cur", F.lit(True)), "patient_id", "full_outer")
    )
    known_replaced = replaces_links(prev_pts, "line").select("replaced_id").distinct()
    gained = (
        replaces_links(cur_pts, "line")
        .join(known_replaced, "replaced_id", "left_anti")
        .select("patient_id")
        .distinct()
        .withColumn("gained", F.lit(True))
    )
    flagged = both.join(gained, "patient_id", "left")
    in_prev = F.coalesce(F.col("in_prev"), F.lit(False))
    in_cur = F.coalesce(F.col("in_cur"), F.lit(False))
    merged = in_prev & in_cur & F.coalesce(F.col("gained"), F.lit(False))
    changes = F.filter(
        F.array(
            F.when(in_cur & ~in_prev, F.lit("new")),
            F.when(in_prev & ~in_cur, F.lit("deleted")),
            F.when(merged, F.lit("merged")),
            F.when(merged, F.lit("new")),
        ),
        lambda c: c.isNotNull(),
    )
    return flagged.select("patient_id", F.explode(changes).alias("change"))
