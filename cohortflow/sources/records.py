"""Current server records ``(ref, resource_type, body)`` with their parsed key fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.fhir import CREATION_FIELDS
from cohortflow.functions.dates import fhir_hi, fhir_lo
from cohortflow.functions.refs import patient_link

# Fields for the patient link.
LINK_FIELDS = "id string, subject struct<reference:string>, patient struct<reference:string>"
META_FIELDS = "meta struct<lastUpdated:string, versionId:string>"
CREATION_FIELD_DDL = ", ".join(
    f"{field} string" for field in sorted({f for f, _ in CREATION_FIELDS.values()})
)


def parse_body(df: DataFrame, fields: str, body_col: str = "body") -> DataFrame:
    """Add struct ``j`` parsed from the JSON text with only the named fields (Spark DDL)."""
    return df.withColumn("j", F.from_json(F.col(body_col), fields))


def with_patient(df: DataFrame, type_col: str = "resource_type") -> DataFrame:
    """Add ``patient_id`` from a parsed ``j`` holding :data:`LINK_FIELDS`."""
    return df.withColumn(
        "patient_id",
        patient_link(F.col(type_col), F.col("j.id"), F.col("j.subject.reference"),
                     F.col("j.patient.reference")),
    )


def linked_records(records: DataFrame, extra: str | None = None) -> DataFrame:
    """Records with ``patient_id`` (null when there is no patient link) and struct ``j``."""
    fields = LINK_FIELDS + (", " + extra if extra else "")
    return with_patient(parse_body(records, fields))


def creation_text(type_col: str = "resource_type"):
    """The creation field text of a parsed ``j`` holding :data:`CREATION_FIELD_DDL`."""
    rt = F.col(type_col)
    expr = None
    for rtype, (field, _) in CREATION_FIELDS.items():
        cond = rt == rtype
        expr = F.when(cond, F.col(f"j.{field}")) if expr is None else expr.when(cond, F.col(f"j.{field}"))
    return expr


def with_dates(df: DataFrame, type_col: str = "resource_type") -> DataFrame:
    """Add ``updated_lo``, ``created_lo`` and ``created_hi`` from a parsed ``j``.

    ``j`` must hold :data:`META_FIELDS` and :data:`CREATION_FIELD_DDL`.
    """
    created = creation_text(type_col)
    return (
        df.withColumn("updated_lo", fhir_lo(F.col("j.meta.lastUpdated")))
        .withColumn("created_lo", fhir_lo(created))
        .withColumn("created_hi", fhir_hi(created))
    )
